"""Migration job entry points. Each takes a Spark session and a store folder, which is never modified."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.migration import dimensions, history, listing, upkeep, wide_log
from tillwright.plans.migration import migrate as migration
from tillwright.plans.quality.findings import write_findings
from tillwright.plans.reports.revenue import sort_by_measure_desc, revenue_by_city
from tillwright.schema import NARROW_LOG, NORMALISED_TABLES, SALE, WIDE_LOG
from tillwright.sources.outputs import save_result
from tillwright.sources.store import Store, create_working_copy
from tillwright.workspace import materialize, new_work_folder


def migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the log into a new store and list the written rows. The result is empty if validation fails."""
    store = migration.migrate_or_report(
        _read_wide_log(spark, folder),
        Store.create(spark, new_work_folder(spark, "store")),
    )
    return listing.list_by_name(store)


def migrate_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the log into a copy of the live store and list the inserted rows."""
    before = create_working_copy(spark, folder)
    after = migration.migrate_or_report(before[WIDE_LOG.name], before)
    inserted = {
        table.name: after.appended_since(before, table.name)
        for table in NORMALISED_TABLES
    }
    return listing.list_with_ids(inserted).withColumnRenamed("id", "new_id")


def log_to_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write revenue per branch city directly from the log, deriving only the required tables."""
    log = _read_wide_log(spark, folder)
    branches = _build_branches(log)
    sellers = dimensions.build_sellers(dimensions.get_seller_assignments(log), branches)
    report = revenue_by_city(
        {"venta": dimensions.sales(log), "vendedor": sellers, "sucursal": branches}
    )
    return sort_by_measure_desc(save_result("revenue_by_city", report), "monto_total")


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Build the city dimension and report cities without a province."""
    return _report_incomplete_rows(
        "ciudad", dimensions.cities(_read_wide_log(spark, folder))
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension and report customers without a name."""
    return _report_incomplete_rows(
        "cliente", dimensions.customers(_read_wide_log(spark, folder))
    )


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supplier dimension, assigning surrogate keys in name order."""
    return dimensions.assign_surrogate_keys(
        dimensions.suppliers(_read_wide_log(spark, folder))
    )


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Build the branch dimension with ids in name order, using the most frequent customer city in each branch's sales."""
    return _build_branches(_read_wide_log(spark, folder))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension with branch ids and report sellers without a name."""
    log = _read_wide_log(spark, folder)
    return _report_incomplete_rows(
        "vendedor",
        dimensions.build_sellers(
            dimensions.get_seller_assignments(log), _build_branches(log)
        ),
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with supplier ids and report products without a name."""
    listings = dimensions.extract_product_listings(_read_wide_log(spark, folder))
    return _report_incomplete_rows(
        "producto", dimensions.build_products(listings, dim_supplier(spark, folder))
    )


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run an insert-only merge of the log's sales into a copy of the sale table, matching on id."""
    before = create_working_copy(spark, folder)
    after = migration.merge_sales(before[WIDE_LOG.name], before)
    return after.marking_added(before, SALE.name)


def refresh_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each customer's latest log row into a copy of the customer table."""
    store = create_working_copy(spark, folder)
    _, customers = upkeep.upsert_customers(store[WIDE_LOG.name], store)
    return customers


def repair_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill undefined provinces from the log in a copy of the city table."""
    store = create_working_copy(spark, folder)
    _, cities = upkeep.repair_provinces(store[WIDE_LOG.name], store)
    return cities


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city and phone."""
    return save_result(
        "customer_history", history.customer_history(_read_wide_log(spark, folder))
    )


def rebuild_wide_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored sales in both log schemas and return the wide log."""
    output_folder = new_work_folder(spark, "logs")
    wide_df = save_result(
        WIDE_LOG.name,
        wide_log.rebuild_wide_log(Store.open(spark, folder)),
        output_folder,
    )
    save_result(NARROW_LOG.name, wide_log.to_narrow_log(wide_df), output_folder)
    return wide_df


def pos_short(spark: SparkSession, folder: str) -> DataFrame:
    """Project the wide log onto the narrow log schema."""
    return wide_log.to_narrow_log(_read_wide_log(spark, folder))


def lossless_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each log column that a migration would lose."""
    return wide_log.lossless_check(_read_wide_log(spark, folder))


def _read_wide_log(spark: SparkSession, folder: str) -> DataFrame:
    return Store.open(spark, folder)[WIDE_LOG.name]


def _build_branches(log: DataFrame) -> DataFrame:
    return dimensions.assign_surrogate_keys(
        dimensions.branches(dimensions.branch_votes(log))
    )


def _report_incomplete_rows(table_name: str, df: DataFrame) -> DataFrame:
    df = materialize(df)
    write_findings(
        migration.MIGRATION_BLOCKERS, migration.incomplete_rows({table_name: df})
    )
    return df
