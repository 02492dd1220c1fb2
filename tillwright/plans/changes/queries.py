"""Change entry points that take a session and a store folder. Writes go to a working copy, never to the source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.images import from_row_image
from tillwright.functions.money import MONEY_TYPE
from tillwright.functions.times import in_period
from tillwright.operators.skew import lookup_join, ensure_min_parallelism
from tillwright.plans.changes import (
    bulk,
    catch_up,
    cities,
    customers,
    demo,
    keys,
    masters,
    merging,
    products,
    references,
    sales,
)
from tillwright.plans.loading.bootstrap import count_table_rows
from tillwright.plans.quality.identities import group_duplicate_customers
from tillwright.plans.reports.publish import build_report_digest, read_published_reports
from tillwright.schema import (
    AUDIT,
    CITY,
    CUSTOMER,
    MASTER_STATEMENTS,
    NORMALISED_TABLES,
    PRODUCT,
    SALE,
    SALE_STATEMENTS,
)
from tillwright.sources.store import Store, create_working_copy
from tillwright.workspace import new_work_folder


def apply_sale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending sale statements and return the sale table."""
    store = create_working_copy(spark, folder)
    return sales.apply_sale_changes(store, store[SALE_STATEMENTS.name])[SALE.name]


def audit_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending sale statements and return their audit rows with typed row images."""
    before = create_working_copy(spark, folder)
    after = sales.apply_sale_changes(before, before[SALE_STATEMENTS.name])
    return sales.get_statement_audit_rows(before, after).drop("given_id")


def apply_master_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending master statements and return each one's outcome: applied, or its rejection reason."""
    store = create_working_copy(spark, folder)
    statements = store[MASTER_STATEMENTS.name]
    return masters.get_statement_outcomes(
        masters.apply_master_changes(store, statements), statements
    )


def audit_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending master statements and return one audit row per key change and affected sale."""
    before = create_working_copy(spark, folder)
    return masters.audited_cascades(
        before, masters.apply_master_changes(before, before[MASTER_STATEMENTS.name])
    )


def catch_up_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, apply both queues and publish reports. Return all report rows and each table's final row count."""
    reports_folder = new_work_folder(spark, "reports")
    store = catch_up.catch_up_store(
        spark,
        create_working_copy(spark, folder).folder,
        reports_folder,
        run=reports_folder,
    )
    row_counts = count_table_rows(store, (*NORMALISED_TABLES, AUDIT))
    row_count_digest = row_counts.select(
        F.lit("row_count"), "table_name", F.lit(None), F.col("n_rows").cast(MONEY_TYPE)
    )
    return build_report_digest(read_published_reports(spark, reports_folder)).union(
        row_count_digest
    )


def apply_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending customer statements and return each customer with their city's province."""
    before = create_working_copy(spark, folder)
    after = customers.apply_customer_changes(before, before[MASTER_STATEMENTS.name])
    provinces = after[CITY.name].withColumnRenamed("nombre", "ciudad_fk")
    return lookup_join(after[CUSTOMER.name], provinces, "ciudad_fk", "left").select(
        *CUSTOMER.columns, "departamento"
    )


def insert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending product inserts and return all products, flagging the new ones."""
    before = create_working_copy(spark, folder)
    return products.insert_products(
        before, before[MASTER_STATEMENTS.name]
    ).marking_added(before, PRODUCT.name)


def register_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Add the missing cities referenced by pending statements and return all cities, flagging the new ones."""
    before = create_working_copy(spark, folder)
    after = cities.register_cities(
        before, cities.get_referenced_cities(before[MASTER_STATEMENTS.name])
    )
    return after.marking_added(before, CITY.name)


def cascade_key_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending key changes and return the remapped foreign keys."""
    store = create_working_copy(spark, folder)
    return keys.cascade_key_update(store, store[MASTER_STATEMENTS.name])[
        keys.REMAPPED_FOREIGN_KEYS
    ]


def resolve_key_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final value of each existing key after all its pending changes."""
    store = Store.open(spark, folder)
    return keys.resolve_key_chains(store, store[MASTER_STATEMENTS.name])


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending deletes of unreferenced rows and report the references that block the rest."""
    store = create_working_copy(spark, folder)
    _, outcomes = references.restrict_delete(store, store[MASTER_STATEMENTS.name])
    return outcomes


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers that share a document or phone and return each removed record with its survivor's key."""
    store = create_working_copy(spark, folder)
    duplicate_groups = group_duplicate_customers(store[CUSTOMER.name]).filter(
        F.col("group_size") > 1
    )
    return merging.merge_customers(store, duplicate_groups)[merging.MERGED_CUSTOMERS]


def update_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Trim bank names and return the old and new values from the audit log."""
    before = create_working_copy(spark, folder)
    after = bulk.update_rows(
        before, SALE, F.isnotnull("banco"), {"banco": F.trim("banco")}
    )
    return ensure_min_parallelism(after.appended_since(before, AUDIT.name)).select(
        "id_venta",
        F.col("id").alias("audit_id"),
        from_row_image("datos_anteriores")["banco"].alias("old_banco"),
        from_row_image("datos_nuevos")["banco"].alias("new_banco"),
    )


def delete_sales(
    spark: SparkSession, folder: str, cutoff_time: datetime = datetime(2022, 7, 1)
) -> DataFrame:
    """Purge the sales older than ``cutoff_time`` and return their old values from the audit log."""
    before = create_working_copy(spark, folder)
    after = bulk.delete_rows(before, SALE, in_period("fecha", None, cutoff_time))
    audit_rows = after.appended_since(before, AUDIT.name).withColumn(
        "sale", from_row_image("datos_anteriores")
    )
    return audit_rows.selectExpr("id_venta", "id AS audit_id", "sale.*")


def demo_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three sample statements and return a summary of their changes."""
    before = create_working_copy(spark, folder)
    return demo.summarise_sample_changes(before, demo.run_sample_statements(before))
