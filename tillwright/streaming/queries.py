"""Entry points that run each streaming job given a Spark session and a store folder.

Each replays a stored table through the job in several micro-batches, writes to a new store and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.ranking import least_per_group
from tillwright.plans.changes.sales import get_statement_audit_rows, get_max_sale_id
from tillwright.plans.migration.listing import list_by_name
from tillwright.schema import (
    AUDIT,
    BRANCH,
    CITY,
    MASTER_STATEMENTS,
    SALE,
    SALE_STATEMENTS,
    WIDE_LOG,
)
from tillwright.sources.store import Store, create_working_copy
from tillwright.streaming import change_feed, live_reports, normalise
from tillwright.streaming.arrivals import replay, replay_in_order
from tillwright.workspace import new_work_folder


def stream_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the log in micro-batches and return the keys and relationships, using the first row per branch name."""
    output = Store.create(spark, new_work_folder(spark, "store"))
    replay(
        Store.open(spark, folder)[WIDE_LOG.name],
        WIDE_LOG,
        lambda log_df: normalise.stream_migrate(log_df, output),
    )
    migrated = output.reopen()
    return list_by_name(
        {
            **migrated,
            BRANCH.name: least_per_group(migrated[BRANCH.name], ["nombre"], ["id"]),
        }
    )


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale statements that took effect, each with the sale's before and after images."""
    store = create_working_copy(spark, folder)
    statements = store[SALE_STATEMENTS.name]
    max_sale_id = get_max_sale_id(store, statements)
    replay_in_order(
        statements,
        SALE_STATEMENTS,
        lambda stream_df: normalise.stream_audit(stream_df, store, max_sale_id),
    )
    return (
        get_statement_audit_rows(store, store.reopen())
        .drop("id", "id_venta")
        .withColumnRenamed("given_id", "id_venta")
    )


def stream_register_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all master statements and return the cities, with newly registered ones flagged."""
    store = create_working_copy(spark, folder)
    statements = store[MASTER_STATEMENTS.name]
    replay(
        statements,
        MASTER_STATEMENTS,
        lambda stream_df: normalise.stream_register_cities(stream_df, store),
    )
    return store.reopen().marking_added(store, CITY.name)


def stream_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all sales and return daily revenue per branch city."""
    store, output = _open_source_and_output_stores(spark, folder)
    replay(
        store[SALE.name],
        SALE,
        lambda sales: live_reports.stream_city_revenue(sales, store, output),
    )
    return output.reopen()[live_reports.DAILY_CITY_REVENUE]


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all sales and return the leaderboard of each city's three best-selling products."""
    store, output = _open_source_and_output_stores(spark, folder)
    replay(
        store[SALE.name],
        SALE,
        lambda sales: live_reports.stream_top_products(sales, store, output),
    )
    return output.reopen()[live_reports.TOP_PRODUCTS]


def stream_loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all sales and return the customer-supplier pairs where the customer bought the whole catalogue."""
    store, output = _open_source_and_output_stores(spark, folder)
    replay(
        store[SALE.name],
        SALE,
        lambda sales: live_reports.stream_loyal_customers(sales, store, output),
    )
    return output.reopen()[live_reports.LOYAL_CUSTOMERS]


def stream_sale_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full audit log and return the replica of the audited sales."""
    store, output = _open_source_and_output_stores(spark, folder)
    replay(
        store[AUDIT.name],
        AUDIT,
        lambda audit: change_feed.stream_sale_replica(audit, output),
    )
    return output.reopen()[change_feed.SALE_REPLICA]


def stream_revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full audit log and return operation counts and net revenue change per user and day."""
    store, output = _open_source_and_output_stores(spark, folder)
    replay(
        store[AUDIT.name],
        AUDIT,
        lambda audit: change_feed.stream_revenue_changes(audit, output),
    )
    return output.reopen()[change_feed.DAILY_USER_CHANGES]


def _open_source_and_output_stores(
    spark: SparkSession, folder: str
) -> tuple[Store, Store]:
    return Store.open(spark, folder), Store.open(spark, new_work_folder(spark, "live"))
