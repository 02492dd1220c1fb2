"""Entry points for the data access queries. Each takes a Spark session and a store folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.sets import union_all
from tillwright.plans.access import copying, searches, statements
from tillwright.plans.changes.pending import is_operation
from tillwright.schema import DELETE, MASTER_STATEMENTS, SALE
from tillwright.sources.store import Store
from tillwright.workspace import new_work_folder

# Default account statements, as (foreign key column, key) pairs: one customer, one seller and one product.
DEFAULT_ACCOUNT_REQUESTS = (
    ("cliente_fk", "1033255593"),
    ("vendedor_fk", "724264071"),
    ("producto_fk", "REF-9E3779D"),
)


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store to a new folder in its read-optimised layout and compare the copy with the source."""
    source = Store.open(spark, folder)
    return copying.compare_copy(
        source, copying.write_tables(source, new_work_folder(spark, "store"))
    )


def sales_in_period(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2023, 11, 15),
    end: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Write the sales partitioned by month, then read back a time range using partition pruning."""
    target = Store.open(spark, new_work_folder(spark, "store"))
    return target.commit(
        replace={SALE.name: Store.open(spark, folder)[SALE.name]}
    ).period(SALE.name, start, end)


def sales_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales of customers, sellers and products that have a pending delete."""
    store = Store.open(spark, folder)
    return searches.sales_by_key(
        store[SALE.name], store[MASTER_STATEMENTS.name].filter(is_operation(DELETE))
    )


def account_statement(
    spark: SparkSession,
    folder: str,
    requests: Sequence[tuple[str, str]] = DEFAULT_ACCOUNT_REQUESTS,
) -> DataFrame:
    """Write sales bucketed by customer, seller and product, and return the requested statements with running totals."""
    accounts_df = statements.write_accounts(
        Store.open(spark, folder)[SALE.name], new_work_folder(spark, "accounts")
    )
    return union_all(
        statements.read_account_statement(accounts_df, fk_column, key)
        for fk_column, key in requests
    )


def product_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total units and number of sales per product code."""
    return searches.product_units(Store.open(spark, folder)[SALE.name])
