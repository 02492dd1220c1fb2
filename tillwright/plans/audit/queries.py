"""Entry points for the audit log queries. Each takes a Spark session and a store folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.audit import recovery, trails
from tillwright.schema import AUDIT, SALE
from tillwright.sources.outputs import save_result
from tillwright.sources.store import Store


def latest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest audit row for each operation."""
    return trails.get_latest_audit_rows(Store.open(spark, folder)[AUDIT.name])


def audit_history(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Return the full audit trail of each sale updated or deleted in a time range."""
    return trails.get_edited_sales_audit_trails(Store.open(spark, folder), start, end)


def audit_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field changed by an audited update."""
    return trails.extract_field_changes(Store.open(spark, folder)[AUDIT.name])


def audit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps where a change was not recorded in the audit log."""
    store = Store.open(spark, folder)
    return trails.find_audit_gaps(store[AUDIT.name], store[SALE.name])


def sales_as_of(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Write a point-in-time snapshot of the sales table."""
    return save_result(
        SALE.name, recovery.get_sales_as_of(Store.open(spark, folder), as_of)
    )


def recover_deleted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales that were deleted and not reinserted."""
    store = Store.open(spark, folder)
    return recovery.find_deleted_sales(store[AUDIT.name], store[SALE.name])
