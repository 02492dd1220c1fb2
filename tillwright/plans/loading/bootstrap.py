"""Bootstrap a store: load the legacy script, run the migration and count the resulting rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.sets import union_all
from tillwright.plans.loading.load import load_files
from tillwright.plans.migration.migrate import migrate_or_report
from tillwright.schema import (
    AUDIT,
    LOG_TABLES,
    NORMALISED_TABLES,
    WIDE_LOG,
    Table,
    Tables,
)
from tillwright.sources.store import Store
from tillwright.workspace import scratch

STORE_TABLES = (*LOG_TABLES, *NORMALISED_TABLES, AUDIT)


def bootstrap(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    loaded_at: datetime | None = None,
    archived: bool = False,
) -> Store:
    """Create all ten tables in ``output_folder`` and populate them from the scripts in ``input_folder``.

    The load and the migration are each atomic and idempotent, so an interrupted run can be resumed by repeating
    the call. If the migration is blocked, the logs stay loaded, the normalised tables stay empty, and the
    reasons are written to the ``migration_blockers`` table.
    """
    initial_store = Store.create(spark, output_folder, STORE_TABLES)
    loaded_store = load_files(initial_store, input_folder, "sql", loaded_at, archived)
    with scratch(spark):
        return migrate_or_report(loaded_store[WIDE_LOG.name], loaded_store)


def count_table_rows(
    tables: Tables, tables_to_count: Sequence[Table] = STORE_TABLES
) -> DataFrame:
    """Return the row count (``n_rows``) of each requested table, defaulting to all ten."""
    table_names = [table.name for table in tables_to_count]
    rows = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "1 AS n")
        for name in table_names
    )
    zero_counts = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table_names)), F.lit(0)
    )
    return rows.union(zero_counts).groupBy("table_name").agg(F.sum("n").alias("n_rows"))
