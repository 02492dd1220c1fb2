"""Copy a store into its read-optimised layout and validate the copy against the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_month
from tillwright.operators.sets import union_all
from tillwright.schema import AUDIT, NORMALISED_TABLES, Table, Tables
from tillwright.sources.outputs import publish
from tillwright.sources.store import Store

_COPIED_TABLES = (*NORMALISED_TABLES, AUDIT)


def write_tables(source: Store, folder: str) -> Tables:
    """Write the normalised tables and the audit log as plain Parquet to ``folder/<table>``, and read them back.

    A rerun overwrites them. Sales and audit rows are partitioned by ``month``. The folder can be opened as a store,
    but must not have existing commits, because its commit files would shadow the new tables.
    """
    if Store.open(source.spark, folder).version:
        raise ValueError(
            f"{folder} is a live store; write the tables to another folder"
        )
    return publish(
        source.spark,
        {table.name: source[table.name] for table in _COPIED_TABLES},
        folder,
    )


def compare_copy(source: Tables, target: Tables) -> DataFrame:
    """Count the copied rows (``n_rows``) and those that differ from the source (``n_changed``) per table and month."""

    def compare_table(table: Table) -> DataFrame:
        key = table.key.name
        values = F.struct(*table.columns[1:])
        month = (
            truncate_to_month(table.dated_by)
            if table.dated_by
            else F.lit(None).cast("date")
        )
        return (
            target[table.name]
            .join(source[table.name].select(key, values.alias("original")), key, "left")
            .select(
                F.lit(table.name).alias("table_name"),
                month.alias("month"),
                (~values.eqNullSafe(F.col("original"))).alias("changed"),
            )
        )

    comparison_df = union_all(compare_table(table) for table in _COPIED_TABLES)
    counts = [F.count("*").alias("n_rows"), F.count_if("changed").alias("n_changed")]
    return comparison_df.groupBy("table_name", "month").agg(*counts)
