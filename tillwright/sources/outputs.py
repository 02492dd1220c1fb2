"""Publish results as plain Parquet folders that any reader can open. A rerun replaces the previous output.

Results are first written under ``_staging``, which readers ignore, and are renamed into place only after all writes
succeed. Previous outputs are archived under ``_replaced``; nothing is deleted.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwright.schema import Tables
from tillwright.sources.folders import Folder
from tillwright.sources.layout import conform_to_schema, write_table
from tillwright.workspace import run_in_parallel, new_work_folder


def publish(spark: SparkSession, results: Tables, folder: str) -> dict[str, DataFrame]:
    """Write each result to ``folder/<name>`` and read it back. If any write fails, published outputs are unchanged."""
    root, run_id = Folder(spark, folder), uuid4().hex
    conformed = {name: conform_to_schema(name, df) for name, df in results.items()}
    staging_paths = {name: f"_staging/{run_id}/{name}" for name in conformed}
    run_in_parallel(
        spark,
        {
            name: partial(
                write_table, name, conformed[name], f"{root.path}/{staging_paths[name]}"
            )
            for name in conformed
        },
    )

    moves, existing_names = [], root.names()
    for name in conformed:
        if name in existing_names:
            moves.append((name, f"_replaced/{run_id}/{name}"))
        moves.append((staging_paths[name], name))
    root.move_all(moves)

    def read_published(name: str, df: DataFrame) -> DataFrame:
        published_df = spark.read.schema(df.schema).parquet(f"{root.path}/{name}")
        return published_df.select(*(f"`{column}`" for column in df.columns))

    return {name: read_published(name, df) for name, df in conformed.items()}


def save_result(name: str, df: DataFrame, folder: str | None = None) -> DataFrame:
    """Publish a single result to ``folder`` (a new work folder by default) and read it back."""
    spark = df.sparkSession
    return publish(spark, {name: df}, folder or new_work_folder(spark, name))[name]
