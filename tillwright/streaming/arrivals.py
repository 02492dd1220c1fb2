"""Read incoming Parquet files as a stream, or replay a stored table as one to backfill a job."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.schema import Table
from tillwright.workspace import new_work_folder

StreamingJob = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame, table: Table, job: StreamingJob, n_batches: int = REPLAY_BATCHES
) -> None:
    """Replay all rows of a table through a job in several micro-batches, in no particular order."""
    spark = df.sparkSession
    folder = new_work_folder(spark, "arrivals")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        folder
    )
    n_files = len(spark.read.schema(table.ddl).parquet(folder).inputFiles())
    catch_up(
        job(read_file_stream(spark, folder, table, math.ceil(n_files / n_batches)))
    )


def replay_in_order(
    df: DataFrame, table: Table, job: StreamingJob, n_batches: int = REPLAY_BATCHES
) -> None:
    """Replay all rows of a table through a job in several micro-batches, in key order.

    Spark does not guarantee the order in which existing files are processed, so each key range is written
    only after the job has processed the previous one.
    """
    spark = df.sparkSession
    key = F.col(table.key.name)
    folder = new_work_folder(spark, "arrivals")
    quantiles = df.approxQuantile(
        table.key.name, [i / n_batches for i in range(1, n_batches)], 0.01
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted({int(quantile) for quantile in quantiles}), None]
    ):
        lower_filter = F.lit(True) if lower_bound is None else key > lower_bound
        upper_filter = F.lit(True) if upper_bound is None else key <= upper_bound
        df.filter(lower_filter & upper_filter).write.mode("append").parquet(folder)
        catch_up(job(read_file_stream(spark, folder, table)))
