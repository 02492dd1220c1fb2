"""Utilities for materializing intermediate results and running independent steps in parallel.

Intermediate results are Parquet tables under ``spark.checkpoint.dir``. They survive executor loss, truncate the
lineage of iterative jobs, and give the optimiser accurate sizes for choosing broadcast joins.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwright.sources.folders import Folder

Result = TypeVar("Result")

# Parquet codec for large tables. It compresses text and JSON much better than the default.
HIGH_COMPRESSION_CODEC = "zstd"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillwright-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions may leave it unconfigured."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_folder().name}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_scratch_folder.get() or shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Place work folders created in this context under a temporary folder that is deleted on exit."""
    folder = Folder(spark, new_work_folder(spark, "scratch"))
    with folder.temporarily():
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def in_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a job in ``scratch``. Its first argument must be a store, and its result must not use a work folder."""

    @wraps(job)
    def wrapper(store, *args, **kwargs) -> Result:
        with scratch(store.spark):
            return job(store, *args, **kwargs)

    return wrapper


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and read them back in ``spark`` or their own session."""
    spark = spark or rows.sparkSession
    path = new_work_folder(spark, "step")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a low-cardinality column, so that filters on it prune partitions."""
    path = new_work_folder(rows.sparkSession, "step")
    rows.write.partitionBy(partition_column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Materialize with capped rows per file before a fan-out. A task reads a bounded number of files, however small."""
    path = new_work_folder(rows.sparkSession, "step")
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, compression=compression), observation.get


def run_in_parallel(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    if len(steps) < 2:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
