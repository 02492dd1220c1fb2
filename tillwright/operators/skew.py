"""Size estimation, hot key detection, and a salted join for skewed data."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config for the maximum number of rows of one key that a single task may receive.
MAX_GROUP_ROWS = "spark.tillwright.maxGroupRows"
MAX_HOT_KEYS = 1000

_DEFAULT_GROUP_ROWS = 100_000
_SAMPLES_PER_FULL_GROUP = 100
# Salts are hash-partitioned rather than assigned round-robin, so each task needs many to balance the load.
_SALTS_PER_TASK = 16
_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_LOW_BROADCAST_THRESHOLD_BYTES = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns. ``tasks`` maps each value's hash to the number of tasks it needs.

    ``is_complete`` is false if the list may be truncated. In that case it has at least as many keys as there are
    shuffle partitions, so no unlisted key has more rows than an average partition.
    """

    keys: Sequence[str]
    tasks: Mapping[int, int]
    is_complete: bool = True

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def matches(self) -> Column:
        return self._among(self.tasks)

    def salts(self, num_partitions: int) -> Column:
        """Return the salt count for a row's key: scaled by row count and rounded up to a power of two; 1 if not hot."""
        tiers = defaultdict(list)
        for key_hash, tasks in self.tasks.items():
            tiers[min(1 << (tasks - 1).bit_length(), 2 * num_partitions)].append(
                key_hash
            )
        salt_counts = (
            F.when(self._among(hashes), _SALTS_PER_TASK * tasks)
            for tasks, hashes in tiers.items()
        )
        return F.coalesce(*salt_counts, F.lit(1))

    def _among(self, hashes: Iterable[int]) -> Column:
        return F.expr(
            f"xxhash64({', '.join(f'`{key}`' for key in self.keys)}) IN ({'L, '.join(map(str, hashes))}L)"
        )


@dataclass(frozen=True)
class _KeySampleRequest:
    """Cache key that compares equal for equivalent plans, so a job's joins do not resample the same columns."""

    plan: int
    limit: int
    keys: tuple[str, ...]
    rows: DataFrame = field(compare=False)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys have too many rows for one task.

    The estimate only affects partitioning, never query results. A DataFrame that is small enough
    to broadcast fits in a single task and is not sampled.
    """
    if can_broadcast(df):
        return HotKeys(keys, {})
    keys_df = df.select(*keys)
    return _sample_hot_keys(
        _KeySampleRequest(
            keys_df.semanticHash(), _get_max_group_rows(df), tuple(keys), keys_df
        )
    )


@lru_cache(maxsize=32)
def _sample_hot_keys(request: _KeySampleRequest) -> HotKeys:
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / request.limit)
    counts_df = (
        request.rows.sample(fraction, seed=0)
        .groupBy(*request.keys)
        .agg(F.count("*").alias("_sampled"))
    )
    return find_hot_keys_by_size(counts_df, request.keys, F.col("_sampled") / fraction)


def find_hot_keys_by_size(
    counts_df: DataFrame, keys: Sequence[str], size: Column
) -> HotKeys:
    """Find hot keys from precomputed row counts. ``counts_df`` has one row per key."""
    max_rows = _get_max_group_rows(counts_df)
    max_keys = max(MAX_HOT_KEYS, get_shuffle_partitions(counts_df.sparkSession))
    hot_keys_df = counts_df.filter(size > max_rows).select(
        F.xxhash64(*keys), size.alias("size")
    )
    top_keys = hot_keys_df.orderBy(F.desc("size")).take(max_keys)
    return HotKeys(
        keys,
        {key_hash: math.ceil(count / max_rows) for key_hash, count in top_keys},
        len(top_keys) < max_keys,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise each hot key,
    including null, is salted across several tasks, and its lookup rows are replicated once per salt.
    If ``df`` is streaming or expensive to compute, pass ``keys_like``: either the hot keys or another DataFrame
    to sample for them. For a stream with no known hot keys, every key is salted, since any may become hot.
    The join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = df if keys_like is None else keys_like
    if isinstance(hot_keys, DataFrame):
        hot_keys = (
            HotKeys(keys, {}) if hot_keys.isStreaming else find_hot_keys(hot_keys, keys)
        )
    if not hot_keys and not df.isStreaming:
        return df.join(lookup_df, keys, how)
    salt_col = f"_salt_{uuid4().hex}"
    num_salts = (
        hot_keys.salts(get_shuffle_partitions(df.sparkSession))
        if hot_keys
        else F.lit(_SALTS_PER_TASK)
    )
    row_salt = F.pmod(F.hash(*hashable_columns(df)), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        df.withColumn(salt_col, row_salt)
        .join(lookup_df.withColumn(salt_col, all_salts), [*keys, salt_col], how)
        .drop(salt_col)
    )


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns with names escaped, casting types that Spark cannot hash (map, variant) to string."""
    columns = (
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    )
    return [
        column.cast("string") if re.search(r"\b(map<|variant\b)", dtype) else column
        for column, dtype in columns
    ]


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return _get_conf_bytes(spark, _BROADCAST_THRESHOLD)


def create_low_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` and a low broadcast threshold, leaving ``spark`` unchanged.

    The threshold limits each broadcast but not their total, and each is first collected on the driver. A job that
    repeatedly joins similarly sized tables would collect them many times, only to avoid shuffles that are no larger.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    session.conf.set(
        _BROADCAST_THRESHOLD,
        min(get_broadcast_threshold(spark), _LOW_BROADCAST_THRESHOLD_BYTES),
    )
    if spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD, None):
        adaptive_threshold = _get_conf_bytes(spark, _ADAPTIVE_BROADCAST_THRESHOLD)
        session.conf.set(
            _ADAPTIVE_BROADCAST_THRESHOLD,
            min(adaptive_threshold, _LOW_BROADCAST_THRESHOLD_BYTES),
        )
    return session


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core. Call this before expensive per-row work."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if _estimate_size_bytes(df) >= num_cores * _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return df
    return df.repartition(num_cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_max_group_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_GROUP_ROWS)))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, capped at the total size of the input files.

    Spark estimates a join's size as the product of both sides, but joins on a unique key do not multiply rows.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    input_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
