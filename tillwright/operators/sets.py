"""Union and set difference operations on DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.skew import get_broadcast_threshold, can_broadcast

# Each Bloom filter word is broadcast as a row of two longs. Each key sets three of one word's 64 bits.
_BYTES_PER_WORD = 24
_BITS_PER_KEY = 3


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def find_new_rows(
    existing: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key is not in ``existing``. Appending them gives an insert-only merge.

    An anti join cannot broadcast its left side, so a small set of candidates is first broadcast in a semi join
    against a large table. The large table is then only scanned, not shuffled.
    """
    existing_keys = existing.select(*key)
    if not can_broadcast(existing_keys) and can_broadcast(candidates):
        existing_keys = existing_keys.join(
            F.broadcast(candidates.select(*key)), list(key), "left_semi"
        )
    return candidates.join(existing_keys, list(key), "left_anti").select(
        *candidates.columns
    )


def find_new_rows_range_partitioned(
    existing: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``find_new_rows``, for output that is sorted by key next, so both steps share one range shuffle."""
    existing_keys = existing.select(*key)
    if can_broadcast(existing_keys) or can_broadcast(candidates):
        return find_new_rows(existing, candidates, key)
    unioned = candidates.unionByName(
        existing_keys.dropna().withColumn("_taken", F.lit(True)),
        allowMissingColumns=True,
    )
    flagged = unioned.repartitionByRange(*key).withColumn(
        "_taken", F.max("_taken").over(Window.partitionBy(*key))
    )
    return flagged.filter(F.isnull("_taken")).drop("_taken")


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other`` and rows whose key is definitely not.

    Only the first DataFrame then needs to be joined. The keys, including nulls, are broadcast as a Bloom filter that
    stays within the session's broadcast threshold regardless of key count. Returns ``(df, None)`` if ``df`` is
    small enough to broadcast or broadcasting is disabled.
    """
    n_words = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD
    if n_words < 1 or can_broadcast(df):
        return df, None
    key_hash = F.xxhash64(
        *(F.col(column).cast(df.schema[column].dataType) for column in key)
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words))
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
