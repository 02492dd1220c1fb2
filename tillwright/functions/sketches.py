"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_MERGE_BUCKETS = 256


def distinct_sketch(values: Column | str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because it supports few types and skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(values), F.xxhash64(values)), _HLL_LG_CONFIG_K
    )


def distinct_count(sketches: Column | str) -> Column:
    """Merge sketches from ``distinct_sketch`` and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def merge_bucket() -> Column:
    """Return a grouping key for partial merges, so that no single task receives a sketch from every other task."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("lane")
