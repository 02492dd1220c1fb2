"""Data profiling for the sales log. Each profile takes a single pass and uses fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.sketches import distinct_count, distinct_sketch, merge_bucket

KEY_COLUMNS = (
    "cliente_documento",
    "vendedor_documento",
    "producto_codigo",
    "proveedor_nombre",
)

# The frequent-items sketch has a maximum count error of about 3.5 * total rows / _TRACKED_KEYS.
_TRACKED_KEYS = 4096


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row count, null count and maximum string length, and approximate distinct count."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            (
                F.max(F.length(name))
                if type_name == "string"
                else F.lit(None).cast("int")
            ).alias("max_length"),
            distinct_sketch(name).alias("sketch"),
        )
        for name, type_name in df.dtypes
    ]
    return (
        df.groupBy(merge_bucket())
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .union(_empty_column_summaries(df))
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_null").alias("n_null"),
            F.max("max_length").alias("max_length"),
            distinct_count("sketch").alias("n_distinct"),
        )
    )


def estimate_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return the values found in at least ``min_share`` of each column's non-null rows, with estimated counts.

    The threshold is set to 75% of ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_KEYS, 30 * top_k)
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .filter(F.isnotnull("key_value"))
        .groupBy("column_name", merge_bucket())
        .agg(
            F.count("*").alias("n_total"),
            F.expr(f"approx_top_k_accumulate(key_value, {max_tracked}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_total").alias("n_total"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS heaviest"
            ),
        )
        .selectExpr("column_name", "inline(heaviest) AS (key_value, n_rows)", "n_total")
        .filter(F.col("n_rows") >= threshold * F.col("n_total"))
    )


def _empty_column_summaries(df: DataFrame) -> DataFrame:
    """Return a zero-count summary per column, so the profile of an empty table still lists every column."""
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns))
    )
    return column_names.selectExpr("*", "0", "0", "NULL", "NULL")
