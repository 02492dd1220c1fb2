"""Select the top rows per group. Rows are reduced map-side first, so a large group adds no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values in each group. Nulls compare lowest."""
    return _select_one_per_group(df, keys, order_by, F.max_by)


def least_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the full row with the least ``order_by`` values in each group. Nulls compare lowest."""
    return _select_one_per_group(df, keys, order_by, F.min_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their one-based ``position``.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``limit`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("_chosen")
    )
    return aggregated.select(
        *(column if column in keys else f"_chosen.{column}" for column in df.columns)
    )
