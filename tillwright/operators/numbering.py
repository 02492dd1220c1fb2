"""Global row numbers and running totals, without moving the table to a single partition.

The table is range-partitioned and sorted. Each partition is numbered independently, then offset by the sizes of
the preceding partitions; only per-partition totals are collected to the driver.
"""

from collections.abc import Sequence
from decimal import Context
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.ranking import Order
from tillwright.operators.sets import union_all
from tillwright.workspace import materialize

_RANGE, _INDEX = "_range", "_index"
_DECIMAL_CONTEXT = Context(prec=38)


def highest_id(*id_dfs: DataFrame, at_least: int | None = None) -> int:
    """Return the maximum across the single-column DataFrames and ``at_least``, or 0 if there are no values.

    When ``at_least`` is set, files whose statistics show no higher value are skipped.
    """
    all_ids = union_all(df.toDF("id") for df in id_dfs)
    candidates = all_ids if at_least is None else all_ids.filter(F.col("id") > at_least)
    return candidates.agg(F.coalesce(F.max("id"), F.lit(at_least), F.lit(0))).first()[0]


def index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def add_row_numbers(
    df: DataFrame, order_by: Order, name: str, after: int = 0
) -> DataFrame:
    """Add a column ``name`` of consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (row_offset,) = _compute_partition_offsets(sorted_df, [F.lit(1)])
    return sorted_df.withColumn(
        name, row_offset + F.col(_INDEX) + F.lit(after) + 1
    ).drop(_RANGE, _INDEX)


def rank_with_running_total(df: DataFrame, order_by: Order, measure: str) -> DataFrame:
    """Add each row's one-based ``position`` and the ``running_total`` of an integer or decimal ``measure``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_offset, total_offset = _compute_partition_offsets(
        sorted_df, [F.lit(1), F.col(measure)]
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumns(
        {
            "position": row_offset + F.col(_INDEX) + 1,
            "running_total": total_offset
            + F.coalesce(F.sum(measure).over(running_window), F.lit(0)),
        }
    ).drop(_RANGE, _INDEX)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the rows and add each one's partition id and index within that partition.

    The result is materialized because range boundaries change each time a sort is planned.
    """
    return materialize(
        df.orderBy(*order_by).withColumns(
            {_RANGE: F.spark_partition_id(), _INDEX: index_in_partition()}
        )
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, measures: Sequence[Column]
) -> list[Column]:
    """Return, for each measure, an expression for its sum over all partitions preceding the row's own."""
    partition_totals = sorted_df.groupBy(_RANGE).agg(
        *(F.sum(measure) for measure in measures)
    )
    sums = {row[0]: row[1:] for row in partition_totals.collect()}
    offset_exprs = []
    for index, (_, type_name) in enumerate(partition_totals.dtypes[1:]):
        ordered_sums = (
            sums[part_id][index] or 0 if part_id in sums else 0
            for part_id in range(max(sums, default=0))
        )
        offsets = ",".join(
            map(str, accumulate(ordered_sums, _DECIMAL_CONTEXT.add, initial=0))
        )
        offset_exprs.append(
            F.split(F.lit(offsets), ",").cast(f"array<{type_name}>")[F.col(_RANGE)]
        )
    return offset_exprs
