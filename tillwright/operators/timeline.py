"""Skew-tolerant window aggregations over the preceding rows of each key.

A window sends all rows of a key to one task, so only non-hot keys use a plain window here. Rows with hot keys
are range-partitioned. Each partition is windowed separately, then combined with the aggregates of the preceding
partitions, which come from a summary with one row per partition and key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.skew import find_hot_keys
from tillwright.workspace import materialize

_GROUP = "_group"
_BLOCK = "_block"
_CARRIED = "_carried"

Columns = Mapping[str, Column]


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and ordered by the ``order`` columns, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline. If ``df`` is expensive to compute, pass ``keys_like`` to sample for hot keys instead."""
        hot_keys = find_hot_keys(df if keys_like is None else keys_like, keys)
        if not hot_keys:
            return cls(keys, order, df)
        is_hot = hot_keys.matches() if hot_keys.is_complete else F.lit(True)
        partitioned_df = df.filter(is_hot).repartitionByRange(*keys, *order)
        # Wrap the keys in a struct so that the join back to the summaries is null-safe.
        hot_df = partitioned_df.withColumns(
            {_GROUP: F.struct(*keys), _BLOCK: F.spark_partition_id()}
        )
        return cls(keys, order, df.filter(~is_hot), materialize(hot_df))

    @property
    def rows(self) -> DataFrame:
        if self._hot is None:
            return self._ordinary
        return self._ordinary.unionByName(self._hot.drop(_GROUP, _BLOCK))

    def look_back(
        self, last: Columns | None = None, total: Columns | None = None
    ) -> Timeline:
        """Add columns aggregated over the preceding rows of the same key, excluding the current row.

        Each entry in ``last`` adds the last non-null value of an expression. Each entry in ``total``
        adds the running sum of an expression, starting at 0.
        """
        last, total = last or {}, total or {}
        non_hot_df = self._ordinary.withColumns(
            _aggregate_preceding_rows(self.keys, self.order, last, total)
        )
        hot_df = (
            None if self._hot is None else self._look_back_across_blocks(last, total)
        )
        return replace(self, _ordinary=non_hot_df, _hot=hot_df)

    def _look_back_across_blocks(self, last: Columns, total: Columns) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_df = self._hot.groupBy(_BLOCK, _GROUP).agg(
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in last.items()
            ),
            *(F.sum(value).alias(name) for name, value in total.items()),
        )
        prefix_aggs = _aggregate_preceding_rows(
            [_GROUP],
            [_BLOCK],
            {name: F.col(name) for name in last},
            {name: F.col(name) for name in total},
        )
        prefix_struct = F.struct(
            *(value.alias(name) for name, value in prefix_aggs.items())
        )
        joined_df = self._hot.join(
            summary_df.select(_BLOCK, _GROUP, prefix_struct.alias(_CARRIED)),
            [_BLOCK, _GROUP],
        )
        local_aggs = _aggregate_preceding_rows(
            [_BLOCK, _GROUP], self.order, last, total
        )
        return joined_df.withColumns(
            {
                **{
                    name: F.coalesce(local_aggs[name], F.col(_CARRIED)[name])
                    for name in last
                },
                **{name: local_aggs[name] + F.col(_CARRIED)[name] for name in total},
            }
        ).drop(_CARRIED)


def _aggregate_preceding_rows(
    keys: Sequence[str], order: Sequence[str], last: Columns, total: Columns
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in last.items()
        },
        **{
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in total.items()
        },
    }
