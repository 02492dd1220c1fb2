"""Merge changed sales into their data files while shuffling as few unchanged rows as possible."""

from pyspark.sql import DataFrame

from tillwright.functions.times import truncate_to_month
from tillwright.operators.replay import merge, filter_by_keys_null_safe
from tillwright.operators.sets import split_by_bloom_filter
from tillwright.operators.skew import can_broadcast
from tillwright.schema import SALE
from tillwright.sources.store import FileRewrite


def merge_changed_sales(target: FileRewrite, changes: DataFrame) -> FileRewrite:
    """Return a rewrite of the ``target`` files with ``changes`` merged in.

    Sales known to be unchanged bypass the merge join. If their files match the table's layout, they are not shuffled.
    """
    changed_ids = changes.select("id_venta")
    candidates, unchanged = split_by_bloom_filter(
        target.rows, changed_ids, ["id_venta"]
    )
    if unchanged is not None and can_broadcast(changed_ids):
        # A broadcast anti join on the ids has no false positives, so the candidate scan can be skipped.
        candidates = candidates.limit(0)
        unchanged = filter_by_keys_null_safe(
            target.rows, changed_ids.hint("broadcast"), ["id_venta"], "left_anti"
        )
    merged = merge(candidates, changes, ["id_venta"])
    if unchanged is None:
        return FileRewrite(target.files, merged)
    if target.in_order:
        merged = merged.repartitionByRange(truncate_to_month(SALE.dated_by), "id_venta")
    return FileRewrite(target.files, unchanged.unionByName(merged), target.in_order)
