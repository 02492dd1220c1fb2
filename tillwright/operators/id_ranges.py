"""Build id range filters compact enough for predicate pushdown, so min/max statistics can skip most files."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 16
_MAX_BLOCKS = 4096
_MAX_RANGES = 32


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Return a predicate that matches every id in ``column`` of ``df`` and excludes the widest gaps between them."""
    key = F.col(column)
    bounds = [F.min(key), F.max(key)]
    blocks = (
        df.filter(key.isNotNull())
        .groupBy(F.shiftright(key, _BLOCK_BITS))
        .agg(*bounds)
        .take(_MAX_BLOCKS + 1)
    )
    if len(blocks) > _MAX_BLOCKS:
        return key.between(*df.agg(*bounds).first())
    if not blocks:
        return F.lit(False)
    ranges = sorted(block[1:] for block in blocks)
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    endpoints = sorted(
        [
            ranges[0][0],
            ranges[-1][1],
            *(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
        ]
    )
    return reduce(
        or_,
        (key.between(low, high) for low, high in zip(endpoints[::2], endpoints[1::2])),
    )
