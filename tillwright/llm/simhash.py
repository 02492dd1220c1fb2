"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar, STOC 2002).

Splitting a fingerprint into segments and counting the set bits in each gives a point on an integer grid. Flipping
a bit moves the point one step, so Manhattan distance never exceeds Hamming distance. Two points within distance d
therefore share a cell within d / 2 steps of each, which turns the range join into an equi-join on that cell.
Candidate pairs are then verified by their exact Hamming distance.

Only distinct fingerprints are joined, so any number of exact duplicates collapses to one point. With two-bit
segments and d = 2, a point expands to about 49 cells, and two unrelated points collide with probability below 1e-10.
"""

from itertools import batched, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillwright.llm.batches import map_rows
from tillwright.llm.columns import named, unique_column_name, sanitise_text
from tillwright.operators.graphs import connected_components
from tillwright.operators.skew import lookup_join, get_shuffle_partitions
from tillwright.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 2

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, including the row's own; it is null if all of those ids are null.
    Texts that are null or have no words get fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    """
    texts = docs.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
    fingerprints = materialize(
        add_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = _add_group_representatives(min_ids, max_distance).select(
        "fingerprint", F.col("leader").alias("component_id")
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from ``find_near_duplicate_groups``.

    Null ids sort last. Ties on id are broken deterministically by a hash of the row's values.
    The texts are shuffled once.
    """
    row_key = F.struct(
        named(doc_id).isNull().alias("no_id"),
        named(doc_id).alias("id"),
        F.xxhash64(named(text)),
    )
    texts = docs.select(row_key.alias("identity"), named(text).alias("text"))
    fingerprints = add_fingerprints(texts, shingle_words=shingle_words)
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    representatives = _add_group_representatives(min_ids, max_distance).filter(
        F.col("first") == F.col("leader")
    )
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(*(named(name).cast("string") for name in docs.columns))
    )
    # A string key and an inner join on the distinct representatives let the window and the join share one shuffle.
    ranked = docs.withColumn(key_col, row_key.cast("string")).withColumn(
        rank_col, F.row_number().over(window)
    )
    deduplicated = ranked.filter(F.col(rank_col) == 1).join(
        representatives.select(F.col("leader").cast("string").alias(key_col)), key_col
    )
    return deduplicated.drop(key_col, rank_col)


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full text as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    text_bytes = sanitise_text(text).cast("binary")
    return map_rows(
        docs,
        lambda value: (fingerprint(value, shingle_words),),
        "fingerprint bigint",
        text_bytes,
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_weights = np.zeros(_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _BITS
        )
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Wider segments produce fewer cells per point but more candidate pairs to verify; the result is the same.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "the distance must not be negative, and a segment has 2, 4, 8 or 16 bits"
        )
    points = fingerprints.select(
        "fingerprint",
        segment_bit_counts(F.col("fingerprint"), segment_bits).alias("cell"),
    )
    left = _expand_to_neighbour_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).toDF("a", "cell")
    right = _expand_to_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "b", "cell"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into cells and could trigger a broadcast.
    pairs = left.join(right.hint("merge"), "cell").filter(F.col("a") < F.col("b"))
    return (
        pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
        .distinct()
    )


def segment_bit_counts(bits: Column, segment_bits: int) -> Column:
    """Encode a fingerprint's grid point as one integer by replacing each segment with its count of set bits."""

    def pack_segment_count(acc: Column, shift: Column) -> Column:
        count = F.bit_count(_extract_segment(bits, shift, segment_bits)).cast("bigint")
        return acc.bitwiseOR(F.call_function("shiftleft", count, shift))

    return F.aggregate(
        _segment_offsets(segment_bits), F.lit(0).cast("bigint"), pack_segment_count
    )


def _segment_offsets(segment_bits: int) -> Column:
    return F.sequence(F.lit(0), F.lit(_BITS - segment_bits), F.lit(segment_bits))


def _extract_segment(bits: Column, shift: Column, segment_bits: int) -> Column:
    return F.call_function("shiftrightunsigned", bits, shift).bitwiseAND(
        (1 << segment_bits) - 1
    )


def _expand_to_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into one row per distinct cell within Manhattan distance ``radius``."""

    def offset_cell(cell: Column, shift: Column, delta: int) -> Column:
        count = _extract_segment(cell, shift, segment_bits)
        xor_mask = F.call_function("shiftleft", count.bitwiseXOR(count + delta), shift)
        return F.when(
            (count + delta).between(0, segment_bits), cell.bitwiseXOR(xor_mask)
        ).otherwise(cell)

    def get_neighbours(cell: Column) -> Column:
        lower, upper = (
            F.transform(
                _segment_offsets(segment_bits),
                lambda shift: offset_cell(cell, shift, delta),
            )
            for delta in (-1, 1)
        )
        return F.concat(F.array(cell), lower, upper)

    cells = F.array("cell")
    for _ in range(radius):
        cells = F.array_distinct(F.flatten(F.transform(cells, get_neighbours)))
    return points.select("fingerprint", F.explode(cells).alias("cell"))


def _add_group_representatives(min_ids: DataFrame, max_distance: int) -> DataFrame:
    """Given each ``fingerprint`` and its smallest id ``first``, add ``leader``: the smallest id in its component."""
    min_ids = materialize(min_ids)
    # Each small input row explodes into many cells, so repartition instead of relying on splits based on file size.
    points = min_ids.select("fingerprint").repartition(
        get_shuffle_partitions(min_ids.sparkSession), "fingerprint"
    )
    components = connected_components(
        find_near_duplicate_pairs(points, max_distance)
    ).toDF("fingerprint", "component")
    members = materialize(components.join(min_ids, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup_join(members, representatives, "component").select(
        "fingerprint", "leader"
    )
    return min_ids.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
