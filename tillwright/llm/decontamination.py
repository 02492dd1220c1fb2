"""Benchmark decontamination: detect documents that contain an exact or approximate match of a benchmark item.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any match contains at least
one segment unchanged. A single Aho-Corasick pass over a document finds the exact hits of all segments. Only the
words around each hit are then compared with the item, using Myers' bit-parallel edit distance (Journal of the ACM
46(3), 1999).
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from typing import Any

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_rows, share
from tillwright.llm.columns import named, unique_column_name, sanitise_text
from tillwright.operators.skew import lookup_join
from tillwright.workspace import materialize

ERROR_RATE = 0.2
BLOCK_CHARACTERS = 4_000_000

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add ``matches``, a sorted array of ``(distance, item_id)``, and a ``contaminated`` flag to every row.

    Texts are compared as word sequences, ignoring case, punctuation, whitespace and Unicode form. An item of n
    words matches if at most ``floor(error_rate * n)`` word insertions, deletions or substitutions turn it into a
    contiguous span of the document; ``distance`` is the minimum number of edits. Documents and items that are null
    or have no words never match. Duplicate documents are evaluated independently, and matches are deduplicated.

    The benchmark is broadcast in blocks of ``block_characters``. A single block needs one scan and no shuffle.
    Multiple blocks need one scan each, and their matches are joined back to the documents; the result is the same.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items_df = benchmark.select(
        named(item_id).alias("item_id"), sanitise_text(item_text).alias("text")
    )
    matches_type = f"array<struct<distance: int, item_id: {items_df.schema['item_id'].dataType.simpleString()}>>"
    indexes = [
        share(docs.sparkSession, ItemIndex(block, error_rate))
        for block in _iter_blocks(items_df, block_characters)
    ]

    def add_matches(df: DataFrame, index: Broadcast) -> DataFrame:
        return map_rows(
            df,
            lambda doc: (index.value.search(doc),),
            f"matches {matches_type}",
            sanitise_text(text),
        )

    if len(indexes) == 1:
        result_df = add_matches(docs, indexes[0])
    else:
        digest_col = unique_column_name(docs, "text_digest")
        keyed_df = docs.withColumn(digest_col, F.sha2(sanitise_text(text), 256))
        hit_dfs = [
            add_matches(keyed_df, index).select(
                digest_col, F.explode("matches").alias("match")
            )
            for index in indexes
        ]
        matches_df = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy(digest_col)
            .agg(F.collect_set("match").alias("matches"))
        )
        result_df = lookup_join(
            keyed_df.drop("matches"), materialize(matches_df), digest_col, "left"
        ).drop(digest_col)
    matches = F.sort_array(
        F.array_distinct(F.coalesce("matches", F.array().cast(matches_type)))
    )
    return result_df.withColumns(
        {"matches": matches, "contaminated": F.size(matches) > 0}
    )


def _iter_blocks(
    items_df: DataFrame, block_characters: int
) -> Iterator[list[tuple[Any, str]]]:
    """Yield at least one block of items, holding one in memory at a time. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, text in items_df.filter(F.col("text") != "").toLocalIterator():
        if block and size + len(text) > block_characters:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def normalise_words(text: str) -> list[str]:
    """Tokenise text into alphanumeric words after NFKC normalisation and case folding."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


class ItemIndex:
    """Search index over a block of benchmark items. Each worker builds the automaton once."""

    def __init__(self, items: Sequence[tuple[Any, str]], error_rate: float):
        tokenised = ((item_id, normalise_words(text)) for item_id, text in items)
        self.items = [
            (item_id, words, int(error_rate * len(words)))
            for item_id, words in tokenised
            if words
        ]

    def search(self, text: str) -> list[tuple[int, Any]]:
        """Return ``(distance, item_id)`` for each item found in the text."""
        words, matches = normalise_words(text), []
        for item_idx, starts in self._likely_starts(words).items():
            item_id, pattern, max_edits = self.items[item_idx]
            windows = _merge_overlapping_windows(
                [
                    (max(0, start - max_edits), start + len(pattern) + max_edits)
                    for start in sorted(starts)
                ]
            )
            distance = min(
                min_substring_edit_distance(pattern, words[start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                matches.append((distance, item_id))
        return matches

    def _likely_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Return candidate start offsets for each item with a segment hit, assuming no edits before that segment."""
        starts = defaultdict(set)
        padded_text = f" {' '.join(words)} "
        char_offset = 0
        word_offset = 0
        for end, postings in self._pieces.iter(padded_text) if self.items else ():
            char_offset, word_offset = end, word_offset + padded_text.count(
                " ", char_offset, end
            )
            for item_idx, segment_end in postings:
                starts[item_idx].add(word_offset - segment_end)
        return starts

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        postings_by_segment = defaultdict(list)
        for item_idx, (_, words, max_edits) in enumerate(self.items):
            for start, end in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_segment[f" {' '.join(words[start:end])} "].append(
                    (item_idx, end)
                )
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton


def _merge_overlapping_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted windows that overlap, so that no word is compared with the same item twice."""
    merged = windows[:1]
    for start, end in windows[1:]:
        if start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged


def min_substring_edit_distance(pattern: Sequence[str], words: Sequence[str]) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any contiguous span of ``words``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for row, word in enumerate(pattern):
        match_masks[word] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = all_rows_mask, 0
    distance = min_distance = len(pattern)
    for word in words:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        min_distance = min(min_distance, distance)
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
        vertical_pos = (
            (horizontal_neg << 1) | ~((horizontal_pos << 1) | diagonal_zero)
        ) & all_rows_mask
    return min_distance
