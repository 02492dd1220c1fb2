"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, prose
from tillwright.llm import queries
from tillwright.llm.decontamination import (
    ItemIndex,
    normalise_words,
    detect_contamination,
    min_substring_edit_distance,
)

# Synthetic benchmark items.
QUESTION = "Which of the seven rivers that cross the northern plain reaches the sea first in spring"
UNSPACED = "北の平野を流れる川はどれですか"
WORDS = st.lists(st.sampled_from(["a", "b", "c", "ab"]), max_size=80)


def reference_edit_distance(pattern, words):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in words:
        previous, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (word != pattern_word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@given(WORDS.filter(bool), WORDS, st.integers(1, 9))
def test_bit_parallel_distance_matches_reference(pattern, words, repeats):
    assert min_substring_edit_distance(
        pattern * repeats, words * 3
    ) == reference_edit_distance(pattern * repeats, words * 3)


@given(
    st.lists(WORDS.filter(bool), min_size=3, max_size=6),
    WORDS,
    st.sampled_from([0, 0.2, 0.34, 0.5, 0.9]),
)
def test_index_finds_all_matches_within_edit_threshold(items, words, edit_rate):
    words = words + items[0][1:] + words[:3]
    distances = [
        (reference_edit_distance(item, words), item_id)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (distance, item_id)
        for distance, item_id in distances
        if distance <= int(edit_rate * len(items[item_id]))
    ]
    assert sorted(
        ItemIndex(list(enumerate(map(" ".join, items))), edit_rate).search(
            " ".join(words)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("block_characters", [10**6, 20])
def test_detects_contamination_with_single_or_multiple_blocks(
    crowded, block_characters
):
    three_edits = (
        QUESTION.replace("seven ", "")
        .replace("northern", "southern")
        .replace("sea", "open sea")
    )
    cases = [
        (f"{prose(1, 5000)} {QUESTION}", [(0, 1)]),
        (QUESTION.upper().replace(" ", ",\n"), [(0, 1)]),
        (f"{prose(2)} {three_edits}? 問題:{UNSPACED}答え", [(0, 2), (3, 1)]),
        (three_edits.replace("spring", "autumn"), []),
        *[(QUESTION, [(0, 1)])] * 20,
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, UNSPACED),
        (3, None),
        (4, ""),
        (None, "?!"),
    ]
    benchmark = crowded.createDataFrame(items, "item_id bigint, text string")
    docs = documents(crowded, [text for text, _ in cases])
    result_df = detect_contamination(docs, benchmark, block_characters=block_characters)
    assert in_order(result_df, "matches", "contaminated") == [
        (matches, bool(matches)) for _, matches in cases
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        documents(spark, [QUESTION]),
        spark.createDataFrame([], "item_id string, text string"),
    )
    assert in_order(result_df, "contaminated") == [False]


def test_sample_corpus_matches_substring_search(spark, sample_store, sample_documents):
    def normalise_and_pad(text):
        return f" {' '.join(normalise_words(text))} "

    items = [
        normalise_and_pad(text)
        for text in pq.read_table(f"{sample_store}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    expected = [
        sum(item in text for item in items)
        for text in map(normalise_and_pad, sample_documents["text"])
    ]
    assert (
        in_order(queries.benchmark_decontamination(spark, sample_store), "n_items")
        == expected
    )
    assert any(expected)
