"""Test SimHash fingerprints, the grid join and duplicate groups against brute-force Python references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, prose
from tests.support import assert_rows_equal
from tillwright.llm import queries
from tillwright.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def reference_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(labels, 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = random.Random(max_distance)
    centres = [
        0,
        2**64 - 1,
        2**63,
        int("01" * 32, 2),
        *(rng.getrandbits(64) for _ in range(4)),
    ]
    positions = [0, 1, 2, 3, 17, 31, 32, 61, 62, 63]
    points = {
        centre ^ sum(1 << bit for bit in rng.sample(positions, rng.randrange(4)))
        for centre in centres * 30
    }
    expected = [
        pair
        for pair in combinations(points, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    df = spark.createDataFrame(
        [(signed(point),) for point in points], "fingerprint bigint"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(df, max_distance, segment_bits),
        [tuple(sorted(map(signed, pair))) for pair in expected],
    )


def test_grouping_handles_edge_cases_skew_and_transitive_matches(crowded):
    words = prose(0, 900).split()
    chain = [" ".join(words[start : start + 600]) for start in range(0, 120, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\twords",
        "É",
        "é",
        *[prose(1)] * 40,
        *chain,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_components(fingerprints)
    actual = in_order(
        find_near_duplicate_groups(documents(crowded, texts)),
        "fingerprint",
        "component_id",
    )
    assert actual == list(zip(map(signed, fingerprints), groups))
    assert (
        max(
            (bits ^ fingerprints[group]).bit_count()
            for bits, group in zip(fingerprints, groups)
        )
        > 2
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1).upper()),
        (3, prose(1).upper()),
        (None, prose(1)),
        (3, prose(2)),
    ]
    rows += [(None, prose(3)), (None, prose(3)), (9, None), (10, "")]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert_rows_equal(
        drop_near_duplicates(docs_df), [rows[1], rows[4], rows[5], rows[7]]
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs_df).select("component_id"),
        zip([3] * 5 + [None] * 2 + [9] * 2),
    )


def test_deduplication_shuffles_text_column_once(crowded, capsys):
    drop_near_duplicates(documents(crowded, ["a", "b"])).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_sample_corpus_matches_reference(spark, sample_store, sample_documents):
    fingerprints = [reference_fingerprint(text) for text in sample_documents["text"]]
    component_ids = [
        sample_documents["doc_id"][group]
        for group in reference_components(fingerprints)
    ]
    actual = in_order(
        queries.simhash_groups(spark, sample_store), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{bits:016x}", component_id)
        for bits, component_id in zip(fingerprints, component_ids)
    ]
