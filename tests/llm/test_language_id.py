"""Test bit-packed vector arithmetic against unpacked sign vectors, and language profiles on held-out texts."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, prose
from tillwright.llm import queries
from tillwright.llm.language_id import (
    TrigramSpace,
    identify_language,
    fit_language_profiles,
)

LABELLED_SCHEMA = "text string, lang string"
CORPUS = [(prose(seed, lang=lang), lang) for seed in range(8) for lang in ("aa", "bb")]
CORPUS += [(prose(0, lang="cc"), None), (None, "dd"), ("12", "ee")]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(spark.createDataFrame(CORPUS, LABELLED_SCHEMA))


def test_bundle_equals_weighted_sum_of_rotated_sign_products():
    space = TrigramSpace(256)
    trigrams, counts = space.count(
        " ".join(prose(1, 400, lang) for lang in ("aa", "bb", "cc"))
    )

    def unpack_signs(trigram, position):
        code_point = np.array([trigram >> 21 * position & (1 << 21) - 1])
        return np.roll(
            1
            - 2
            * np.unpackbits(space._letter_vectors(code_point).view(np.uint8)).astype(
                int
            ),
            64 * position,
        )

    expected = sum(
        n
        * unpack_signs(trigram, 2)
        * unpack_signs(trigram, 1)
        * unpack_signs(trigram, 0)
        for trigram, n in zip(trigrams, counts)
    )
    assert np.array_equal(
        space.bundle(np.tile(trigrams, 40), np.tile(counts, 40)), 40 * expected
    )


def test_accepts_known_languages_and_rejects_unknown(spark, profiles):
    texts = [
        prose(50),
        prose(51, 2, "bb").upper(),
        "ka " * 50 + prose(52, 3000, "bb"),
        prose(53, lang="cc"),
    ]
    actual = in_order(
        identify_language(documents(spark, texts), profiles), "lang_pred", "accepted"
    )
    assert profiles.languages == ["aa", "bb"]
    assert actual[:3] == [("aa", True), ("bb", True), ("bb", True)]
    assert actual[3] in [("aa", False), ("bb", False)]


def generate_han_texts(n_texts, skew):
    """Generate 100-character texts by sampling from 3,000 Han characters using a power law with exponent ``skew``."""
    rng = random.Random(n_texts)
    alphabet = [chr(0x4E00 + rank) for rank in range(3000)]
    cum_weights = list(accumulate((rank + 10) ** -skew for rank in range(3000)))
    return [
        "".join(rng.choices(alphabet, cum_weights=cum_weights, k=100))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("size", [120, 3000])
def test_accepts_large_alphabet_texts_regardless_of_corpus_size(spark, size):
    texts = generate_han_texts(size + 100, skew=1)
    rows = CORPUS + [
        (text, "zh" if index < size else None) for index, text in enumerate(texts)
    ]
    accepted_df = keep_known_languages(
        spark, spark.createDataFrame(rows, LABELLED_SCHEMA), ""
    )
    assert {row.text for row in accepted_df.collect()} == {
        *texts,
        *(text for text, lang in CORPUS if lang in ("aa", "bb")),
    }


def test_low_scoring_language_gets_lower_threshold(spark):
    texts = generate_han_texts(1500, skew=0.5)
    fitted_profiles = fit_language_profiles(
        spark.createDataFrame(
            CORPUS + [(text, "zh") for text in texts], LABELLED_SCHEMA
        )
    )
    result_df = identify_language(documents(spark, texts), fitted_profiles)
    assert set(in_order(result_df, "lang_pred", "accepted")) == {("zh", True)}
    assert (
        0
        < fitted_profiles.min_scores["zh"]
        < fitted_profiles.min_scores["aa"]
        == pytest.approx(3 / 2048**0.5)
    )
    assert not any(
        in_order(
            identify_language(
                documents(spark, texts[:9]), fitted_profiles, min_score=0.9
            ),
            "accepted",
        )
    )


def test_handles_edge_case_texts(spark, profiles):
    actual = in_order(
        identify_language(documents(spark, EDGE_CASE_TEXTS), profiles),
        "lang_pred",
        "score",
        "accepted",
    )
    assert actual[:4] == [("und", 0, False)] * 4
    assert all(
        language in profiles.languages and 0 <= score <= 1
        for language, score, _ in actual[4:]
    )


def test_profiles_ignore_partitioning_and_break_ties_alphabetically(spark, profiles):
    tied_corpus = CORPUS + [(text, "zz") for text, lang in CORPUS if lang == "bb"]
    refitted_profiles = fit_language_profiles(
        spark.createDataFrame(tied_corpus, LABELLED_SCHEMA).repartition(7)
    )
    assert np.array_equal(refitted_profiles.prototypes[:2], profiles.prototypes)
    assert refitted_profiles.closest(prose(9, lang="bb"))[0] == "bb"


def test_empty_profiles_reject_only_texts_without_letters(spark):
    empty_profiles = fit_language_profiles(
        spark.createDataFrame([("abc", None)], LABELLED_SCHEMA)
    )
    result_df = identify_language(documents(spark, ["abc", "1"]), empty_profiles)
    assert in_order(result_df, "lang_pred", "accepted") == [
        ("und", True),
        ("und", False),
    ]


def test_held_out_accuracy(spark, sample_store, sample_documents):
    actual = in_order(queries.language_id(spark, sample_store), "held_out", "lang_pred")
    held_out, predicted = map(np.array, zip(*actual))
    assert held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in sample_documents["doc_id"]
    ]
    assert (predicted == np.array(sample_documents["lang"]))[held_out].mean() > 0.99
