"""Test quality metrics against a Python reference, and filtering on synthetic and labelled documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, prose
from tillwright.llm import queries
from tillwright.llm.quality_rules import (
    LanguageBaseline,
    apply_quality_rules,
    fit_language_baselines,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELLED_SCHEMA = "text string, lang string"


def reference_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def distance(p, q):
    def entropy(probabilities):
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n \nx\r\n \nx\n<#|>",
        prose(1),
    ]
    scored_df = apply_quality_rules(documents(spark, texts), [])
    assert in_order(scored_df, *METRIC_COLUMNS) == [
        reference_metrics(text) for text in texts
    ]
    assert in_order(scored_df.where("kept"), "closest_lang") == [None]


def test_baselines_use_medians_and_break_ties_lexicographically(spark):
    rows = [("b a c Zz 11 ..", "x")] * 3 + [
        ("$$$ $$$ $$$ $$$", "x"),
        (None, "x"),
        ("rare", "y"),
        ("a a a a a", None),
    ]
    (baseline,) = fit_language_baselines(
        spark.createDataFrame(rows, LABELLED_SCHEMA), common_words=2, min_words=5
    )
    assert baseline.words == ["Zz", "a"]
    assert baseline.word_shares == pytest.approx([3 / 22, 3 / 22, 16 / 22])
    assert baseline.character_shares == pytest.approx(
        [9 / 14, 1 / 14, 2 / 14, 2 / 14, 0], abs=0.001
    )


def test_distances_match_jensen_shannon_and_ties_break_by_language_name(spark):
    baseline = LanguageBaseline(
        "x", [0.7, 0.1, 0.0, 0.2, 0.0], ["of", "to"], [0.1, 0.2, 0.7]
    )
    row = apply_quality_rules(
        documents(spark, ["of of Ab 1, $"]), [baseline._replace(lang="y"), baseline]
    ).first()
    assert row.closest_lang == "x"
    assert row.character_distance == pytest.approx(
        distance([9 / 13, *[1 / 13] * 4], baseline.character_shares)
    )
    assert row.word_distance == pytest.approx(
        distance([0.4, 0, 0.6], baseline.word_shares)
    )


def test_divergence_filter_rejects_low_quality_text_and_keeps_prose(spark):
    corpus = [
        (prose(seed, lang=lang), lang) for seed in range(20) for lang in ("aa", "bb")
    ]
    baselines = fit_language_baselines(spark.createDataFrame(corpus, LABELLED_SCHEMA))
    clean = prose(99, 600)
    # Deliberately low-quality texts: uppercased, symbols injected, short words removed, and an unknown language.
    noisy = [
        clean.upper(),
        clean.replace(" ", "** "),
        " ".join(re.findall(r"\w{4,}", clean)),
        prose(1, 600, "cc"),
    ]
    scored_df = apply_quality_rules(
        documents(spark, [clean, prose(98, 50, "bb"), *noisy]), baselines
    )
    assert (
        in_order(scored_df, "base_failed", "kept")
        == [(False, True)] * 2 + [(False, False)] * 4
    )
    assert in_order(scored_df, "closest_lang")[:2] == ["aa", "bb"]


def test_filters_sample_corpus_without_python_udfs_or_shuffle(
    spark, sample_store, sample_documents, capsys
):
    apply_quality_rules(
        spark.read.parquet(f"{sample_store}/documents.parquet"), []
    ).where("kept").explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)

    scored_df = queries.quality_rules(spark, sample_store)
    assert in_order(scored_df, *METRIC_COLUMNS) == [
        reference_metrics(text) for text in sample_documents["text"]
    ]
    labelled_df = scored_df.where(~F.col("base_failed")).join(
        spark.read.parquet(f"{sample_store}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98
