"""Test the factorisation machine against its pairwise formula, and the quality classifier on held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order, prose
from tillwright.llm import quality_classifier, queries
from tillwright.llm.factorisation import FactorisationMachine, SparseRows
from tillwright.llm.quality_classifier import fit_quality_model, score_quality

# Synthetic texts. Those at even indices are deliberately corrupted to serve as low-quality examples.
TEXTS = [
    prose(seed, 40) if seed % 2 else prose(seed, 40).upper().replace(" ", "$$ ")
    for seed in range(60)
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (4, 30))
    features = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    weights = parameters[0, features] * values
    factors = (parameters[1:, features] * values).T
    logit = weights.sum() + sum(
        left @ right for left, right in combinations(factors, 2)
    )
    actual = FactorisationMachine(parameters).probabilities(
        SparseRows(np.array([0, 12]), features, values)
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_nonlinear_feature_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    labels = np.array([1, 0, 0, 1])
    model = FactorisationMachine.untrained(4, 4).trained(
        rows, labels, np.zeros(4), steps=400, seed=0
    )
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_held_out_accuracy(spark, sample_store):
    scored = queries.quality_classifier(spark, sample_store).toPandas()
    held_out = scored[scored.held_out].merge(
        spark.read.parquet(f"{sample_store}/labels.parquet").toPandas()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_training_caps_sample_size_and_ignores_partitioning_and_duplicates(
    spark, monkeypatch
):
    recorded_sizes = []
    original_train = quality_classifier._train_and_mix

    def train_spy(machine, examples, shards, seed):
        recorded_sizes.append((examples.count(), shards))
        return original_train(machine, examples, shards, seed)

    monkeypatch.setattr(quality_classifier, "_SHARD_ROWS", 20)
    monkeypatch.setattr(quality_classifier, "_train_and_mix", train_spy)
    docs = documents(spark, TEXTS)
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    baseline_model = fit_quality_model(docs, labels, max_examples=40)
    repartitioned_model = fit_quality_model(
        docs.union(docs).repartition(7), labels.union(labels), max_examples=40
    )
    assert set(recorded_sizes) == {(40, 2)}
    assert np.array_equal(
        baseline_model.machine.parameters, repartitioned_model.machine.parameters
    )
    assert [
        round(score) for score in in_order(score_quality(docs, baseline_model), "score")
    ] == [0, 1] * 30


def test_handles_edge_case_texts_labels_and_metadata(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"size": F.length("text"), "site": F.substring("text", 1, 1)}
    )
    labels = spark.createDataFrame(
        [(0, 0), (4, 1), (4, 0), (5, None), (6, 7), (8, 1), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    scores = in_order(
        score_quality(docs, fit_quality_model(docs, labels, metadata=["size", "site"])),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] < 0.3 < scores[4] < 0.7 < scores[8]
    assert scores[5] == scores[6]


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, ["some words", None])
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert in_order(score_quality(docs, model), "score") == [0.5, 0.5]
