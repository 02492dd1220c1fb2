"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010): each task trains the current model
on its shard of the examples, and the parameters are averaged. Examples are never collected to the driver.
"""

import math
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwright.llm.batches import map_batches, share
from tillwright.llm.columns import named, sanitise_text
from tillwright.llm.factorisation import FactorisationMachine, SparseRows
from tillwright.llm.words import Words
from tillwright.workspace import materialize

MAX_EXAMPLES = 24_000
FACTORS = 4

_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
# Each statistic is encoded as both a continuous and a binned feature, so the model can learn non-linear effects.
_STATISTICS, _BANDS = 13, 8
_STATISTICS_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
_N_FEATURES = _STATISTICS_OFFSET + _STATISTICS * (1 + _BANDS)
_SPARSE_PENALTY, _DENSE_PENALTY = 3e-2, 1e-3
_SHARD_ROWS, _MIXES, _STEPS_PER_MIX = 4000, 2, 100


class QualityModel(NamedTuple):
    """A trained factorisation machine and the names of the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    factors: int = FACTORS,
) -> QualityModel:
    """Train on the full text of up to ``max_examples`` labelled documents, sampled by lowest id hash.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Ids are deduplicated and their
    labels averaged. With no training examples, every score is 0.5. The model is independent of partitioning.
    """
    valid_labels = labels.select(
        named(doc_id).alias("id"), named(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()
    )
    # Downsample first so the final sort and limit receives few rows, regardless of the partition count.
    sample_fraction = (
        2 * max_examples / max(valid_labels.select("id").distinct().count(), 1)
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
    sample = (
        valid_labels.filter(sample_key < sample_fraction)
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sample = sample.orderBy(sample_key, "id").limit(max_examples)

    inputs = docs.select(
        named(doc_id).alias("id"),
        sanitise_text(text).alias("text"),
        _hash_metadata(docs, metadata),
    )
    schema = "features array<int>, values array<float>"
    featurised = map_batches(
        inputs.join(F.broadcast(sample), "id"),
        _extract_feature_arrays,
        schema,
        F.col("text"),
        F.col("metadata"),
    )
    deduplicated = featurised.groupBy("id").agg(
        F.min(F.struct("label", "features", "values")).alias("example")
    )
    examples = materialize(deduplicated.select("id", "example.*"))

    n_shards = math.ceil(examples.count() / _SHARD_ROWS)
    machine = FactorisationMachine.untrained(_N_FEATURES, factors if n_shards else 0)
    for iteration in range(_MIXES if n_shards else 0):
        machine = _train_and_mix(machine, examples, n_shards, seed=iteration)
    return QualityModel(machine, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, without a shuffle.

    The full text is scored in linear time. Null text is treated as empty, null metadata is treated as a separate
    category, and identical rows get identical scores.
    """
    shared_machine = share(docs.sparkSession, model.machine)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        return [shared_machine.value.probabilities(extract_features(texts, metadata))]

    return map_batches(
        docs,
        score_batch,
        "score double",
        sanitise_text(text),
        _hash_metadata(docs, model.metadata),
    )


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Extract features for a batch. Hashed word vectors are L2-normalised so long texts get no extra weight."""
    words, rows = Words(texts), np.arange(len(texts))
    normalised_words = pc.utf8_lower(pc.utf8_trim(words.distinct, ".,;:!?\"'()")).cast(
        pa.binary()
    )
    buckets = (
        np.fromiter(map(zlib.crc32, normalised_words.to_pylist()), np.int64)
        % _WORD_BUCKETS
    )
    pairs, counts = np.unique(
        words.owner * _WORD_BUCKETS + buckets[words.index], return_counts=True
    )
    doc_indices, buckets = np.divmod(pairs, _WORD_BUCKETS)
    term_freqs = counts / words.per_text[doc_indices]

    statistics = _compute_text_statistics(
        texts, words, np.bincount(doc_indices, np.square(term_freqs), len(texts))
    )
    stat_features = _STATISTICS_OFFSET + np.arange(_STATISTICS) * (1 + _BANDS)
    bin_features = (
        stat_features + 1 + np.minimum(statistics * _BANDS, _BANDS - 1).astype(np.int64)
    )
    metadata_features = _WORD_BUCKETS + metadata.flatten().to_numpy().reshape(
        len(texts), -1
    )
    dense_features = np.hstack(
        [
            np.broadcast_to(stat_features, bin_features.shape),
            bin_features,
            metadata_features,
        ]
    )
    dense_values = np.hstack(
        [
            statistics,
            np.full(bin_features.shape, 0.3),
            np.full(metadata_features.shape, 0.3),
        ]
    )

    entry_rows = np.concatenate([doc_indices, np.repeat(rows, dense_features.shape[1])])
    order = np.argsort(entry_rows, kind="stable")
    return SparseRows(
        np.append(0, np.cumsum(np.bincount(entry_rows))),
        np.concatenate([buckets, dense_features.ravel()])[order],
        np.concatenate([np.sqrt(term_freqs), dense_values.ravel()]).astype(np.float32)[
            order
        ],
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, concentration: np.ndarray
) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text. The first column is a constant bias term."""
    distinct = words.distinct
    n_words = np.maximum(words.per_text, 1)
    lengths = pc.utf8_length(distinct).to_numpy()
    word_masks = (
        pc.utf8_is_upper(distinct),
        pc.utf8_is_title(distinct),
        pc.utf8_is_alpha(distinct),
        pc.ends_with(distinct, "."),
        pc.match_substring_regex(distinct, "[0-9]"),
        pc.match_substring_regex(distinct, r"[#*$%&|<>{}=~^\\]|[!?]{2}"),
        lengths <= 3,
    )
    is_adjacent_repeat = (words.index[1:] == words.index[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    statistics = [
        np.ones(len(texts)),
        *(np.sqrt(words.total(mask) / n_words) for mask in word_masks),
        np.sqrt(
            np.bincount(words.owner[1:][is_adjacent_repeat], minlength=len(texts))
            / n_words
        ),
        np.sqrt(pc.count_substring(texts, "\n").to_numpy() / n_words),
        np.sqrt(concentration),
        words.total(lengths) / n_words / 16,
        np.log2(n_words) / 16,
    ]
    return np.minimum(np.column_stack(statistics), 1)


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket: numeric columns by order of magnitude, all others by value."""

    def hash_column(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(_METADATA_BUCKETS)
        )

    return F.array(*map(hash_column, metadata)).cast("array<bigint>").alias("metadata")


def _extract_feature_arrays(texts: pa.Array, metadata: pa.ListArray) -> list[pa.Array]:
    rows = extract_features(texts, metadata)
    offsets = rows.offsets.astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, entries)
        for entries in (rows.features.astype(np.int32), rows.values)
    ]


def _train_and_mix(
    machine: FactorisationMachine, examples: DataFrame, n_shards: int, seed: int
) -> FactorisationMachine:
    shared_machine = share(examples.sparkSession, machine)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("id")
        features = sorted_shard["features"].combine_chunks()
        values = sorted_shard["values"].combine_chunks()
        rows = SparseRows(
            features.offsets.to_numpy(),
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        penalties = np.where(
            np.arange(_N_FEATURES) < _WORD_BUCKETS, _SPARSE_PENALTY, _DENSE_PENALTY
        )
        trained = shared_machine.value.trained(
            rows, sorted_shard["label"].to_numpy(), penalties, _STEPS_PER_MIX, seed
        )
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [trained.parameters.tobytes()]}
        )

    sharded = examples.withColumn(
        "shard", F.pmod(F.hash("id"), F.lit(n_shards))
    ).repartitionByRange(n_shards, "shard")
    results = sorted(
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard int, parameters binary")
        .collect()
    )
    mean_parameters = np.mean(
        [np.frombuffer(parameters, np.float32) for _, parameters in results], axis=0
    )
    return FactorisationMachine(mean_parameters.reshape(machine.parameters.shape))
