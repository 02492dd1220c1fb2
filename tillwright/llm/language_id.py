"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, Quantum Interaction 2016).

Each letter maps to a random bipolar vector. A trigram vector is the product of its letter vectors, each rotated
by its position. A text is encoded as the weighted sum of its trigram vectors, and a language prototype is the same
sum over all texts in that language. Weights are sublinear in the counts, so frequent trigrams do not dominate.

Prototype weights are the square roots of the counts. Rare trigrams therefore account for the same fraction of the
squared norm as of the language's text, no matter how many of them appear as the corpus grows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import limit_arrow_batch_size, map_rows, share
from tillwright.llm.characters import (
    build_character_class_table,
    to_code_points,
    is_mark,
)
from tillwright.llm.columns import named, sanitise_text

DIMENSIONS = 2048
MAX_LANGUAGES = 1000
UNDETERMINED = "und"

_LETTER_BITS = 21
_SPACE = ord(" ")
_CASELESS = 3
# Maximum number of binary vectors that can be summed without overflowing one byte per dimension.
_VECTOR_BATCH_SIZE = 255
# The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions).
_STDDEVS_ABOVE_CHANCE = 3
# Scores grow at most with the square root of text length, so this allows for texts 1/16 of the typical length.
_MEAN_SCORE_FRACTION = 0.25


class TrigramSpace:
    """Random vectors for letters and trigrams, computed on demand from code points rather than stored."""

    def __init__(self, dimensions: int = DIMENSIONS):
        if dimensions < 256 or dimensions % 64:
            raise ValueError(
                "the dimensions must be a multiple of 64, and at least 256"
            )
        self.dimensions = dimensions

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct trigrams and their counts, after lowercasing and normalising word separators to one space.

        Each caseless letter is also counted as a single-letter word. Scripts with thousands of letters are
        caseless, and two texts in such a script share many letters but very few trigrams.
        """
        codes = to_code_points(f" {text.lower()} ")
        char_classes = self._kinds[codes]
        in_word = char_classes > 0
        codes = np.where(in_word, codes, _SPACE).astype(np.int64)
        trigrams = (
            codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:]
        )
        unigrams = (
            _SPACE << 2 * _LETTER_BITS
            | codes[char_classes == _CASELESS] << _LETTER_BITS
            | _SPACE
        )
        return np.unique(
            np.concatenate([trigrams[in_word[1:-1]], unigrams]), return_counts=True
        )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one vector per trigram, bit-packed into uint64s. A set bit encodes -1, so multiplication is XOR."""
        codes = [
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
            for position in range(3)
        ]
        letters, index = np.unique(np.concatenate(codes), return_inverse=True)
        vectors, (last, middle, first) = self._letter_vectors(letters), index.reshape(
            3, -1
        )
        return (
            np.roll(vectors, 2, axis=1)[first]
            ^ np.roll(vectors, 1, axis=1)[middle]
            ^ vectors[last]
        )

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the bipolar trigram vectors. Weights must be non-negative integers."""
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(trigrams), 32 * _VECTOR_BATCH_SIZE):
            chunk = slice(start, start + 32 * _VECTOR_BATCH_SIZE)
            vectors = self.bind(trigrams[chunk])
            for bit in range(int(weights[chunk].max()).bit_length()):
                negative_counts += (
                    self._count_bits(vectors[weights[chunk] >> bit & 1 == 1]) << bit
                )
        return weights.sum() - 2 * negative_counts

    def _count_bits(self, vectors: np.ndarray) -> np.ndarray:
        counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            bits = np.unpackbits(
                vectors[start : start + _VECTOR_BATCH_SIZE].view(np.uint8), axis=1
            )
            counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
        return counts

    def _letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Generate vectors with SplitMix64 (Steele, Lea and Flood, OOPSLA 2014), one counter per letter and uint64."""
        n_blocks = self.dimensions // 64
        state = (letters[:, None] * n_blocks + np.arange(1, n_blocks + 1)).astype(
            np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return state ^ state >> np.uint64(31)

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Class lookup by code point: nonzero for letters and combining marks, ``_CASELESS`` for caseless letters."""
        return build_character_class_table(
            pc.utf8_is_alpha,
            is_mark,
            lambda chars: pc.match_substring_regex(chars, r"\p{Lo}"),
        )


class LanguageProfiles(NamedTuple):
    """Languages in alphabetical order, each with a unit-norm prototype and a minimum score for acceptance."""

    space: TrigramSpace
    languages: list[str]
    prototypes: np.ndarray
    min_scores: dict[str, float]

    def cosines(self, text: str) -> np.ndarray:
        """Return the cosine similarity between each prototype and ``text``, which must contain a letter."""
        trigrams, counts = self.space.count(text)
        vector = self.space.bundle(trigrams, _rounded_sqrt(np.sqrt(counts))).astype(
            np.float64
        )
        return np.einsum("ld,d->l", self.prototypes, vector) / math.sqrt(
            np.square(vector).sum()
        )

    def closest(self, text: str) -> tuple[str, float]:
        """Return the best-matching language and its cosine similarity to ``text``, which must contain a letter."""
        if not self.languages:
            return UNDETERMINED, 0.0
        similarities = self.cosines(text)
        return self.languages[similarities.argmax()], min(
            1.0, max(0.0, float(similarities.max()))
        )


def fit_language_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Fit a prototype and a minimum score for each ``lang`` value, using all rows with a non-null label and text.

    Trigrams are aggregated by ``(lang, trigram)`` to avoid skew from a dominant language. Sums are integers, so
    the result is independent of partitioning. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    space = TrigramSpace(dimensions)
    shared_space = share(docs.sparkSession, space)
    limit_arrow_batch_size(docs.sparkSession)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _group_by_language(batches):
            trigrams, counts = shared_space.value.count(
                " ".join(rows["text"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": trigrams,
                    "n": counts,
                }
            )

    def bundle_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _group_by_language(batches):
            vector = shared_space.value.bundle(
                rows["trigram"].to_numpy(), _rounded_sqrt(rows["n"].to_numpy())
            )
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = docs.select(
        named(lang).cast("string").alias("lang"), sanitise_text(text).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        count_trigrams, "lang string, trigram bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
    )
    partial_sums = totals.mapInArrow(
        bundle_trigrams, "lang string, vector array<bigint>"
    ).select("lang", F.posexplode("vector"))
    sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    vector_rows = sorted(vectors.take(MAX_LANGUAGES + 1))
    if len(vector_rows) > MAX_LANGUAGES:
        raise ValueError(f"the column {lang} names more than {MAX_LANGUAGES} languages")
    prototypes = np.array([vector for _, vector in vector_rows], np.float64).reshape(
        -1, dimensions
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    profiles = LanguageProfiles(
        space, [language for language, _ in vector_rows], prototypes, {}
    )
    return profiles._replace(min_scores=_compute_min_scores(labelled, profiles))


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    min_score: float | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns, computed from the full text without a shuffle.

    ``score`` is the cosine similarity to the closest prototype, clipped at 0; ties are broken by language name. A
    text is accepted if it reaches ``min_score``, which defaults to that language's fitted threshold. Null texts and
    texts without letters get ``und``, score 0 and are rejected. Empty profiles predict ``und`` for every text and
    by default accept any text containing a letter. Duplicate rows are scored independently.
    """
    shared_profiles = share(docs.sparkSession, profiles)

    def predict(doc_text: str) -> tuple[str, float, bool]:
        if not any(map(str.isalpha, doc_text)):
            return UNDETERMINED, 0.0, False
        language, score = shared_profiles.value.closest(doc_text)
        threshold = (
            shared_profiles.value.min_scores.get(language, 0.0)
            if min_score is None
            else min_score
        )
        return language, score, score >= threshold

    return map_rows(
        docs,
        predict,
        "lang_pred string, score double, accepted boolean",
        sanitise_text(text),
    )


def _compute_min_scores(
    labelled: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Compute each language's threshold: a fraction of its texts' mean score, capped at the above-chance level.

    A quantile threshold would reject a fixed fraction of even the cleanest corpus.
    """
    shared_profiles = share(labelled.sparkSession, profiles)
    language_index = {language: i for i, language in enumerate(profiles.languages)}

    def score_against_label(language: str, doc_text: str) -> tuple[float | None]:
        if language not in language_index or not any(map(str.isalpha, doc_text)):
            return (None,)
        return (
            max(
                0.0,
                float(
                    shared_profiles.value.cosines(doc_text)[language_index[language]]
                ),
            ),
        )

    scored = map_rows(
        labelled, score_against_label, "score double", F.col("lang"), F.col("text")
    )
    # Aggregate as decimals so the result does not depend on summation order.
    means = scored.groupBy("lang").agg(
        F.avg(F.col("score").cast("decimal(10,9)")).cast("double").alias("mean")
    )
    above_chance = _STDDEVS_ABOVE_CHANCE / math.sqrt(profiles.space.dimensions)
    return {
        lang: min(above_chance, _MEAN_SCORE_FRACTION * mean)
        for lang, mean in means.dropna().collect()
    }


def _rounded_sqrt(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.sqrt(counts)).astype(np.int64)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        indices_by_language = defaultdict(list)
        for i, language in enumerate(batch["lang"].to_pylist()):
            indices_by_language[language].append(i)
        yield from (
            (language, batch.take(indices))
            for language, indices in indices_by_language.items()
        )
