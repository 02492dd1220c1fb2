"""Unsupervised quality rules that compare each document against per-language baselines.

Each baseline has two histograms fitted on the full corpus: character classes and the language's most common words.
A document is kept if it is long enough, is not repetitive, and both of its histograms are within a Jensen-Shannon
distance threshold of the same baseline. All logic uses native Spark expressions; no Python runs on the executors.
"""

import json
import math
import string
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.columns import add_struct_fields, let, named, sanitise_text

COMMON_WORDS = 20
MIN_REFERENCE_WORDS = 1000
MAX_LANGUAGES = 1000

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
# Character classes: lowercase or caseless letters plus whitespace, uppercase letters, sentence punctuation, digits.
_CLASSES = (
    _SPACE + r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r""".,;:?'"()\-\p{Pi}\p{Pf}¿。、，""",
    r"\p{N}",
)
_PLAIN_WORD = r"\A[\p{L}\p{M}']{1,32}\z"
_BASELINES_TYPE = "array<struct<lang: string, character_shares: array<double>, words: array<string>, word_shares: array<double>>>"


class LanguageBaseline(NamedTuple):
    """Expected proportions of character classes and ``words``. The last ``word_shares`` bin covers all other words."""

    lang: str
    character_shares: list[float]
    words: list[str]
    word_shares: list[float]


class QualityThresholds(NamedTuple):
    """Rule thresholds. Distance limits apply to long documents and are relaxed for sampling noise in shorter ones."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.175
    max_word_distance: float = 0.26


def fit_language_baselines(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    common_words: int = COMMON_WORDS,
    min_words: int = MIN_REFERENCE_WORDS,
) -> list[LanguageBaseline]:
    """Fit a baseline for each non-null ``lang`` with at least ``min_words`` words, using all rows.

    Character classes use the median per-document proportion, rounded to three decimals, so low-quality documents do
    not distort the baseline. Words are aggregated by ``(lang, word)`` to avoid skew from a dominant language, and
    frequency ties are broken alphabetically. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        named(lang).cast("string").alias("lang"), sanitise_text(text).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    word, n = F.col("word"), F.col("n")

    char_counts = add_struct_fields(
        labelled, _count_characters(F.col("text")), ["n_chars", "n_symbols", "classes"]
    )
    shares = (
        F.round(F.try_divide(F.col("classes")[i], "n_chars"), 3)
        for i in range(len(_CLASSES) + 1)
    )
    medians = char_counts.groupBy("lang").agg(
        F.array(*map(F.median, shares)).alias("medians")
    )

    counts = labelled.select(
        "lang", F.explode(_split_words(F.col("text"))).alias("word")
    )
    counts = counts.groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = (
        counts.groupBy("lang")
        .agg(F.sum(n).alias("n_words"))
        .filter(F.col("n_words") >= min_words)
    )
    is_plain = word.rlike(_PLAIN_WORD)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(is_plain.desc(), n.desc(), word)
    )
    top_words = (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= common_words)
        .filter(is_plain)
    )
    word_lists = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", word, n))).alias("common")
    )

    language_stats = (
        totals.join(medians, "lang")
        .join(word_lists, "lang", "left")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the column {lang} names more than {MAX_LANGUAGES} languages")
    baselines = []
    for language, n_words, class_medians, common in sorted(language_stats):
        word_counts = [entry.n for entry in common or []]
        word_shares = [
            count / n_words for count in (*word_counts, n_words - sum(word_counts))
        ]
        class_shares = [median / (sum(class_medians) or 1) for median in class_medians]
        baselines.append(
            LanguageBaseline(
                language,
                class_shares,
                [entry.word for entry in common or []],
                word_shares,
            )
        )
    return baselines


def apply_quality_rules(
    docs: DataFrame,
    baselines: Sequence[LanguageBaseline],
    text: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags, computed from the full text without a shuffle.

    * ``n_words`` counts words delimited by ASCII whitespace; ``word_chars`` is their total length in code points.
    * ``n_symbols`` counts the characters ``#*$%&|<>``.
    * ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    * ``n_repeat_words`` counts words covered by any word trigram that occurs more than once.
    * ``base_failed`` is true if the text has too few words or too many repeated words.
    * ``closest_lang``, ``character_distance`` and ``word_distance`` describe the closest baseline relative to the
      thresholds, with ties broken by language name. They are null if there are no words or no baselines.
    * ``kept`` is false if ``base_failed`` is true or either distance exceeds its threshold.

    Null or empty texts get zero counts and are not kept. Duplicate rows are evaluated independently.
    """
    baselines_col = F.from_json(
        F.lit(json.dumps([baseline._asdict() for baseline in baselines])),
        _BASELINES_TYPE,
    )
    vocabulary = sorted({word for baseline in baselines for word in baseline.words})

    def build_metrics_struct(
        doc_text: Column, words: Column, char_counts: Column
    ) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            *(
                char_counts[name].alias(name)
                for name in ("n_chars", "n_symbols", "classes")
            ),
            _count_duplicate_lines(doc_text).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _count_word_occurrences(words, vocabulary).alias("common"),
        )

    def compute_metrics(doc_text: Column) -> Column:
        parsed = F.struct(
            _split_words(doc_text).alias("words"),
            _count_characters(doc_text).alias("characters"),
        )
        return let(
            parsed,
            lambda fields: build_metrics_struct(
                doc_text, fields.words, fields.characters
            ),
        )

    def build_output_columns(doc: Column, closest: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * doc.n_repeat_words > thresholds.max_repeated_percent * doc.n_words
        )
        base_failed = (doc.n_words < thresholds.min_words) | is_repetitive
        return {
            **{
                name: doc[name]
                for name in (
                    "n_words",
                    "word_chars",
                    "n_symbols",
                    "n_dup_lines",
                    "n_repeat_words",
                )
            },
            "base_failed": base_failed,
            "kept": ~base_failed & F.coalesce(closest.strain <= 1, F.lit(True)),
            **{
                name: closest[name]
                for name in ("closest_lang", "character_distance", "word_distance")
            },
        }

    def evaluate_rules(doc: Column) -> Column:
        comparisons = F.when(
            doc.n_words > 0,
            F.transform(
                baselines_col,
                lambda baseline: _compare_to_baseline(doc, baseline, thresholds),
            ),
        )
        return let(
            F.array_min(comparisons),
            lambda closest: F.struct(*build_output_columns(doc, closest).values()),
        )

    metrics = let(sanitise_text(text), compute_metrics)
    return add_struct_fields(
        docs, let(metrics, evaluate_rules), list(build_output_columns(metrics, metrics))
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance between ``counts / total`` and ``shares``: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        shares,
        lambda n, expected: kl_term(n / total, expected) + kl_term(expected, n / total),
    )
    return F.sqrt(
        F.greatest(
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / 2, F.lit(0.0)
        )
    )


def _compare_to_baseline(
    doc: Column, baseline: Column, thresholds: QualityThresholds
) -> Column:
    """Return a struct of ``strain`` (the larger distance-to-threshold ratio), the language and both distances."""

    def append_other_count(counts: Column) -> Column:
        return F.array_append(
            counts,
            F.aggregate(
                counts, doc.n_words, lambda remaining, count: remaining - count
            ),
        )

    def normalise_distance(
        distance: Column, threshold: float, bins: Column, sample_size: Column
    ) -> Column:
        # Expected divergence of a sample drawn from the baseline itself, by the chi-squared approximation.
        sampling_noise = (F.size(bins) - 1) / (8 * math.log(2) * sample_size)
        return distance / F.sqrt(threshold**2 + sampling_noise)

    word_counts = F.transform(
        baseline.words,
        lambda word: F.coalesce(doc.common[word], F.lit(0)).cast("bigint"),
    )
    distances = F.array(
        jensen_shannon_distance(doc.classes, doc.n_chars, baseline.character_shares),
        jensen_shannon_distance(
            let(word_counts, append_other_count), doc.n_words, baseline.word_shares
        ),
    )
    return let(
        distances,
        lambda dists: F.struct(
            F.greatest(
                normalise_distance(
                    dists[0],
                    thresholds.max_character_distance,
                    baseline.character_shares,
                    doc.n_words,
                ),
                normalise_distance(
                    dists[1],
                    thresholds.max_word_distance,
                    baseline.word_shares,
                    doc.n_words,
                ),
            ).alias("strain"),
            baseline.lang.alias("closest_lang"),
            dists[0].alias("character_distance"),
            dists[1].alias("word_distance"),
        ),
    )


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. A single literal delimiter bypasses the regex engine and is much faster."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_characters(text: Column) -> Column:
    """Return a struct of ``n_chars``, ``n_symbols`` and ``classes`` (counts per ``_CLASSES`` entry, then unmatched)."""

    def remove_chars(column: Column, char_class: str) -> Column:
        return F.regexp_replace(column, f"[{char_class}]+", "")

    def count_classes(remaining: Column, lengths: list[Column]) -> Column:
        lengths = [*lengths, F.length(remaining).cast("bigint")]
        if len(lengths) <= len(_CLASSES):
            # Matching the most common characters as literals is several times faster than by Unicode category.
            prefiltered = (
                remove_chars(remaining, f" {string.ascii_lowercase}")
                if len(lengths) == 1
                else remaining
            )
            return let(
                remove_chars(prefiltered, _CLASSES[len(lengths) - 1]),
                lambda stripped: count_classes(stripped, lengths),
            )
        class_counts = F.array(
            *(longer - shorter for longer, shorter in pairwise(lengths)), lengths[-1]
        )
        n_symbols = lengths[-1] - F.length(remove_chars(remaining, _SYMBOLS))
        return F.struct(
            lengths[0].alias("n_chars"),
            n_symbols.alias("n_symbols"),
            class_counts.alias("classes"),
        )

    return let(text, lambda doc_text: count_classes(doc_text, []))


def _count_word_occurrences(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each vocabulary word present in ``words`` to its count."""

    def build_count_map(matches: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return F.struct(
                word, F.size(matches) - F.size(F.array_remove(matches, word))
            )

        return F.map_from_entries(F.transform(F.array_distinct(matches), build_entry))

    return let(F.filter(words, lambda word: word.isin(*vocabulary)), build_count_map)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated word trigram, sorting to find duplicates in O(n log n).

    Trigrams are first sorted as packed (hash, position) integers. Only those sharing a hash are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    candidates = _keep_duplicates_by_key(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram),
        lambda n: F.shiftright(n, 32),
    )
    repeats = _keep_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate.run
    )
    positions = F.flatten(
        F.transform(
            repeats,
            lambda repeat: F.array(*(repeat.start + offset for offset in range(3))),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _keep_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort primarily by that key."""

    def filter_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: (keys[i] == F.get(keys, i - 1))
            | (keys[i] == F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(elements),
        lambda ordered: let(
            F.transform(ordered, key), partial(filter_duplicates, ordered)
        ),
    )
