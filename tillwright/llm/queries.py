"""Queries that run each operator on a full table. Each takes a SparkSession and a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import byte_bpe, personal_data, secret_scan
from tillwright.llm.decontamination import detect_contamination
from tillwright.llm.html_extraction import extract_main_text
from tillwright.llm.language_id import identify_language, fit_language_profiles
from tillwright.llm.quality_classifier import fit_quality_model, score_quality
from tillwright.llm.quality_rules import apply_quality_rules, fit_language_baselines
from tillwright.llm.simhash import find_near_duplicate_groups
from tillwright.llm.token_counts import count_tokens
from tillwright.llm.vocabularies import (
    RANKS_FILE,
    WORD_PIECES_FILE,
    read_token_ranks,
    read_word_pieces,
    get_tokenizer_path,
)
from tillwright.operators.skew import ensure_min_parallelism

QUALITY_THRESHOLD = 0.3


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    vocabulary = read_word_pieces(get_tokenizer_path(WORD_PIECES_FILE))
    return count_tokens(_read_documents(spark, data_dir), vocabulary).drop("text")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    ranks = read_token_ranks(get_tokenizer_path(RANKS_FILE))
    return byte_bpe.round_trip(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on 80% of the labels, holding out the other 20%."""
    docs = _read_documents(spark, data_dir, "n_chars")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, _table(spark, data_dir, "labels").filter(~held_out), metadata=["n_chars"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items and their word-level distances."""
    flagged = detect_contamination(
        _read_documents(spark, data_dir), _table(spark, data_dir, "benchmark")
    )
    items = F.transform(
        "matches",
        lambda match: F.format_string(
            "item %s at distance %d", match.item_id, match.distance
        ),
    )
    n_items = F.size("matches").cast("bigint").alias("n_items")
    return flagged.select(
        "doc_id", "contaminated", n_items, F.array_join(items, ", ").alias("items")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents to keep, using language baselines fitted on the corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    return apply_quality_rules(docs, fit_language_baselines(docs)).drop("text", "lang")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document and count the pattern matches."""
    return _build_span_report(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        secret_scan.PATTERN_KINDS,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted on two thirds of the corpus, holding out the rest."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _assign_fold(3) == 1
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the unobfuscated matches."""
    return _build_span_report(
        personal_data.find_personal_data(_read_documents(spark, data_dir)),
        personal_data.KINDS,
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = ensure_min_parallelism(
        _table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_min_parallelism(_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _build_span_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of pattern-matched spans, plus all spans as comma-separated ``kind:start:end``."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
