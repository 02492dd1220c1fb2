"""Preprocess raw documents into token IDs: filter by language, deduplicate, decontaminate, mask PII and tokenise.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py hdfs:///tables hdfs:///tokens

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright import build_session
from tillwright.llm import byte_bpe
from tillwright.llm.columns import named, sanitise_text
from tillwright.llm.decontamination import detect_contamination
from tillwright.llm.language_id import identify_language, fit_language_profiles
from tillwright.llm.personal_data import mask_personal_data
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.llm.vocabularies import RANKS_FILE, read_token_ranks, get_tokenizer_path
from tillwright.operators.skew import ensure_min_parallelism
from tillwright.workspace import materialize, scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column."""
    docs = ensure_min_parallelism(docs)
    return (
        identify_language(_pack_row_with_text(docs), fit_language_profiles(docs))
        .filter("accepted")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = detect_contamination(
        _pack_row_with_text(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    masked_length = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
    masked_row = (
        F.col("row")
        .withField("text", F.col("masked_text"))
        .withField("n_chars", masked_length)
    )
    row = F.when(F.size("spans") > 0, masked_row).otherwise(F.col("row"))
    return (
        mask_personal_data(_pack_row_with_text(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    The job fails if the token IDs do not decode back to the text. Null text is treated as empty.
    """
    ranks = read_token_ranks(get_tokenizer_path(RANKS_FILE))
    decoded_df = byte_bpe.round_trip(docs.select("doc_id", "text"), ranks)
    is_lossless = F.col("decoded") == sanitise_text("text").cast("binary")
    error_message = F.format_string(
        "the tokens of document %s do not decode to its text", "doc_id"
    )
    token_ids = F.when(is_lossless, F.col("token_ids")).otherwise(
        F.raise_error(error_message)
    )
    return decoded_df.select(
        "doc_id",
        token_ids.alias("token_ids"),
        F.size("token_ids").cast("bigint").alias("n_tokens"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_masking", mask_people),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all input columns into a ``row`` struct so operator output cannot overwrite them."""
    return docs.select("text", F.struct(*map(named, docs.columns)).alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
