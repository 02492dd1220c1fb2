"""Test the corpus pipeline stage by stage and end to end on a small synthetic corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import in_order, prose
from tillwright.llm.byte_bpe import decode
from tillwright.workspace import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose("item", 30)
TEXTS = {
    0: prose(0, 3000),
    1: prose(1, lang="bb"),
    2: f"{prose(2)} Write to ann [at] example.org",
    10: None,
    11: "",
    12: "12 34",
    13: prose(3, lang="cc"),
    20: prose(0, 3000).upper() + " ka",
    30: f"{prose(4)} {BENCHMARK_ITEM} {prose(5)}",
}


def write_input_tables(spark, input_dir, texts):
    languages = {0: "aa", 1: "bb", 10: "aa"}
    rows = [
        (doc_id, text, languages.get(doc_id), None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "score", "accepted", "fingerprint", "identity", "spans", "a.b"],
        F.lit("mine"),
    )
    spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{input_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path, ranks):
    input_dir = write_input_tables(spark, tmp_path, TEXTS)
    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    input_df, accepted_df, deduplicated_df, decontaminated_df, masked_df, encoded_df = (
        results
    )

    assert all(
        docs.dtypes == input_df.dtypes
        for docs in (accepted_df, deduplicated_df, decontaminated_df, masked_df)
    )
    assert in_order(accepted_df, "doc_id") == sorted([0, 1, 2, 20, 30] * 2)
    assert in_order(deduplicated_df, "doc_id") == [0, 1, 2, 30]
    assert in_order(decontaminated_df, "doc_id") == [0, 1, 2]
    texts = [TEXTS[0], TEXTS[1], f"{prose(2)} Write to [EMAIL]"]
    assert in_order(masked_df, "text", "n_chars", "spans") == [
        (text, len(text), "mine") for text in texts
    ]
    assert in_order(decode(encoded_df, ranks), "decoded") == [
        text.encode() for text in texts
    ]
    assert sorted(corpus_pipeline.run(spark, input_dir).collect()) == sorted(
        encoded_df.collect()
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 1, 3, 3, 3])),
)
def test_stage_handles_all_null_rows(spark, tmp_path, stage, n_kept):
    docs = spark.createDataFrame(
        [(None,) * 5, (None,) * 5, (1, "", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert (
        len(stage(spark, docs, write_input_tables(spark, tmp_path, {})).collect())
        == n_kept
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, {}))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )
