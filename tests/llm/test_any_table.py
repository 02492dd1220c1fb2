"""Contract tests: every operator must handle empty input, duplicate rows and arbitrary column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import prose
from tests.support import assert_rows_equal
from tillwright.llm import byte_bpe
from tillwright.llm.decontamination import detect_contamination
from tillwright.llm.html_extraction import extract_main_text
from tillwright.llm.language_id import identify_language, fit_language_profiles
from tillwright.llm.personal_data import mask_personal_data
from tillwright.llm.quality_classifier import fit_quality_model, score_quality
from tillwright.llm.quality_rules import apply_quality_rules, fit_language_baselines
from tillwright.llm.secret_scan import mask_secrets
from tillwright.llm.simhash import find_near_duplicate_groups
from tillwright.llm.token_counts import count_tokens
from tillwright.llm.vocabularies import WordPieces

RANKS = {bytes([byte]): byte for byte in range(256)}
# Operators keyed by one of their output columns. Those that need a model fit it on their own input.
OPERATORS = {
    "n_tokens": lambda docs: count_tokens(docs, WordPieces(["ka"], ["ka"])),
    "decoded": lambda docs: byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS),
    "score": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs, metadata=["a.b"])
    ),
    "contaminated": lambda docs: detect_contamination(
        docs, docs, item_id="doc_id", block_characters=1500
    ),
    "kept": lambda docs: apply_quality_rules(
        docs, fit_language_baselines(docs, min_words=1)
    ),
    "spans": mask_secrets,
    "lang_pred": lambda docs: identify_language(docs, fit_language_profiles(docs)),
    "masked_text": mask_personal_data,
    "text": lambda docs: extract_main_text(docs, html="text"),
}
INTERNAL_COLUMN_NAMES = "id label host template changed_text text_digest fingerprint col pos n word first _salt a.b".split()
ROWS = [(1, prose(1), "aa", "//one.example", 1)] * 4 + [(None,) * 5]


def create_docs_with_conflicting_columns(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, url string, quality int"
    )
    conflicting_columns = [
        *INTERNAL_COLUMN_NAMES,
        *(name.upper() for name in OPERATORS if name != "text"),
        "matches",
        "token_ids",
    ]
    return docs.withColumns(
        {
            **dict.fromkeys(conflicting_columns, F.lit("mine")),
            "tags": F.create_map(F.lit(1), F.lit(2)),
        }
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(crowded, added, rows):
    result_df = OPERATORS[added](create_docs_with_conflicting_columns(crowded, rows))
    is_overwritten = ~F.col(added).cast("string").eqNullSafe("mine")
    actual_df = result_df.select(
        "doc_id", is_overwritten, *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
    )
    assert_rows_equal(
        actual_df,
        [(row[0], True, *["mine"] * len(INTERNAL_COLUMN_NAMES)) for row in rows],
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_near_duplicate_groups_ignore_unrelated_columns(spark, rows):
    groups = find_near_duplicate_groups(
        create_docs_with_conflicting_columns(spark, rows)
    )
    assert_rows_equal(groups.drop("fingerprint"), [(row[0], row[0]) for row in rows])
