"""Apply a scanner to a DataFrame's text column to list or mask the matching spans."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_rows
from tillwright.llm.columns import named, unique_column_name, sanitise_text
from tillwright.llm.spans import SPANS_TYPE, Span, mask_spans

Scanner = Callable[[str], list[Span]]


def with_spans(docs: DataFrame, scan: Scanner, text: str) -> DataFrame:
    """Add a ``spans`` column, which is an empty array for null or empty text."""
    return map_rows(
        docs,
        lambda doc_text: (scan(doc_text),),
        f"spans {SPANS_TYPE}",
        sanitise_text(text),
    )


def with_masked_text(docs: DataFrame, scan: Scanner, text: str) -> DataFrame:
    """Add ``spans`` and ``masked_text`` columns. Null texts and texts with no matches pass through unchanged."""

    def scan_and_mask(doc_text: str) -> tuple[list[Span], str | None]:
        spans = scan(doc_text)
        return spans, mask_spans(doc_text, spans) if spans else None

    temp_col = unique_column_name(docs, "changed_text")
    scanned = map_rows(
        docs,
        scan_and_mask,
        f"spans {SPANS_TYPE}, {temp_col} string",
        sanitise_text(text),
    )
    return scanned.withColumn("masked_text", F.coalesce(temp_col, named(text))).drop(
        temp_col
    )
