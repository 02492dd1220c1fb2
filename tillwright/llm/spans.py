"""Spans of text detected by a scanner. Offsets are zero-based code point indices, and the end is exclusive."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


class Span(NamedTuple):
    """A detected range of text. ``by_pattern`` is true if a fixed pattern matches the raw text."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the index of their kind in ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
