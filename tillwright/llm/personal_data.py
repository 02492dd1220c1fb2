"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame

from tillwright.llm.disguises import DeobfuscatedText
from tillwright.llm.scanning import with_masked_text, with_spans
from tillwright.llm.spans import Span, in_order

KINDS = ("email", "ip", "card", "phone")

# (*SKIP) and the lookbehind prevent a long failed match from being retried at every character.
_EMAIL = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.(?:[a-z]{2,}|xn--[a-z0-9-]+)\Z")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column listing the PII found in the full text, without a shuffle.

    * ``email``: a local part, ``@`` and a domain with at least two labels.
    * ``ip``: four dot-separated octets, each at most 255.
    * ``card``: 12 to 19 digits that pass the Luhn check, optionally separated by spaces or hyphens.
    * ``phone``: ``+`` and 9 to 15 digits, with optional spaces, parentheses, dots and hyphens.

    The text is scanned as is, then again after normalising homoglyphs, accents, spacing, spelled-out digits and
    obfuscated symbols. Matches found only by the second pass have ``by_pattern`` set to false; their offsets still
    refer to the original text. Spans are sorted by start offset, then by kind in the order above. Null or empty
    texts have no spans. Runtime is linear in text length, and duplicate rows are scanned independently.
    """
    return with_spans(docs, scan_personal_data, text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Like ``find_personal_data``, but also add ``masked_text`` with placeholders such as ``[EMAIL]`` for matches."""
    return with_masked_text(docs, scan_personal_data, text)


def scan_personal_data(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    plain_matches = set(_find_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_matches = {
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in _find_identifiers(deobfuscated.text)
        if kind != "email" or _TOP_LEVEL_DOMAIN.search(deobfuscated.text, start, end)
    }
    return in_order(
        (
            Span(*match, match in plain_matches)
            for match in plain_matches | deobfuscated_matches
        ),
        KINDS,
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not retried."""
    if "@" in text:
        yield from (("email", *match.span()) for match in _EMAIL.finditer(text))
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in (
            ("ip", _IP_ADDRESS, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
