"""Detect credentials in text using regex patterns for known formats and Shannon entropy for the rest."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwright.llm.scanning import with_masked_text, with_spans
from tillwright.llm.spans import Span, in_order

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")


class CharacterClass(NamedTuple):
    """Entropy threshold: flag a run if any ``window`` consecutive ``characters`` reach ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float


# About 98% of windows sampled at random from a class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 32, 3.3),
    CharacterClass("A-Z2-7", 24, 3.55),
    CharacterClass("a-z0-9", 24, 3.65),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.7),
)

# Known false positives. Candidates that contain one of these patterns skip the entropy check.
ALLOW_LIST = (
    # Words, numbers, camel-case and upper-case names, and paths or slugs made of them.
    r"\A(?:[+/_-]*+(?:[a-z]*+(?:[A-Z]{1,5}[a-z]{3,}+|[A-Z][a-z]{2}|At|By|Id|In|Of|On|To)*+|[A-Z]++)"
    r"[0-9]*+(?![A-Za-z0-9]))++=*\Z",
    # UUIDs, and the integrity hashes of package files and web pages.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"\Asha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567",
    # Base64-encoded magic bytes of PNG, JPEG and GIF images.
    r"\A(?:iVBORw0KGgo|/9j/|R0lGOD)",
)

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")


class SecretScanner:
    """Scans a single text for secrets. The allow-list suppresses only ``entropy`` spans, never pattern matches."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        self.classes = [
            (spec, re.compile(f"[{spec.characters}]{{{spec.window},}}"))
            for spec in classes
        ]
        self.allow_list = [re.compile(pattern) for pattern in allow_list]

    def __call__(self, text: str) -> list[Span]:
        assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
        spans = [
            Span("assign", *m.span(), True)
            for m in assignments
            if len(m[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        for candidate in _CANDIDATE.finditer(text):
            for kind, pattern in _KEY_PATTERNS.items():
                spans += [
                    Span(kind, *m.span(), True)
                    for m in pattern.finditer(text, *candidate.span())
                ]
            if not self._is_allowed(candidate[0]) and self._looks_random(candidate[0]):
                spans.append(Span("entropy", *candidate.span(), False))
        return in_order(spans, KINDS)

    def _is_allowed(self, candidate: str) -> bool:
        return any(pattern.search(candidate) for pattern in self.allow_list)

    def _looks_random(self, candidate: str) -> bool:
        return any(
            entropy >= spec.min_bits
            for spec, run_pattern in self.classes
            for run in run_pattern.findall(candidate)
            for entropy in sliding_window_entropies(run, spec.window)
        )


def find_secrets(
    docs: DataFrame, text: str = "text", scanner: SecretScanner | None = None
) -> DataFrame:
    """Add a ``spans`` column with the secrets found in each row's full text, without a shuffle.

    * ``assign``: a password, secret, token or API key assigned a value of 6 or more characters.
    * ``access``: a cloud access key id of 20 or more characters.
    * ``hex``: 24 or more lower-case hexadecimal digits.
    * ``entropy``: a maximal run of 20 or more base64 characters in which some window reaches the entropy
      threshold of its character class, unless the run matches the allow-list.

    Spans of different kinds may overlap; they are sorted by start offset, then by kind as listed. Null or empty
    text has no spans. Runtime is linear in the text length, and duplicate rows are scanned independently.
    """
    return with_spans(docs, scanner or SecretScanner(), text)


def mask_secrets(
    docs: DataFrame, text: str = "text", scanner: SecretScanner | None = None
) -> DataFrame:
    """Like ``find_secrets``, but also add ``masked_text`` with secrets replaced by markers such as ``[ACCESS]``."""
    return with_masked_text(docs, scanner or SecretScanner(), text)


def sliding_window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. It is updated
    incrementally, since each step changes only two counts.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for position, incoming_char in enumerate(run):
        if position >= window:
            outgoing_char = run[position - window]
            counts[outgoing_char] -= 1
            total += terms[counts[outgoing_char]] - terms[counts[outgoing_char] + 1]
        counts[incoming_char] += 1
        total += terms[counts[incoming_char]] - terms[counts[incoming_char] - 1]
        if position >= window - 1:
            yield (terms[window] - total) / window
