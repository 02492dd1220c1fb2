"""Deobfuscate addresses and numbers in text while tracking each character's offset in the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

from tillwright.llm.top_level_domains import TOP_LEVEL_DOMAINS, COMMON_WORD_TLDS

# (start, end, replacement). Each deobfuscation step yields its edits in offset order.
Edit = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation (first line) and their ASCII lookalikes (second line).
_HOMOGLYPHS = (
    "авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅ" "αικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
    "abekmhopctyxijsdABEKMHOPCTYXIJS" "aikvoptuABEZHIKMNOPTYX" "-----.",
)
# The digits 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
# Multipliers for repeated digits ("double five"), and letters used as digit lookalikes.
_REPEATS = {None: 1, "double": 2, "triple": 3}
_LETTER_DIGITS = str.maketrans("oli", "011")
# Spelled-out forms of "@" and "." in the same languages, and their HTML and URL escapes.
_AT_NAMES = ("at", "arroba", "arobase")
_DOT_NAMES = ("dot", "punto", "point", "punkt")
_SYMBOL_NAMES = dict.fromkeys((*_AT_NAMES, "@"), "@") | dict.fromkeys(
    (*_DOT_NAMES, "."), "."
)
_SYMBOL_ESCAPES = {
    "&#64;": "@",
    "&#x40;": "@",
    "&commat;": "@",
    "%40": "@",
    "&#46;": ".",
    "&#x2e;": ".",
    "&period;": ".",
}


def _build_ascii_fold_table() -> dict[int, int]:
    """Build a translation table for homoglyphs, Unicode digits and characters that normalise to one ASCII character."""
    table = str.maketrans(*_HOMOGLYPHS)
    for character in map(chr, range(0xA0, 0x20000)):
        folded = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(folded) == 1 and folded.isascii():
            table[ord(character)] = ord(folded)
    return table


_ASCII_FOLD_TABLE = _build_ascii_fold_table()
_FOLD_CANDIDATE = re.compile(r"[^\x00-\x9f\xc0-\xff]")
_INVISIBLE = re.compile(
    r"[\xad\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{BYTE ORDER MARK}]+"
)

_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAME = re.compile(
    rf"(?<![^\W\d])(?:(double|triple)[ -])?({'|'.join(_DIGITS)})(?![^\W\d])"
)
_WITHIN_NUMBER = re.compile(rf"(?:[0-9 ,().-]|{'|'.join(_DOT_NAMES)})*+")
_AMONG_NUMERALS = re.compile(
    r"(?<=[0-9])|[^\W\d]++[0-9]|(?<=[0-9][ .-])[^\W\d]++[ .-][0-9]"
)
_LETTER_NEXT_TO_DIGIT = re.compile(r"[0-9](?:\.?[oli]|(?<=[oli].))")
_LETTERED_NUMBER = re.compile(
    r"(?<!\w)[oli]*+[0-9][0-9oli]*+(?!\w)|(?<=[0-9]\.)[oli]{1,3}(?=\.[0-9])"
)

_OBFUSCATED_SYMBOL = re.compile(
    rf"[(\[{{<] ?({'|'.join(map(re.escape, _SYMBOL_NAMES))}) ?[)\]}}>] {{0,3}}|_(at|dot)_|{'|'.join(_SYMBOL_ESCAPES)}"
    r"|-(dot|at(?=-[a-z0-9-]{1,63}?-dot-))-"
)
_OBFUSCATION_MARKERS = (*"([{<_&%", "-dot-")
_SPACED_OUT = re.compile(r"(?<!\w)\w(?: [\w.@+-](?!\w)){5,}+")
_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")
_GAP = r"\s{1,3}+"
_DOT = re.compile(rf"(?:{_GAP}(?:{'|'.join(_DOT_NAMES)}){_GAP}| \. )")
_DOTTED_QUAD = re.compile(
    rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_DOT.pattern}|\.)[0-9]{{1,3}}){{3}}(?![0-9])"
)
# Match the symbol first and check for the space with a lookbehind, so the pattern is not tried at every word.
_AT_DOMAIN = re.compile(
    rf"(?:{'|'.join(rf'{name}(?<=\s{name}){_GAP}' for name in _AT_NAMES)}|@ ?)"
    rf"(?=(?P<domain>[a-z0-9-]++(?:(?:{_DOT.pattern}|\.)(?P<ending>[a-z0-9-]++))++)(?!@))"
)
_MAILBOX = re.compile(
    rf"(?<![a-z0-9._%+-])([a-z0-9._%+-]++(?:{_DOT.pattern}[a-z0-9._%+-]++)*+)(?:{_GAP})?\Z"
)
_MAILBOX_HINT = re.compile(r"[a-z][._+]?[0-9]|[a-z0-9][._+][a-z]{2}")
_WORD_DOT = re.compile(r"\sdot\s")
# A new clause starting with a proper noun, as in "At that point London fell" or "at home . Google grew".
_NEW_CLAUSE = re.compile(
    r"(?:(?:a|any|each|no|one|some|that|this|what|which)\s+point\s+|\S+ \. )[a-z]{5,}"
)
_MAX_MAILBOX_LENGTH = 128
_ACCENTED_ADDRESS = re.compile(
    r"(?<![\w\u0300-\u036f.%+-])[\w\u0300-\u036f.%+-]++@[\w\u0300-\u036f.-]++"
)


class DeobfuscatedText:
    """Lowercased, deobfuscated text with a mapping back to source offsets."""

    def __init__(self, source: str):
        self.text = _fold_characters(source)
        self._passes: list[tuple[list[int], list[tuple[int, int, int]]]] = []
        for step in _DEOBFUSCATION_STEPS:
            self._apply(step(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        for output_starts, edits in reversed(self._passes):
            start = _get_source_span(start, output_starts, edits)[0]
            end = _get_source_span(end - 1, output_starts, edits)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        output_starts = []
        applied_edits = []
        input_offset = 0
        output_offset = 0
        for start, end, replacement in edits:
            parts += [self.text[input_offset:start], replacement]
            output_starts.append(output_offset + start - input_offset)
            input_offset = end
            output_offset = output_starts[-1] + len(replacement)
            applied_edits.append((output_offset, start, end))
        if applied_edits:
            self.text = "".join([*parts, self.text[input_offset:]])
            self._passes.append((output_starts, applied_edits))


def _get_source_span(
    position: int, output_starts: list[int], edits: list[tuple[int, int, int]]
) -> tuple[int, int]:
    """Map an output character to its input span: the whole replaced range, or the single copied character."""
    edit_idx = bisect_right(output_starts, position) - 1
    output_end, input_start, input_end = edits[edit_idx] if edit_idx >= 0 else (0, 0, 0)
    if position < output_end:
        return input_start, input_end
    input_position = position - output_end + input_end
    return input_position, input_position + 1


def _fold_characters(text: str) -> str:
    """Fold lookalikes to ASCII and lowercase, preserving offsets. Only U+0130 would expand when lowercased."""
    if _FOLD_CANDIDATE.search(text):
        text = text.translate(_ASCII_FOLD_TABLE).replace("İ", "i")
    return text.lower()


def _remove_invisible_characters(text: str) -> Iterator[Edit]:
    if not text.isascii():
        yield from ((*match.span(), "") for match in _INVISIBLE.finditer(text))


def _decode_obfuscated_symbols(text: str) -> Iterator[Edit]:
    """Decode symbols such as ``[at]``, ``(dot)``, ``_at_`` and ``&#64;``, removing spaces around brackets.

    ``-at-`` also appears in ordinary hyphenated words, so it is decoded only before a ``-dot-``.
    """
    prev_end = 0
    for match in (
        _OBFUSCATED_SYMBOL.finditer(text)
        if any(marker in text for marker in _OBFUSCATION_MARKERS)
        else ()
    ):
        start = (
            prev_end + len(text[prev_end : match.start()].rstrip(" "))
            if match[1]
            else match.start()
        )
        prev_end = match.end()
        yield start, prev_end, _SYMBOL_ESCAPES.get(match[0]) or _SYMBOL_NAMES[
            match[match.lastindex]
        ]


def _collapse_spaced_addresses(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses such as ``a n n @ h o s t . o r g``."""
    for match in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if "@" in match[0]:
            yield from (
                (position, position + 1, "")
                for position in range(match.start() + 1, match.end(), 2)
            )


def _replace_digit_homoglyphs(text: str) -> Iterator[Edit]:
    """Replace lookalike letters in otherwise numeric tokens, such as ``2O2``, ``4lll`` and ``192.O.2.1``."""
    for match in (
        _LETTERED_NUMBER.finditer(text) if _LETTER_NEXT_TO_DIGIT.search(text) else ()
    ):
        if not match[0].isdigit():
            yield *match.span(), match[0].translate(_LETTER_DIGITS)


def _decode_spelled_digits(text: str) -> Iterator[Edit]:
    """Decode spelled-out digits. An isolated one is usually prose, so it is skipped unless it is among numerals."""
    groups: list[list[re.Match]] = []
    for match in _DIGIT_NAME.finditer(text):
        if groups and _WITHIN_NUMBER.fullmatch(
            text, groups[-1][-1].end(), match.start()
        ):
            groups[-1].append(match)
        else:
            groups.append([match])
    for matches in groups:
        if len(matches) == 1 and not (
            matches[0][1] or _AMONG_NUMERALS.match(text, matches[0].start())
        ):
            continue
        for match, next_match in zip(matches, [*matches[1:], None]):
            joins_next = next_match and text[match.end() : next_match.start()] in (
                " ",
                "-",
                ", ",
            )
            yield match.start(), (
                next_match.start() if joins_next else match.end()
            ), _DIGITS[match[2]] * _REPEATS[match[1]]


def _decode_spelled_plus(text: str) -> Iterator[Edit]:
    return ((*match.span(), "+") for match in _PLUS.finditer(text))


def _decode_spelled_ip_dots(text: str) -> Iterator[Edit]:
    for match in (
        _DOTTED_QUAD.finditer(text)
        if any(dot in text for dot in (*_DOT_NAMES, " . "))
        else ()
    ):
        yield from _find_dot_edits(text, *match.span())


def _decode_spelled_emails(text: str) -> Iterator[Edit]:
    """Decode spelled-out email addresses such as ``ann at host dot org``."""
    prev_end = 0
    for at_match in _AT_DOMAIN.finditer(text):
        mailbox_match = _MAILBOX.search(
            text,
            max(prev_end, at_match.start() - _MAX_MAILBOX_LENGTH),
            at_match.start(),
        )
        if mailbox_match and not _is_likely_prose(mailbox_match[1], at_match):
            yield from _find_dot_edits(text, *mailbox_match.span(1))
            yield mailbox_match.end(1), at_match.end(), "@"
            yield from _find_dot_edits(text, *at_match.span("domain"))
            prev_end = at_match.end("domain")


def _is_likely_prose(mailbox: str, at_match: re.Match) -> bool:
    """Return whether a candidate email address is probably prose, like ``shop at host.org`` or ``look at a dot on a map``.

    A bare "at" needs further evidence, such as a spelled-out dot with a valid top-level domain. If that TLD is also
    a common word and is written as a separate word, a second "dot" is required.
    """
    if at_match["domain"].split()[0] == "the":
        return True
    if at_match[0].strip() != "at" or _MAILBOX_HINT.search(mailbox):
        return False
    address = f"{mailbox}@{at_match['domain']}"
    tld = at_match["ending"]
    if not _DOT.search(address) or not (
        tld in TOP_LEVEL_DOMAINS or tld.startswith("xn--")
    ):
        return True
    if tld in COMMON_WORD_TLDS:
        return len(_WORD_DOT.findall(address)) < (
            1 if address.endswith(f".{tld}") else 2
        )
    return bool(_NEW_CLAUSE.fullmatch(at_match["domain"]))


def _strip_email_accents(text: str) -> Iterator[Edit]:
    """Strip accents and expand ligatures on both sides of an ``@``, as they would truncate the matched address."""
    for match in (
        _ACCENTED_ADDRESS.finditer(text) if "@" in text and not text.isascii() else ()
    ):
        for position, character in enumerate(match[0], match.start()):
            folded = "".join(
                filterfalse(
                    unicodedata.combining, unicodedata.normalize("NFKD", character)
                )
            )
            if folded != character and folded.isascii():
                yield position, position + 1, folded


def _find_dot_edits(text: str, start: int, end: int) -> list[Edit]:
    return [(*match.span(), ".") for match in _DOT.finditer(text, start, end)]


_DEOBFUSCATION_STEPS: tuple[Callable[[str], Iterable[Edit]], ...] = (
    _remove_invisible_characters,
    _decode_obfuscated_symbols,
    _collapse_spaced_addresses,
    _replace_digit_homoglyphs,
    _decode_spelled_digits,
    _decode_spelled_plus,
    _decode_spelled_ip_dots,
    _decode_spelled_emails,
    _strip_email_accents,
)
