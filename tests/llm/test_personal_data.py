"""Test PII detection against reference rules and on obfuscated input. All addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order
from tillwright.llm import queries
from tillwright.llm.personal_data import mask_personal_data, scan_personal_data


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]
FRAGMENTS = [
    *" -.@+(_é\U0001f34eİ",
    "a@b.c",
    "Ann",
    "0",
    "10.",
    ".255",
    "256",
    "4111 ",
    "1111",
    "+1 ",
    " at ",
    " dot ",
]
FRAGMENTS += ["one ", "[at]", "org", "\N{ZERO WIDTH SPACE}"]
FRAGMENTS += ["double ", "O", "-at-", "-dot-", " @ ", "a b ", "ﬁ", "\n"]


def reference_pii_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=80).map("".join))
def test_pattern_spans_match_reference(text):
    spans = scan_personal_data(text)
    assert [span[:3] for span in spans if span.by_pattern] == reference_pii_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann.lee [at] example [dot] org"),
        ("email", "ann(AT)example{dot}org"),
        ("email", "ann dot lee at mail7 dot example dot org"),
        ("email", "ann.42 at example.org"),
        ("email", "ann at host dot jp"),
        ("email", "li at host dot cn"),
        ("email", "ann at uni dot edu dot au"),
        ("email", "ann at host dot xyz"),
        ("email", "ann at host dot berlin"),
        ("email", "ann at host dot xn--p1ai"),
        ("email", "ann at uni dot ac dot in"),
        ("email", "ann dot lee at host.it"),
        ("email", "ann@example DOT org"),
        ("email", "ann @ example . org"),
        ("email", "ana arroba ejemplo punto es"),
        ("email", "ann&#64;example&#46;org"),
        ("email", "ann＠ex\N{CYRILLIC SMALL LETTER A}mple．org"),
        ("email", "ann\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.org"),
        ("email", "ann-at-example-dot-org"),
        ("email", "a n n @ e x a m p l e . o r g"),
        ("email", "ann\nat  example  dot\torg"),
        ("email", "anne arobase exemple point fr"),
        ("email", "anna at beispiel punkt de"),
        ("email", "ánn@exa\N{COMBINING DIAERESIS}mple.org"),
        ("email", "\N{LATIN SMALL LIGATURE FI}óná [at] example.org"),
        ("ip", "192.O.2.l7"),
        ("ip", "192 punkt 0 punkt 2 punkt 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 One-One-One-One"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "4lll 1111 1111 111one"),
        ("phone", "+1 2O2 555 O142"),
        ("phone", "+1 202 five 55 0142"),
        ("phone", "+1 two oh two triple five oh one double four"),
        ("phone", "plus one two zero two five five five zero one four two"),
        ("phone", "+1 (dos cero dos) cinco cinco cinco-0142"),
        ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٤٢"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguised):
    prefix = "İ \U0001f34e\N{ZERO WIDTH SPACE} (dot) two three; "
    spans = scan_personal_data(f"{prefix}{disguised}; bye")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), False)]


def test_ordinary_prose_has_no_false_positives():
    text = "One or two shop at example.org. We look at the dot com era at noon. Meet at 10.30 at some point in May."
    assert scan_personal_data(text) == []
    assert [
        span.by_pattern
        for span in scan_personal_data("ask ann2 at by.44@example.org at 192.0.2.1")
    ] == [True] * 2


@pytest.mark.parametrize(
    "text",
    [
        "They stared at a dot on the map.",
        "Nobody knew at that point in time.",
        "Look at a dot in the middle.",
        "He aimed at one dot today.",
        "She looked at each dot closely.",
        "And at that point London fell.",
        "We stayed at home . Google grew .",
        "See stay-at-home.org for more.",
        "Oh, one more thing: pour 10l of oil, then 20l.",
        "Let x = a @ b . c hold.",
    ],
)
def test_prose_resembling_obfuscated_pii_is_not_flagged(text):
    assert scan_personal_data(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "a.",
        "1.",
        "a@",
        "+1 ",
        "one ",
        "a at ",
        "a dot ",
        "a at b.",
        "[at]",
        " ",
        "a ",
        "-at",
        "o",
        "é",
        "\n",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_personal_data(unit * (200_000 // len(unit)) + " @ [dot] 1 -dot- 1o")
    assert time.process_time() - start_time < 10


def test_masks_pii_and_preserves_edge_case_texts(spark):
    texts = [
        "Mail ann [at] example.org or +1 (202) 555-0142; not 4111111111111112.",
        *EDGE_CASE_TEXTS,
    ]
    masked = in_order(mask_personal_data(documents(spark, texts)), "masked_text")
    assert masked == [
        "Mail [EMAIL] or [PHONE]; not 4111111111111112.",
        *EDGE_CASE_TEXTS,
    ]


def test_sample_corpus_matches_reference(spark, sample_store, sample_documents):
    def build_expected_row(text):
        spans = reference_pii_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, _, _ in REFERENCE_RULES
        )
        return *counts, sha256(serialised_spans.encode()).hexdigest(), serialised_spans

    result_df = queries.personal_data_spans(spark, sample_store)
    assert in_order(result_df, *result_df.columns[1:]) == [
        build_expected_row(text) for text in sample_documents["text"]
    ]
