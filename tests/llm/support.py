"""Helpers for small document DataFrames, and edge-case texts every operator must handle. All texts are synthetic."""

import random

# Null, empty, whitespace-only, non-alphabetic, duplicate, non-Latin, and long texts with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 34 !!",
    "x",
    "same same same",
    "same same same",
    "Ünï 日本語 \U0001f34e e\N{COMBINING ACUTE ACCENT} \x00 \N{NO-BREAK SPACE} İ \x1c",
    "lorem ipsum dolor\n" * 4000,
    "a" * 50_000,
]
# Syllables and stop words for each synthetic language.
_LANGUAGES = {
    "aa": ("ka ke ki ma mi na no", "ka na mi"),
    "bb": ("schu ber lich tz ung pf", "der und zu"),
    "cc": ("да ре ми ло ну ст", "да не по"),
}


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def in_order(df, *columns):
    """Collect values sorted by ``doc_id``: scalars for a single column, tuples for multiple columns."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def prose(seed, n_words=120, lang="aa"):
    rng, (syllables, stop_words) = random.Random(seed), map(str.split, _LANGUAGES[lang])

    def generate_word():
        return (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )
