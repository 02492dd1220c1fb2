"""Test the longest-match automaton against a brute-force greedy tokeniser."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order
from tillwright.llm import queries
from tillwright.llm.token_counts import LongestMatchAutomaton, count_tokens
from tillwright.llm.vocabularies import WordPieces, read_word_pieces

PIECES = st.lists(st.text("abc", min_size=1, max_size=5), max_size=14)


def reference_greedy_match(word, initial, continuing):
    start = n_tokens = 0
    while start < len(word):
        pieces = continuing if start else initial
        ends = [
            end
            for end in range(start + 1, min(len(word), start + 20) + 1)
            if word[start:end] in pieces
        ]
        if not ends:
            return 0
        start, n_tokens = ends[-1], n_tokens + 1
    return n_tokens


def expected_counts(texts, vocabulary):
    initial = set(vocabulary.initial)
    continuing = set(vocabulary.continuing)
    word_lists = [(text or "").split() for text in texts]
    counts_by_doc = [
        [
            reference_greedy_match(vocabulary.prefix + word, initial, continuing)
            for word in words
        ]
        for words in word_lists
    ]
    return [
        (len(counts), sum(max(n, 1) for n in counts), counts.count(0))
        for counts in counts_by_doc
    ]


@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12), min_size=10))
def test_automaton_matches_greedy_reference_for_any_vocabulary(
    initial, continuing, words
):
    automaton = LongestMatchAutomaton(WordPieces(initial, continuing))
    assert [automaton.count(word) for word in words] == [
        reference_greedy_match(word, initial, continuing) for word in words
    ]


def test_counts_tokens_and_unknown_words_with_vocab_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\nwant\n##want\n##ed\n##e\n")
    counts_df = count_tokens(
        documents(spark, ["unwanted  want\nunwise"]),
        read_word_pieces(tmp_path / "vocab.txt"),
    )
    assert in_order(counts_df, "n_words", "n_tokens", "n_unknown_words") == [
        (3, 3 + 1 + 1, 1)
    ]


def test_counts_match_reference_on_edge_cases(spark, word_pieces):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), word_pieces)
    assert in_order(
        counts_df, "n_words", "n_tokens", "n_unknown_words"
    ) == expected_counts(EDGE_CASE_TEXTS, word_pieces)


def test_sample_corpus_matches_reference(
    spark, sample_store, sample_documents, word_pieces
):
    actual = in_order(
        queries.token_counts(spark, sample_store),
        "n_words",
        "n_tokens",
        "n_unknown_words",
    )
    assert actual == expected_counts(sample_documents["text"], word_pieces)
