"""Test byte-level BPE encoding against tiktoken and a brute-force reference, and check that decoding inverts it."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, in_order
from tillwright.llm import queries
from tillwright.llm.byte_bpe import SPLIT_PATTERN, Codec, decode, encode
from tillwright.llm.pair_merging import NO_TOKEN, PairRanks, merge_piece, merge_pieces

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *" \n\t\x85\x1c\xa0'sStdm1²é日!",
    "  ",
    "'s",
    "'re",
    "'ll",
    "'ve",
    "'r",
    "\U0001f34e",
]
TRICKY_TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=5)


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(TRICKY_TEXTS)
def test_split_matches_regex_pattern(codec, texts):
    pieces, offsets = codec.split(pa.array(texts))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@given(
    TRICKY_TEXTS
    | st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"])), min_size=1)
)
def test_token_ids_match_tiktoken(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=1, max_size=40),
)
def test_scalar_and_batch_merges_pick_leftmost_lowest_rank_pair(tokens, piece):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    parts = [letter.encode() for letter in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    expected = [ranks[part] for part in parts]
    assert merge_piece(piece.encode(), ranks) == expected
    for row in merge_pieces(np.array([list(piece.encode())] * 2), PairRanks(ranks)):
        assert row[row != NO_TOKEN].tolist() == expected


def test_edge_case_texts_round_trip(spark, ranks, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    actual = in_order(
        decode(encode(documents(spark, texts), ranks), ranks), "token_ids", "decoded"
    )
    assert actual == [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [None, [], [104, 105], [104, None], [256], [-1], [195]]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id bigint, token_ids array<int>"
    )
    assert in_order(decode(tokens_df, SINGLE_BYTES), "decoded") == [
        None,
        b"",
        b"hi",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Codec({b"a": 0})


def test_sample_corpus_matches_tiktoken(spark, sample_store, sample_documents, library):
    def build_expected_row(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = in_order(
        queries.byte_bpe_round_trip(spark, sample_store),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [build_expected_row(text) for text in sample_documents["text"]]
