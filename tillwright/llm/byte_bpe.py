"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each batch of texts is pre-tokenised into pieces, each distinct piece is merged once using a segment tree
(``pair_merging``), and the ids are reassembled per text. Workers keep a bounded cache of short pieces across batches.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwright.llm.batches import map_batches, share
from tillwright.llm.characters import (
    utf8_character_offsets,
    build_character_class_table,
    to_code_points,
    is_white_space,
    slice_by_offsets,
)
from tillwright.llm.columns import named, sanitise_text
from tillwright.llm.pair_merging import NO_TOKEN, PairRanks, merge_piece, merge_pieces

# Pre-tokenisation pattern used by the public 50,000-token vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WHITE_SPACE = 1
# With fewer same-length pieces than this, merging them individually takes fewer steps than a vectorised merge.
_MIN_PIECES_TO_VECTORISE = 24
_REMEMBERED_PIECES = 1 << 19
_LONGEST_REMEMBERED = 32


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Encode each row's full text into a ``token_ids`` column, without a shuffle.

    Each match of ``SPLIT_PATTERN`` is encoded separately, with no special tokens. Null or empty text yields an empty
    array. Among pairs of equal rank, the leftmost is merged first. Duplicate rows are encoded independently.
    """
    codec = share(docs.sparkSession, Codec(ranks))
    return map_batches(
        docs,
        lambda texts: [codec.value.encode(texts)],
        "token_ids array<int>",
        sanitise_text(text_col),
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A partial token sequence may not be valid UTF-8.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    codec = share(df.sparkSession, Codec(ranks))
    return map_batches(
        df,
        lambda id_lists: [codec.value.decode(id_lists)],
        "decoded binary",
        named(token_ids_col),
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF to avoid serialising the token ids to the JVM and back."""
    codec = share(docs.sparkSession, Codec(ranks))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        id_lists = codec.value.encode(texts)
        return [id_lists, codec.value.decode(id_lists)]

    return map_batches(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        sanitise_text(text_col),
    )


class Codec:
    """Byte-level BPE encoder and decoder. The ranks must include all 256 bytes so that any text can be encoded."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = self.split(texts)
        encoded = pieces.dictionary_encode()
        ids = self._recall_or_merge(encoded.dictionary.to_pylist()).take(
            encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, self._tokens.take(in_range_ids)),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all ``SPLIT_PATTERN`` matches and each text's offsets into that array.

        A piece starts at each change of character class and at the last whitespace character before non-whitespace.
        If that is a plain space, it prefixes the next piece. A contraction at the start of a piece is split off.
        """
        joined = "".join(texts.to_pylist())
        codes = to_code_points(joined + "\0\0")
        bounds = np.cumsum([0, *pc.utf8_length(texts).to_pylist()])
        classes = self._class_of[codes]
        continues_text = np.ones(len(codes), bool)
        continues_text[bounds] = False
        is_last_space = (
            (classes[:-1] == _WHITE_SPACE)
            & (classes[1:] != _WHITE_SPACE)
            & continues_text[1:]
        )
        is_start = ~continues_text
        is_start[1:] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (codes[:-1] == ord(" "))
        )
        is_start[:-1] |= is_last_space
        apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[
                    (codes[matches + offset] == ord(letter))
                    & continues_text[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        split_points = np.flatnonzero(is_start[: len(joined) + 1])
        utf8 = np.frombuffer(joined.encode(), np.uint8)
        return slice_by_offsets(
            utf8, utf8_character_offsets(utf8)[split_points]
        ), np.searchsorted(split_points, bounds)

    def _recall_or_merge(self, pieces: list[bytes]) -> pa.ListArray:
        packed = list(map(self._remembered.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses, self._merge([pieces[index] for index in cache_misses])
        ):
            packed[index] = ids
            if (
                len(self._remembered) < _REMEMBERED_PIECES
                and len(pieces[index]) <= _LONGEST_REMEMBERED
            ):
                self._remembered[pieces[index]] = ids
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.append(
            0, np.cumsum(np.fromiter(map(len, packed), np.int64) // ids.itemsize)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed ids. An in-vocabulary piece maps to its own id, even if no merges produce it."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = np.append(0, np.cumsum(lengths))
        vocab_ids = np.array(
            [self.ranks.get(piece, NO_TOKEN) for piece in pieces], np.int32
        )
        tokens = np.full(len(data), NO_TOKEN, np.int32)
        tokens[offsets[:-1]] = vocab_ids
        for length in np.unique(lengths[vocab_ids == NO_TOKEN]):
            piece_indices = np.flatnonzero(
                (lengths == length) & (vocab_ids == NO_TOKEN)
            )
            if len(piece_indices) >= _MIN_PIECES_TO_VECTORISE:
                byte_indices = offsets[piece_indices, None] + np.arange(length)
                tokens[byte_indices] = merge_pieces(
                    self.byte_ids[data[byte_indices]], self._pair_ranks
                )
                continue
            for index in piece_indices:
                ids = merge_piece(pieces[index], self.ranks)
                tokens[offsets[index] : offsets[index] + len(ids)] = ids
        id_positions = np.flatnonzero(tokens != NO_TOKEN)
        return slice_by_offsets(
            tokens[id_positions],
            np.searchsorted(id_positions, offsets) * tokens.itemsize,
        ).to_pylist()

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    @cached_property
    def _pair_ranks(self) -> PairRanks:
        return PairRanks(self.ranks)

    @cached_property
    def _class_of(self) -> np.ndarray:
        return build_character_class_table(
            is_white_space, pc.utf8_is_alpha, pc.utf8_is_numeric
        )
