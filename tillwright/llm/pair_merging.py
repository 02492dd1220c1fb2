"""Byte-pair encoding (BPE) merge loop: merge the leftmost lowest-rank pair until no ranked pair remains.

A token is identified by the offset of its first byte. In a segment tree over ``size`` positions, leaf ``size + i``
stores ``rank * size + i`` for the pair starting at ``i``, and each internal node stores the minimum of its two
children, so the root gives the next merge. A merge updates three leaves: those of the two merged tokens and of the
preceding token. A piece of n bytes therefore takes O(n log n) time, even if it is an entire text without spaces.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_TOKEN = -1

_NO_RANK = 1 << 31


def merge_piece(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size, get_rank = len(data), ranks.get
    no_pair = _NO_RANK * size
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    tree = (
        [no_pair] * size
        + [get_rank(data[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)]
        + [no_pair]
    )
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_tree(position: int, rank: int) -> None:
        node = size + position
        min_key = rank * size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    while size and tree[1] < no_pair:
        left = tree[1] % size
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[left] = next_pos[right]
        prev_pos[after] = left
        update_tree(right, _NO_RANK)
        update_tree(
            left,
            (
                get_rank(data[left : next_pos[after]], _NO_RANK)
                if after < size
                else _NO_RANK
            ),
        )
        if before >= 0:
            update_tree(before, get_rank(data[before:after], _NO_RANK))

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[data[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


class PairRanks:
    """Vectorised lookup from left and right token ids to the rank of each pair's concatenated bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._ranks = np.array([*pairs.values(), _NO_RANK])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def merge_pieces(byte_ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Run a vectorised ``merge_piece`` over short pieces of equal length, with one piece and segment tree per row.

    The result has the input's shape, with each token id at the token's first byte and ``NO_TOKEN`` elsewhere.
    """
    # Pad both ends with a sentinel so that every token has two neighbours.
    tokens = np.pad(byte_ids, ((0, 0), (1, 1)), constant_values=NO_TOKEN).ravel()
    n_pieces = len(byte_ids)
    size = byte_ids.shape[1] + 2
    next_pos = np.arange(len(tokens)) + 1
    prev_pos = np.arange(len(tokens)) - 1
    trees = np.empty((n_pieces, 2 * size), np.int64)
    trees[:, size:] = pair_ranks(tokens, np.roll(tokens, -1)).reshape(
        n_pieces, size
    ) * size + np.arange(size)
    for node in range(size - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
    nodes = trees.ravel()

    def update_trees(
        row_offsets: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        tree_offsets = 2 * row_offsets
        node = size + positions - row_offsets
        nodes[tree_offsets + node] = ranks * size + positions - row_offsets
        for _ in range(size.bit_length()):
            node = np.maximum(node >> 1, 1)
            child = tree_offsets + 2 * node
            nodes[tree_offsets + node] = np.minimum(nodes[child], nodes[child + 1])

    row_offsets = np.arange(n_pieces) * size
    while len(row_offsets := row_offsets[nodes[2 * row_offsets + 1] < _NO_RANK * size]):
        rank, position = np.divmod(nodes[2 * row_offsets + 1], size)
        left = row_offsets + position
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[left] = next_pos[right]
        prev_pos[after], tokens[left], tokens[right] = left, rank, NO_TOKEN
        update_trees(row_offsets, right, _NO_RANK)
        update_trees(row_offsets, left, pair_ranks(rank, tokens[after]))
        update_trees(row_offsets, before, pair_ranks(tokens[before], rank))
    return tokens.reshape(n_pieces, size)[:, 1:-1]
