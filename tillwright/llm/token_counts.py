"""WordPiece token counts per text, for budgeting and mixing a corpus without tokenising it.

Greedy longest-match splitting is done by an automaton that reads each character once (Song, Salcianu, Song,
Dopson and Zhou, "Fast WordPiece Tokenization", EMNLP 2021). The paper stores the pieces that each failure
link emits; this implementation stores only their count.
"""

from collections import deque
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.batches import map_batches, share
from tillwright.llm.columns import sanitise_text
from tillwright.llm.vocabularies import WordPieces
from tillwright.llm.words import Words

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_WORD_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame, vocabulary: WordPieces, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` to every row, without a shuffle.

    Words are split on whitespace. A word that greedy matching cannot fully tokenise is unknown and counts as one
    token. All three counts are zero for null or empty text. There is no limit on word or text length, and
    duplicate rows are counted independently.
    """
    automaton = share(docs.sparkSession, LongestMatchAutomaton(vocabulary))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words(texts)
        piece_counts = np.fromiter(
            map(automaton.value.remembered_count, words.distinct.to_pylist()), np.int64
        )
        return [
            words.per_text,
            words.total(np.maximum(piece_counts, 1)),
            words.total(piece_counts == 0),
        ]

    return map_batches(
        docs,
        count_batch,
        "n_words bigint, n_tokens bigint, n_unknown_words bigint",
        sanitise_text(text),
    )


class LongestMatchAutomaton:
    """A vocabulary trie with one root for word-initial pieces and one for continuation pieces.

    When a node has no edge for the next character, greedy matching emits ``pops[node]`` pieces from the node's
    string and resumes at ``failure[node]``, the node for the remaining suffix.
    """

    def __init__(self, vocabulary: WordPieces):
        self.prefix = vocabulary.prefix
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_ROOT, piece) for piece in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(_CONTINUATION_ROOT, piece) for piece in vocabulary.continuing
        }
        self.failure = [_NOWHERE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        self._link(terminal_nodes)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if the word is unknown."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, n_pieces = _WORD_ROOT, 0
        for character in self.prefix + word:
            while character not in edges[node]:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _CONTINUATION_ROOT:
            node, n_pieces = failure[node], n_pieces + pops[node]
            if node == _NOWHERE:
                return 0
        return n_pieces

    @cached_property
    def remembered_count(self):
        """``count`` memoised with a bounded LRU cache."""
        return lru_cache(_WORD_CACHE_SIZE)(self.count)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build the failure links breadth-first, because each one points to a shallower node."""
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = self.failure[parent]
                n_pops = self.pops[parent]
                while fallback != _NOWHERE and character not in self.edges[fallback]:
                    fallback, n_pops = (
                        self.failure[fallback],
                        n_pops + self.pops[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[node], self.pops[node] = (
                        self.edges[fallback][character],
                        n_pops,
                    )
