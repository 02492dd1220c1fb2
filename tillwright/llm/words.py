"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once per batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words:
    """Whitespace-delimited words. Word ``i`` is ``distinct[index[i]]`` and belongs to text ``owner[i]``."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.utf8_split_whitespace(texts)
        flattened = split_texts.flatten()
        is_word = pc.not_equal(flattened, "")
        encoded = flattened.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.index: np.ndarray = encoded.indices.to_numpy().astype(np.intp)
        self.owner: np.ndarray = (
            pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
        )
        self.per_text: np.ndarray = np.bincount(self.owner, minlength=len(texts))

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, one integer or boolean per distinct word, over the words of each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.asarray(word_values)[self.index], dtype=np.int64)]
        )
        end_offsets = np.cumsum(self.per_text)
        return prefix_sums[end_offsets] - prefix_sums[end_offsets - self.per_text]
