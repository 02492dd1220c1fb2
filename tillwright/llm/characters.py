"""Unicode property lookup tables indexed by code point."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def utf8_character_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character, followed by the total byte length."""
    return np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))


def slice_by_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy binary slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_character_class_table(
    *predicates: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    """Map each code point to the 1-based index of the last predicate it matches, or 0 if it matches none."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    utf8 = np.frombuffer(text.encode(), np.uint8)
    characters = slice_by_offsets(utf8, utf8_character_offsets(utf8)).cast(pa.string())
    table = np.zeros(len(characters), np.uint8)
    for class_id, predicate in enumerate(predicates, 1):
        table[np.asarray(predicate(characters))] = class_id
    return table


def is_white_space(characters: pa.Array) -> pa.Array:
    """Check the Unicode White_Space property, which unlike ``str.isspace`` excludes the four information separators."""
    return pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]")


def is_mark(characters: pa.Array) -> pa.Array:
    return pc.match_substring_regex(characters, r"\p{M}")
