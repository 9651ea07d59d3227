"""Split texts where the byte-level regex is guaranteed to split, so the pieces can be encoded independently.

The regex has no lookbehind and only looks ahead from whitespace. Splitting at the end of a non-whitespace match
therefore leaves the tokens unchanged. Two kinds of split point can be detected from the raw bytes:

* before ASCII whitespace that follows a non-whitespace character;
* before an ideographic comma or full stop that follows a Han character, for texts written without spaces.
"""

import numpy as np
import pyarrow as pa

from clickloom.llm.batches import binary_array, flatten_to_bytes
from clickloom.llm.words import NOT_SPACE, byte_class

# Last two bytes of each non-ASCII whitespace character. The few false positives only skip a split point.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_IDEOGRAPHIC_MARKS = [int.from_bytes(mark.encode()) for mark in "、。，"]
_MAY_START_MARK = byte_class(rb"[\xE3\xEF]")
# UTF-8 lead bytes of U+5000 to U+9FFF, which are all three-byte Han characters.
_STARTS_HAN = byte_class(rb"[\xE5-\xE9]")


def split_into_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded pieces and per-text offsets. Texts must be valid UTF-8; nulls yield no pieces."""
    data, text_offsets = flatten_to_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    for positions in (
        _splits_before_spaces(data),
        _splits_before_punctuation(data),
        text_offsets,
    ):
        is_split[positions] = True
    split_offsets = np.flatnonzero(is_split)
    return binary_array(data, split_offsets).dictionary_encode(), np.searchsorted(
        split_offsets, text_offsets
    )


def _splits_before_spaces(data: np.ndarray) -> np.ndarray:
    is_non_space = NOT_SPACE[data]
    positions = np.flatnonzero(is_non_space[:-1] > is_non_space[1:]) + 1
    return positions[
        ~np.isin(_read_big_endian(data, positions - 2, 2), _WIDE_SPACE_ENDS)
    ]


def _splits_before_punctuation(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(_MAY_START_MARK[data[3:]]) + 3
    return positions[
        _STARTS_HAN[data[positions - 3]]
        & np.isin(_read_big_endian(data, positions, 3), _IDEOGRAPHIC_MARKS)
    ]


def _read_big_endian(data: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Read `size` bytes at each position as a big-endian integer."""
    values = np.zeros(len(positions), np.int32)
    for offset in range(size):
        values = values << 8 | data[positions + offset]
    return values
