"""Split a batch of texts into words without allocating a Python object per word."""

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from clickloom.llm.batches import binary_array, flatten_to_bytes

HASH_SEED = 42


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


# Two word definitions: runs delimited by ASCII whitespace, and runs of letters, digits and non-ASCII bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
STARTS_CHARACTER = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch, stored in the `spaced` byte buffer with one trailing space each.

    Word `i` starts at byte offset `starts[i]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    spaced: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray) -> "Words":
        """Split each text into maximal runs of `word_bytes`. Nulls yield no words."""
        data, text_offsets = flatten_to_bytes(texts)
        data = np.insert(data, text_offsets[1:], ord(" "))
        word_mask = word_bytes[data]
        word_ends = np.flatnonzero(word_mask[:-1] > word_mask[1:]) + 1
        data[word_ends] = ord(" ")
        word_mask[word_ends] = True
        spaced = data[word_mask]
        starts = np.concatenate([[0], np.flatnonzero(spaced == ord(" ")) + 1])
        return cls(
            spaced,
            starts,
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def values(self) -> pa.Array:
        """The words as a binary array, including trailing spaces, for use with Arrow's hash kernels."""
        return binary_array(self.spaced, self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each `data[start:end]`. Matches Spark's `xxhash64`, but unsigned."""
    spans = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(HASH_SEED)), np.uint64, len(starts)
    )
