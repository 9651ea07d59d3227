"""Sparse vectors of hashed word unigrams and bigrams (Weinberger et al., ICML 2009)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.llm.batches import flatten_to_bytes, segment_ids, segment_sums
from clickloom.llm.words import ALPHANUMERIC, NOT_SPACE, hash_spans

FEATURE_BITS = 20
FEATURE_COUNT = 1 << FEATURE_BITS
# Reserved feature indices: the intercept, present in every text, and one shared by all repeated-word bigrams.
INTERCEPT, STUTTER = 0, 1
_KIND_OF_BYTE = NOT_SPACE.astype(np.uint8) + ALPHANUMERIC
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SparseRows:
    """A sparse CSR matrix. Row `r` stores its distinct `features` and their `values` at `bounds[r]:bounds[r + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.features] * self.values, self.bounds)


def hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Vectorise each full text as one sparse row. Case is preserved, and a run of punctuation counts as a word.

    Each value is the square root of the n-gram's relative frequency, so the L2 norm is independent of text length.
    """
    data, byte_bounds = flatten_to_bytes(texts)
    byte_classes = _KIND_OF_BYTE[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[byte_bounds] = True
    span_bounds = np.flatnonzero(is_boundary)
    is_word = byte_classes[span_bounds[:-1]] > 0
    starts = span_bounds[:-1][is_word]
    hashes = hash_spans(data, starts, span_bounds[1:][is_word])

    rows = segment_ids(np.searchsorted(starts, byte_bounds)) << FEATURE_BITS
    bigrams = np.where(
        hashes[:-1] == hashes[1:],
        STUTTER,
        _feature_index(hashes[:-1] * _ODD_MULTIPLIER + hashes[1:]),
    )
    row_keys = np.arange(len(texts) + 1) << FEATURE_BITS
    key_arrays = [
        row_keys[:-1] + INTERCEPT,
        rows + _feature_index(hashes),
        (rows[1:] + bigrams)[rows[:-1] == rows[1:]],
    ]
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)

    bounds = np.searchsorted(keys, row_keys)
    ngram_counts = np.maximum(segment_sums(counts, bounds) - 1, 1)
    values = np.sqrt(
        counts / np.repeat(ngram_counts, np.diff(bounds)), dtype=np.float32
    )
    values[bounds[:-1]] = 1
    return SparseRows((keys & (FEATURE_COUNT - 1)).astype(np.int32), values, bounds)


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64), STUTTER + 1
    )
