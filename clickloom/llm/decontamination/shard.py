"""Search one shard of training texts for one block of benchmark items."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.batches import list_array, segment_ids, concat_ranges, struct_array
from clickloom.llm.decontamination.suffix_array import GAP, SuffixArray
from clickloom.llm.words import ALPHANUMERIC, Words


@dataclass(frozen=True)
class ItemBlock:
    """Benchmark items encoded as word IDs. Item `i` is `words[bounds[i]:bounds[i + 1]]`, including a trailing `GAP`.

    `starts` holds the offsets of suffixes that fit a window, in suffix order; `windows`, their minimum match lengths.
    """

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, window_words: int) -> "ItemBlock":
        words = _split_words(texts)
        vocabulary = words.values.unique()
        word_ids, bounds = _encode_word_ids(words, vocabulary)
        starts = SuffixArray.build(word_ids, window_words).order
        item_indices = segment_ids(bounds)[starts]
        windows = np.minimum(words.counts, window_words)[item_indices]
        fits_window = starts + windows < bounds[item_indices + 1]
        return cls(
            ids,
            vocabulary,
            word_ids,
            bounds,
            *(arr[fits_window].astype(np.int32) for arr in (starts, windows))
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _encode_word_ids(
    words: Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs, with `GAP` after each text, and the text offsets. Out-of-vocabulary words map to `GAP`."""
    word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, words.bounds[1:], GAP), words.bounds + np.arange(
        len(words.bounds)
    )


def search_shard(texts: pa.Array, block: ItemBlock) -> pa.Array:
    """Return each text's `n_words` and `matches`: its maximal matches with each item, at least one window long."""
    words = _split_words(texts)
    word_ids, bounds = _encode_word_ids(words, block.vocabulary)
    suffix_array = SuffixArray.build(
        word_ids, depth=np.diff(block.bounds).max(initial=0)
    )

    hits = _find_hits(suffix_array, block)
    scratch = np.empty(len(suffix_array.order), np.int64)
    hits_by_item = np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1)
    matches = np.concatenate(
        [
            _longest_matches(item_hits, suffix_array.order, scratch)
            for item_hits in hits_by_item
        ]
    )
    positions, lengths, item_indices, starts = matches[
        np.argsort(matches[:, 0], kind="stable")
    ].T.copy()

    match_bounds = np.searchsorted(positions, bounds)
    match_structs = struct_array(
        first_word=positions - bounds[segment_ids(match_bounds)],
        n_words=lengths,
        item_id=block.ids.take(item_indices),
        item_word=starts - block.bounds[item_indices],
    )
    return struct_array(
        n_words=words.counts, matches=list_array(match_structs, match_bounds)
    )


def _find_hits(suffix_array: SuffixArray, block: ItemBlock) -> np.ndarray:
    """Return (item, length, block offset, low, high) hits for all item suffixes, sorted by item and length."""
    item_indices = segment_ids(block.bounds)
    chunks = [np.empty((0, 5), np.int64)]
    for length, starts, lows, highs in suffix_array.search(
        block.words, block.starts, block.windows
    ):
        rows = np.column_stack(
            [item_indices[starts], np.full(len(starts), length), starts, lows, highs]
        )
        # Deduplicate, since many suffixes of a repetitive item match the same range.
        chunks.append(rows[np.unique(rows[:, [0, 3, 4]], axis=0, return_index=True)[1]])
    hits = np.concatenate(chunks)
    return hits[np.argsort(hits[:, 0], kind="stable")]


def _longest_matches(
    hits: np.ndarray, order: np.ndarray, longest_hit: np.ndarray
) -> np.ndarray:
    """Return one item's matches as (position, length, item, start) rows, excluding any contained in a longer match."""
    item_indices, lengths, starts, lows, highs = hits.T
    for hit_index, (low, high) in enumerate(zip(lows.tolist(), highs.tolist())):
        longest_hit[low:high] = hit_index
    lows, highs = np.sort(lows), np.sort(highs)
    lows[1:] = np.maximum(lows[1:], highs[:-1])
    suffix_indices = concat_ranges(lows, highs - lows)
    suffix_indices = suffix_indices[np.argsort(order[suffix_indices])]
    positions = order[suffix_indices]
    best_hits = longest_hit[suffix_indices]
    is_maximal = (
        np.diff(np.maximum.accumulate(positions + lengths[best_hits]), prepend=0) > 0
    )
    return np.column_stack(
        [positions, lengths[best_hits], item_indices[best_hits], starts[best_hits]]
    )[is_maximal]
