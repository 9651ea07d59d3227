"""A suffix array over word IDs, with vectorized binary search for batches of queries.

Word IDs are positive. `GAP` is a sentinel for anything no query can match, such as the end of a document, and
terminates every suffix that reaches it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GAP = 0


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over `words`. `order` holds each word's position, sorted by its suffix up to the next `GAP`."""

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, depth: int) -> "SuffixArray":
        """Sort the suffixes of `words` by at least their first `depth` words. `words` must end with `GAP`.

        Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied,
        by their own rank and the rank of the suffix that follows their sorted prefix.
        """
        gaps = np.flatnonzero(words == GAP)
        next_gap = np.repeat(gaps, np.diff(gaps, prepend=-1))
        order = np.flatnonzero(words != GAP)
        ranks = np.zeros(len(words), np.int64)
        tied_indices = np.arange(len(order))
        keys = words[order]
        prefix_length = 1
        while len(tied_indices):
            key_order = np.argsort(keys)
            order[tied_indices] = positions = order[tied_indices[key_order]]
            if prefix_length >= depth:
                break
            is_group_start = np.diff(keys[key_order], prepend=-1) != 0
            ranks[positions] = (
                np.maximum.accumulate(np.where(is_group_start, tied_indices, 0)) + 1
            )
            is_singleton = is_group_start & np.append(is_group_start[1:], True)
            is_tied = ~is_singleton & (positions + prefix_length <= next_gap[positions])
            tied_indices = tied_indices[is_tied]
            positions = positions[is_tied]
            keys = ranks[positions] * len(words) + ranks[positions + prefix_length]
            prefix_length *= 2
        return cls(words, order)

    def search(
        self, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Search for the suffixes of `queries` that begin at `starts`, each up to its next `GAP`.

        Yields (length, starts, lows, highs) by increasing length: the suffixes `order[low:high]` share a prefix of
        exactly `length` words with the query at `start`. Matches shorter than a query's `min_lengths` entry are
        skipped. Adjacent queries with a common prefix share a search, so pass `starts` in suffix order for speed.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        length = 0
        while len(starts) and len(self.order):
            new_low, new_high = self._narrow(
                low, high, length, queries[starts + length]
            )
            for lows, highs in ((low, new_low), (new_high, high)):
                is_match_end = (lows < highs) & (min_lengths <= length)
                if is_match_end.any():
                    yield length, starts[is_match_end], lows[is_match_end], highs[
                        is_match_end
                    ]
            active = new_low < new_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = new_low[active]
            high = new_high[active]
            length += 1

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, offset: int, target: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range to the suffixes that have the `target` word at `offset`."""
        is_new = (np.diff(low, prepend=-1) != 0) | (np.diff(target, prepend=-1) != 0)
        low = low[is_new]
        high = high[is_new]
        target = target[is_new]
        inverse = np.cumsum(is_new) - 1
        low = self._first_from(low, high, offset, target)
        is_found = (target != GAP) & (
            self.words[self.order[np.minimum(low, high - 1)] + offset] == target
        )
        return (
            low[inverse],
            self._first_from(low, np.where(is_found, high, low), offset, target + 1)[
                inverse
            ],
        )

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, offset: int, target: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of `target` at `offset` in each range, whose suffixes must match before `offset`."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + offset] < target[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
