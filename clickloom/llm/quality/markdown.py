"""Detect Markdown structure so that formatting symbols are not mistaken for boilerplate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.batches import bounds_from_lengths, segment_ids

_HEADING = r"^#{1,6} [^#*$%|<>]{1,100}$"
_SYMBOL_BULLET = r"^\s*[*>] "
_FENCE = r"^\s*(```|~~~)[^`~]*$"
_TABLE_ROW = r"^\s*\|.*\|\s*$"
_TABLE_SEPARATOR = r"^\s*(\|\s*:?-+:?\s*)+\|\s*$"


@dataclass(frozen=True)
class Structure:
    """Per-line flags for headings, '*' or '>' bullets, and code blocks or tables."""

    is_heading: np.ndarray
    has_symbol_bullet: np.ndarray
    in_block: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, bounds: np.ndarray) -> "Structure":
        """Detect the structure of `lines`, where `lines[bounds[t]:bounds[t + 1]]` belong to text `t`."""

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(lines, pattern).to_numpy(
                zero_copy_only=False
            )

        in_block = _in_code_block(matches(_FENCE), bounds) | _in_table(
            matches(_TABLE_ROW), matches(_TABLE_SEPARATOR), bounds
        )
        return cls(matches(_HEADING) & ~in_block, matches(_SYMBOL_BULLET), in_block)


def _in_code_block(is_fence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return whether each line is in a fenced code block, including the fences. An unclosed fence is ignored."""
    fence_cumsum = bounds_from_lengths(is_fence)
    text_ids = segment_ids(bounds)
    n_preceding = fence_cumsum[:-1] - fence_cumsum[bounds][text_ids]
    n_paired = np.diff(fence_cumsum[bounds])[text_ids] // 2 * 2
    return (is_fence | (n_preceding % 2 == 1)) & (n_preceding < n_paired)


def _in_table(
    is_row: np.ndarray, is_separator: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return whether each line is in a table. A separator row is required, which excludes pipe-delimited menus."""
    block_ids = np.cumsum(~is_row) + segment_ids(bounds)
    return is_row & np.isin(block_ids, block_ids[is_separator])
