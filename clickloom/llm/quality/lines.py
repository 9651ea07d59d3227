"""Compute per-line counts and features for a batch of texts. Only the cue words are language-specific."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.batches import bounds_from_lengths, segment_ids, segment_sums
from clickloom.llm.quality.markdown import Structure
from clickloom.llm.words import NOT_SPACE, STARTS_CHARACTER, Words, byte_class

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_LETTER = byte_class(rb"[A-Za-z\xC0-\xFF]")
_UPPER = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_ENDS_SENTENCE = r"""[.!?:…。！？؟।]["'”’»)]* $"""
# Words typical of menus, consent banners and footers.
_CUE_WORD = (
    r"(?i)^\W*(©|advertisement|cart|click|contact|cookies?|copyright|datenschutz|impressum|javascript|login|menu"
    r"|newsletter|privacy|privacidad|reserved|share|sign|sitemap|skip|subscribe|terms)\W* $"
)
_LONG_LINE_CHARS = 200


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch. Lines `bounds[t]:bounds[t + 1]` belong to text `t`.

    `counts` sum to per-text statistics. `features` has one row per line, with values between 0 and 1.
    """

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
        lines = lines_by_text.flatten()
        line_bounds = bounds_from_lengths(lines_by_text.value_lengths().to_numpy())
        words = Words.split(lines, NOT_SPACE)
        nonblank_indices = np.flatnonzero(words.counts)
        bounds = np.searchsorted(nonblank_indices, line_bounds)
        word_bounds = np.append(words.bounds[nonblank_indices], words.bounds[-1])
        vocabulary = words.values.dictionary_encode()
        word_ids = vocabulary.indices.to_numpy()
        line_ids = lines.dictionary_encode().indices.to_numpy()[nonblank_indices]

        def count_chars(byte_mask: np.ndarray) -> np.ndarray:
            return segment_sums(byte_mask[words.spaced], words.starts[word_bounds])

        def matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
            return pc.match_substring_regex(
                values.view(pa.large_string()), pattern
            ).to_numpy(zero_copy_only=False)

        n_words = np.diff(word_bounds)
        n_letters = count_chars(_LETTER)
        n_chars = count_chars(STARTS_CHARACTER) - n_words
        n_cues = segment_sums(
            matches_regex(vocabulary.dictionary, _CUE_WORD)[word_ids], word_bounds
        )
        counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": count_chars(_SYMBOL),
            "n_dup_lines": _is_duplicate(segment_ids(bounds) * len(lines) + line_ids),
            "n_repeat_words": segment_sums(
                _in_repeated_window(word_ids, word_bounds[bounds]), word_bounds
            ),
        }
        structure = Structure.of(lines.take(nonblank_indices), bounds)
        non_prose_ratios = [
            1 - n_letters / np.maximum(n_chars, 1),
            count_chars(_DIGIT) / np.maximum(n_chars, 1),
            count_chars(_UPPER) / np.maximum(n_letters, 1),
            segment_sums(_UPPER[words.spaced[words.starts[:-1]]], word_bounds)
            / n_words,
            np.minimum(
                2 * (counts["n_symbols"] - structure.has_symbol_bullet) / n_words, 1
            ),
        ]
        # Headings, code and tables are not expected to look like prose, so zero their non-prose ratios.
        is_prose = ~(structure.is_heading | structure.in_block)
        features = [
            np.ones(len(nonblank_indices)),
            np.log1p(np.minimum(n_chars, _LONG_LINE_CHARS))
            / np.log1p(_LONG_LINE_CHARS),
            np.minimum(n_letters / _LONG_LINE_CHARS, 1),
            *(ratio * is_prose for ratio in non_prose_ratios),
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"],
            matches_regex(words.values.take(word_bounds[1:] - 1), _ENDS_SENTENCE),
            np.minimum(8 * n_cues / n_words, 1),
            structure.is_heading,
            structure.in_block,
        ]
        return cls(
            bounds,
            nonblank_indices - line_bounds[segment_ids(bounds)],
            counts,
            np.column_stack(features),
        )


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), np.int64)
    is_duplicate[np.unique(keys, return_index=True)[1]] = 0
    return is_duplicate


def _in_repeated_window(word_ids: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return whether each word is part of a trigram that occurs more than once in its text.

    Trigram group ids are refined one word at a time, which avoids collisions. A trigram is pruned as soon as its
    prefix is unique within its text.
    """
    group_ids = segment_ids(text_bounds)
    starts = np.flatnonzero(group_ids[:-2] == group_ids[2:])
    group_ids = group_ids[starts]
    for offset in range(3):
        keys = group_ids * len(word_ids) + word_ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
