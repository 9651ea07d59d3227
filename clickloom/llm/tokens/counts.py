"""Compute exact token counts for texts of any length by resynchronising overlapping chunks.

Tokenizing takes about 100 times the text size in memory, so long texts are encoded in overlapping chunks.
Tokens at either edge of a chunk may be wrong, so chunks are spliced only at an offset that is provably correct:

* No token crosses a pre-tokenizer word *boundary*, and words are matched left to right with a short lookahead
  and no lookbehind.
* A chunk that is correct from some boundary onward therefore stays correct until the lookahead reaches its end.
* If the next chunk shares a boundary in that range, it yields the same words as the full text from there on.

If an overlap contains no such common boundary (e.g. inside one very long word), it is doubled until it does.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from clickloom.llm.batches import (
    bounded_slices,
    flatten_to_bytes,
    map_batches,
    segment_sums,
    struct_array,
)
from clickloom.llm.broadcast import broadcast
from clickloom.llm.columns import with_struct_fields
from clickloom.llm.tables import read_documents
from clickloom.llm.tokens.pieces import split_into_pieces
from clickloom.llm.tokens.vocabularies import (
    disable_tokenizer_parallelism,
    vocabulary_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Larger batches have a higher share of duplicate words, which are encoded only once.
_BATCH_BYTES = 8 << 20
_BYTES_PER_CALL = 4 << 10
# Characters of lookahead a split pattern needs to end a word, e.g. for "'ll" or spaces before a letter.
_PATTERN_LOOK_AHEAD = 3
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Chunk:
    """Tokenization result for `text[start:end]`.

    `boundaries` holds the sorted word start offsets, relative to the full text. `tokens_before` holds the number
    of tokens in this chunk that precede each boundary.
    """

    start: int
    end: int
    n_tokens: int
    boundaries: np.ndarray
    tokens_before: np.ndarray


class JsonEncoder:
    """Encoder for a Hugging Face tokenizers `.json` file. A special token in the text counts as one token."""

    def __init__(self, path: Path | str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_token_lengths = [
            len(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.look_ahead = _PATTERN_LOOK_AHEAD + max(added_token_lengths, default=0)

    def count(self, texts: Sequence[str]) -> list[int]:
        """Count tokens in texts that each fit in one chunk, encoding each distinct word only once if supported."""
        batch = pa.array(texts, pa.large_string())
        if not _supports_piecewise_encoding(self._tokenizer):
            return self._count_each(batch).tolist()
        words, offsets = split_into_pieces(batch)
        return segment_sums(
            self._count_each(words.dictionary)[words.indices.to_numpy()], offsets
        ).tolist()

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        disable_tokenizer_parallelism()
        counts = []
        for batch in bounded_slices(texts.view(pa.large_string()), _BYTES_PER_CALL):
            counts += map(
                len,
                self._tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                ),
            )
        return np.array(counts, np.int64)

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        first_tokens = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        offsets = np.array(
            [encoding.token_to_chars(token)[0] for token in first_tokens.tolist()],
            np.int64,
        )
        return Chunk(start, end, len(encoding), start + offsets, first_tokens)


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits unmodified text on the byte-level regex and no added token spans a split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    preserves_added_tokens = all(
        re.fullmatch("[!-~]+", token.content) and not token.rstrip
        for token in added_tokens
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and preserves_added_tokens
    )


class SentencePieceEncoder:
    """Encoder for a SentencePiece `.model` file whose pieces do not span words (the library default)."""

    look_ahead = _PATTERN_LOOK_AHEAD

    def __init__(self, path: Path | str):
        self._processor = SentencePieceProcessor(model_file=str(path))
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        if any(_WORD_MARK in piece.lstrip(_WORD_MARK) for piece in pieces):
            raise ValueError(
                f"{path} has pieces that span words, so its texts cannot be encoded in chunks"
            )

    def count(self, texts: Sequence[str]) -> list[int]:
        return [len(self._processor.encode(text)) for text in texts]

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._processor.encode(text[start:end], out_type="offset_mapping")
        pieces = encoding["pieces"]
        first_tokens = [
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == _WORD_MARK != pieces[i - 1][-1]
        ]
        offsets = np.array(
            [encoding["offsets"][token][0] for token in first_tokens], np.int64
        )
        return Chunk(
            start, end, len(pieces), start + offsets, np.array(first_tokens, np.int64)
        )


Encoder = JsonEncoder | SentencePieceEncoder


def load_encoder(path: Path | str) -> Encoder:
    """Load the encoder for a `.model` or `.json` file."""
    return (
        SentencePieceEncoder(path)
        if Path(path).suffix == ".model"
        else JsonEncoder(path)
    )


def count_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> int:
    """Count tokens in overlapping chunks, giving the same result as encoding the full text at once."""
    total = 0
    left = encoder.chunk(text, 0, chunk_chars + overlap_chars)
    next_start = chunk_chars
    while left.end < len(text):
        right = encoder.chunk(text, next_start, left.end + chunk_chars)
        common, left_indices, right_indices = np.intersect1d(
            left.boundaries, right.boundaries, return_indices=True
        )
        if len(common) and common[0] + encoder.look_ahead <= left.end:
            total += int(
                left.tokens_before[left_indices[0]]
                - right.tokens_before[right_indices[0]]
            )
            left = right
            next_start = max(right.end - overlap_chars, int(common[0]))
        else:
            left = encoder.chunk(
                text, left.start, next_start + 2 * (left.end - next_start)
            )
    return total + left.n_tokens


def count_tokens(
    df: DataFrame,
    tokenizer_file: Path | str,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, excluding BOS/EOS tokens. Both are 0 for null or empty text.

    Invalid UTF-8 is counted as U+FFFD. Chunk and overlap sizes affect memory use and speed, but never the counts.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    broadcast_encoder = broadcast(df.sparkSession, load_encoder(tokenizer_file))

    def count_batch(batch: pa.Array) -> pa.Array:
        encoder = broadcast_encoder.value
        texts = batch.fill_null("").to_pylist()
        counts = encoder.count(
            [text if len(text) <= chunk_chars else "" for text in texts]
        )
        for i, text in enumerate(texts):
            if len(text) > chunk_chars:
                counts[i] = count_in_chunks(encoder, text, chunk_chars, overlap_chars)
        return struct_array(
            n_bytes=np.diff(flatten_to_bytes(batch)[1]),
            n_tokens=np.array(counts, np.int64),
        )

    counts = map_batches(
        make_valid_utf8(text_col),
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        _BATCH_BYTES,
    )
    return with_struct_fields(df, counts)


def query_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    counts_df = count_tokens(
        read_documents(spark, sf_dir), vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
