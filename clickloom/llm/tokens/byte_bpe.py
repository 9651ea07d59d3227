"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches and without a shuffle.

Each batch is pre-split at boundaries where the split pattern always splits, so the library encodes each distinct
word once and never holds all the tokens of a long text in memory.
"""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from clickloom.llm.batches import (
    binary_array,
    bounded_slices,
    bounds_from_lengths,
    flatten_to_bytes,
    list_array,
    map_batches,
    segment_ids,
    struct_array,
)
from clickloom.llm.columns import with_struct_fields
from clickloom.llm.tables import read_documents
from clickloom.llm.tokens.pieces import split_into_pieces
from clickloom.llm.tokens.vocabularies import (
    disable_tokenizer_parallelism,
    token_bytes,
    tokenizer_from_ranks,
    vocabulary_path,
)
from clickloom.llm.words import STARTS_CHARACTER

RANK_FILE = "byte_bpe_50k.tiktoken"
# Larger batches deduplicate more words, but a batch needs about 20 times its size in memory.
_BATCH_BYTES = 4 << 20
_BYTES_PER_CALL = 32 << 10


class ByteBpe:
    """A tokenizer loaded from a `.tiktoken` rank file. Produces the same ids as tiktoken without special tokens."""

    def __init__(self, spark: SparkSession, rank_file: Path | str):
        tokenizer = tokenizer_from_ranks(rank_file)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._tokens = spark.sparkContext.broadcast(
            pa.array(token_bytes(tokenizer), pa.large_binary())
        )

    def encode(
        self,
        df: DataFrame,
        text_col: str = "text",
        offsets: bool = False,
        digests: bool = False,
    ) -> DataFrame:
        """Add `token_ids` and `n_tokens`. Null or empty text has no tokens; invalid UTF-8 is replaced with U+FFFD.

        `offsets` adds `token_offsets`: each token's `start` and exclusive `end` in code points. If a character is
        split across tokens, each token's span includes the whole character.

        `digests` adds two SHA-256 digests that consumers can use to verify the ids: `ids_sha256` over the ids as
        little-endian 32-bit integers, and `decoded_sha256` over the decoded bytes.
        """
        tokenizer, vocab = self._tokenizer, self._tokens
        schema = "token_ids array<int>, n_tokens bigint"
        if offsets:
            schema += ", token_offsets array<struct<start int, end int>>"
        if digests:
            schema += ", ids_sha256 string, decoded_sha256 string"

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, bounds = _encode(texts, tokenizer.value, vocab.value)
            fields = {"token_ids": list_array(ids, bounds), "n_tokens": np.diff(bounds)}
            if offsets:
                fields["token_offsets"] = _token_offsets(
                    texts, _token_sizes(vocab.value)[ids], bounds
                )
            if digests:
                fields["ids_sha256"] = _sha256(ids.astype("<u4"), bounds)
                fields["decoded_sha256"] = _sha256(*_decode(ids, bounds, vocab.value))
            return struct_array(**fields)

        return with_struct_fields(
            df,
            map_batches(make_valid_utf8(text_col), encode_batch, schema, _BATCH_BYTES),
        )

    def decode_bytes(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array decodes to empty bytes, and a null or unknown id to U+FFFD."""
        vocab = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            bounds = bounds_from_lengths(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            decoded = _decode(
                id_lists.flatten().fill_null(-1).to_numpy(), bounds, vocab.value
            )
            return binary_array(*decoded).cast(pa.binary())

        return map_batches(token_ids, decode_batch, "binary")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text.

        Token bytes are concatenated first, so characters split across tokens are restored. An incomplete character
        at the start or end of the array is replaced with U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(token_ids).cast("string"))


def _encode(
    texts: pa.Array, tokenizer: Tokenizer, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts` and return the flattened token ids with per-text bounds."""
    words, word_bounds = split_into_pieces(texts)
    ids_by_word = list_array(
        *_encode_words(words.dictionary, tokenizer, _token_sizes(vocab))
    ).take(words.indices)
    return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
        word_bounds
    ].astype(np.int64)


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `words` and return the flattened token ids with per-word bounds.

    Tokens cover every input byte, so word boundaries can be recovered from the token sizes.
    """
    disable_tokenizer_parallelism()
    id_chunks = [np.empty(0, np.int32)]
    for batch in bounded_slices(words.view(pa.large_string()), _BYTES_PER_CALL):
        [encoding] = tokenizer.encode_batch_fast(
            [batch.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    return ids, np.searchsorted(
        bounds_from_lengths(token_sizes[ids]), flatten_to_bytes(words)[1]
    )


def _token_sizes(vocab: pa.Array) -> np.ndarray:
    return np.diff(flatten_to_bytes(vocab)[1])


def _token_offsets(
    texts: pa.Array, token_sizes: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    data, text_bounds = flatten_to_bytes(texts)
    char_offsets = bounds_from_lengths(STARTS_CHARACTER[data])
    byte_bounds = bounds_from_lengths(token_sizes)
    text_starts = char_offsets[text_bounds][segment_ids(bounds)]
    starts = char_offsets[byte_bounds[:-1] + 1] - 1 - text_starts
    ends = char_offsets[byte_bounds[1:]] - text_starts
    return list_array(
        struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32)), bounds
    )


def _decode(
    ids: np.ndarray, bounds: np.ndarray, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decode lists of token ids and return the concatenated bytes with per-list bounds."""
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    data, byte_bounds = flatten_to_bytes(
        tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    return data, byte_bounds[bounds]


def _sha256(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(segment).hexdigest()
            for segment in np.split(values, bounds[1:-1])
        ]
    )


def encode_with_digests(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return each document's id, token count, digests and token ids."""
    return bpe.encode(documents, digests=True).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


def query_byte_bpe(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path(RANK_FILE, tokenizer_dir))
    return encode_with_digests(read_documents(spark, sf_dir), bpe).drop("token_ids")
