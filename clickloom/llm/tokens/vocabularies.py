"""Find and load vocabulary files. They are read where the job is submitted and broadcast from there."""

import base64
import os
from pathlib import Path

from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# The pieces within which the rank files merge bytes: contractions, words, numbers, punctuation and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in `folder`, or else in the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def disable_tokenizer_parallelism() -> None:
    """Stop the tokenizers library from starting a thread per core inside a task, which was given only one."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def byte_characters() -> str:
    """The character that stands for each byte: itself if it is visible in Latin-1, else one from U+0100 on."""
    substitutes = iter(range(256, 512))
    return "".join(
        chr(byte if byte > 32 and chr(byte).isprintable() else next(substitutes))
        for byte in range(256)
    )


def tokenizer_from_ranks(path: Path | str) -> Tokenizer:
    """A byte-level BPE tokenizer from a `.tiktoken` file, which has a base64 token and its rank on each line.

    Such a file lists no merges: any two neighbours merge if they spell a token, the lowest rank first.
    """
    characters = byte_characters()
    vocabulary = {
        base64.b64decode(token).decode("latin-1").translate(characters): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    if missing := set(characters) - vocabulary.keys():
        raise ValueError(
            f"{path} cannot encode every text: {len(missing)} bytes have no token"
        )
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for cut in range(1, len(token))
        if token[:cut] in vocabulary and token[cut:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes | None]:
    """The bytes of each id, found by reversing the byte table; None for an id that is not in use."""
    to_byte = {ord(character): byte for byte, character in enumerate(byte_characters())}
    by_id = {
        number: token.translate(to_byte).encode("latin-1")
        for token, number in tokenizer.get_vocab().items()
    }
    return [by_id.get(number) for number in range(max(by_id) + 1)]
