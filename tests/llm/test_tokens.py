import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from clickloom.llm.tokens.byte_bpe import RANK_FILE, ByteBpe, query_byte_bpe
from clickloom.llm.tokens.counts import (
    TOKENIZER_FILE,
    count_in_chunks,
    count_tokens,
    load_encoder,
    query_token_counts,
)
from clickloom.llm.tokens.pieces import split_into_pieces
from clickloom.llm.tokens.vocabularies import (
    SPLIT_PATTERN,
    tokenizer_from_ranks,
    vocabulary_path,
)
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    get_physical_plan,
    sha256,
    table,
)

FRAGMENTS = [
    *[
        "a",
        "b",
        "the",
        "ing",
        "Z",
        "1",
        "23",
        "'",
        "'s",
        "'ll",
        "l",
        "!",
        "<|",
        "|>",
        "é",
        "e\u0301",
        "日本",
        "😀",
        "𒀀",
    ],
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u2581",
        "<|endoftext|>",
        "<|endoft",
        "</s>",
    ],
    *[
        "。",
        "，",
        "、",
        "の",
        "\u4dc0",
        "я",
        "\r",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\u2028",
        "\u3000",
    ],
]


def generate_random_texts(count: int, length: int) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(length))) for _ in range(count)
    ]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = vocabulary_path(name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe(spark) -> ByteBpe:
    return ByteBpe(spark, vocabulary_path(RANK_FILE))


def test_query_matches_tiktoken_ids_and_round_trips(spark, corpus, texts):
    encoding = build_tiktoken_encoding(RANK_FILE)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (doc_id, len(ids), hashlib.sha256(ids).hexdigest(), sha256(text))
        )
    assert_rows_equal(query_byte_bpe(spark, corpus), expected)


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_random_texts_match_tiktoken_ids_and_round_trip(spark, name):
    texts = generate_random_texts(1_500, 30)
    bpe = ByteBpe(spark, vocabulary_path(name))
    encoded_df = bpe.encode(documents(spark, texts))
    assert column(encoded_df, "token_ids") == build_tiktoken_encoding(
        name
    ).encode_ordinary_batch(texts)
    assert (
        column(encoded_df.withColumn("text", bpe.decode("token_ids")), "text") == texts
    )


def pretokenize_texts(*texts: str | None) -> list[str]:
    return [
        piece.decode()
        for piece in split_into_pieces(pa.array(texts, pa.string()))[0].to_pylist()
    ]


def test_pretokenization_splits_non_latin_text_into_short_pieces():
    assert pretokenize_texts("одно слово\nдругое") == ["одно", " слово", "\nдругое"]
    assert pretokenize_texts("山高，水深。月明") == ["山高", "，水深", "。月明"]
    assert pretokenize_texts(None, "", "a\u3000 \n b") == ["a\u3000 \n b"]


def test_pretokenization_never_splits_inside_a_pattern_match():
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    text = "".join(f"{character} \n{character}。" for character in characters)
    split = regex.compile(SPLIT_PATTERN).findall
    assert [
        match for piece in pretokenize_texts(text) for match in split(piece)
    ] == split(text)


def test_offsets_match_huggingface_tokenizer(spark, bpe):
    texts = generate_random_texts(300, 20)
    expected = [
        encoding.offsets
        for encoding in tokenizer_from_ranks(vocabulary_path(RANK_FILE)).encode_batch(
            texts
        )
    ]
    offsets = column(bpe.encode(documents(spark, texts), offsets=True), "token_offsets")
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in offsets
    ] == expected


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe):
    ids = build_tiktoken_encoding(RANK_FILE).encode_ordinary("a😀")
    assert len(ids) == 3
    id_lists = [ids, ids[:2], ids[2:], [ids[0], -1, 10**6, None], [], None]
    decoded_df = table(
        spark, "doc_id int, ids array<int>", enumerate(id_lists)
    ).withColumn("text", bpe.decode("ids"))
    assert column(decoded_df, "text") == [
        "a😀",
        "a\ufffd",
        "\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]


def test_filter_on_encoded_output_does_not_reevaluate_udf(spark, bpe):
    plan = get_physical_plan(
        bpe.encode(documents(spark, ["some text"])).where(col("n_tokens") > 1)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_query_token_counts_match_huggingface_tokenizer(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in zip(texts, counts)
    ]
    assert_rows_equal(query_token_counts(spark, corpus), expected)


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["a b", "the "]),
        lambda tokenizer: tokenizer.add_tokens(["a\n", "本。"]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("</s>", rstrip=True)]),
        lambda tokenizer: tokenizer.add_tokens(
            [AddedToken("</s>", lstrip=True), AddedToken("Z", single_word=True)]
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Strip()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(use_regex=False)
        ),
    ],
    ids=[
        "plain",
        "spaced tokens",
        "tokens over cuts",
        "strips right",
        "strips left",
        "normalised",
        "no pattern",
    ],
)
def test_word_deduplication_preserves_token_counts(tmp_path, alter):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))
    texts = generate_random_texts(1_500, 30)
    alter(tokenizer)
    tokenizer.save(str(tmp_path / "altered.json"))
    expected = list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))
    assert load_encoder(tmp_path / "altered.json").count(texts) == expected


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_count_matches_full_text_count(name):
    encoder = load_encoder(vocabulary_path(name))
    texts = generate_random_texts(150, 150)
    for chunk_chars, overlap_chars in [(1, 1), (7, 2), (16, 40), (64, 20)]:
        assert [
            count_in_chunks(encoder, text, chunk_chars, overlap_chars) for text in texts
        ] == encoder.count(texts)


def test_chunk_overlap_expands_only_when_spanned_by_a_word():
    encoder = load_encoder(vocabulary_path(TOKENIZER_FILE))
    chunk_sizes = []
    original_chunk = encoder.chunk
    encoder.chunk = lambda text, start, end: chunk_sizes.append(
        end - start
    ) or original_chunk(text, start, end)
    text = "plain words " * 500 + "z" * 3_000 + " plain words" * 500
    assert count_in_chunks(encoder, text, 200, 40) == encoder.count([text])[0]
    assert chunk_sizes[:25] == chunk_sizes[-5:] * 5 == [240] * 25
    assert 3_000 < max(chunk_sizes) < 7_000


def test_count_tokens_supports_sentencepiece_models(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path, chunk_chars=1_000)
    assert column(counts_df, "n_tokens") == load_encoder(path).count(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
