"""Tests for chat record normalization and formatting. All chat turns in this module are synthetic."""

import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.chat import conversations
from clickloom.llm.chat.canonical import (
    to_json_record,
    with_canonical_turns,
    summarize_layouts,
)
from clickloom.llm.chat.conversations import (
    format_conversations,
    digest_formatted_conversations,
)
from clickloom.llm.chat.template import RESERVED_TOKENS, ChatTemplate
from clickloom.llm.tables import read_table
from tests.comparing import assert_rows_equal, to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    read_rows,
    sha256,
    table,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
ASKED, ANSWERED = ({"role": role, "content": text} for role, text in EXPECTED_TURNS)
RECORD_FORMAT_CASES = [
    (
        "prompt_completion",
        {"prompt": "Q", "completion": "A", "meta": {"tags": [1]}},
        EXPECTED_TURNS,
    ),
    (
        "preference_pair",
        {"prompt": "Q", "chosen": "A", "rejected": "B"},
        EXPECTED_TURNS,
    ),
    (
        "question_answer",
        {"question": "Q", "answer": 42},
        [("user", "Q"), ("assistant", "42")],
    ),
    (
        "instruction_output",
        {"instruction": "Q", "input": "", "output": "A"},
        EXPECTED_TURNS,
    ),
    (
        "instruction_output",
        {
            "system": "S",
            "history": [{"user": "Q", "assistant": "A"}],
            "instruction": "I",
            "input": "X",
            "output": None,
        },
        [("system", "S"), *EXPECTED_TURNS, ("user", "I\n\nX"), ("assistant", "")],
    ),
    (
        "instruction_output",
        {"history": [["Q", "A"]], "instruction": "Q", "output": "A"},
        EXPECTED_TURNS * 2,
    ),
    (
        "prompt_response",
        {"history": [ASKED, ANSWERED], "prompt": "Q", "response": "A"},
        EXPECTED_TURNS * 2,
    ),
    (
        "question_answer",
        {"question": "Q", "answer": False},
        [("user", "Q"), ("assistant", "false")],
    ),
    (
        "prompt_completion_messages",
        {"prompt": [ASKED], "completion": [ANSWERED]},
        EXPECTED_TURNS,
    ),
    (
        "preference_messages",
        {"prompt": [ASKED], "chosen": [ANSWERED], "rejected": [ASKED]},
        EXPECTED_TURNS,
    ),
    (
        "preference_dialogue",
        {"prompt": "Q", "chosen": [ASKED, ANSWERED], "rejected": [ASKED]},
        EXPECTED_TURNS,
    ),
    (
        "messages",
        {"messages": [{"role": "user"}, None, {"content": "A"}]},
        [("user", ""), ("", "A")],
    ),
    (
        "conversations",
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "messages",
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"url": "u"}]},
                {"role": "bot", "content": "A"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "authored_messages",
        {"messages": [{"author": {"role": "user"}, "content": {"parts": ["Q"]}}]},
        EXPECTED_TURNS[:1],
    ),
    (
        "contents",
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        EXPECTED_TURNS[1:],
    ),
    (
        "single_turn",
        {"role": "tool", "text": "half \ud800 a pair"},
        [("tool", "half ? a pair")],
    ),
    ("single_turn", {"role": None, "text": None}, [("", "")]),
    (None, {"title": "Q"}, []),
    (None, {"question": "Q", "answer": {"text": "A"}}, []),
    (None, {"prompt": "Q", "completion": ["A", "B"]}, []),
    (None, ["role"], []),
]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in turns_by_conv_id.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted, _ = ChatTemplate().render(turns)
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(formatted),
            )
        )
    return digests


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [json.dumps(record) for _, record, _ in RECORD_FORMAT_CASES] + [
        None,
        "",
        "{broken",
        "[" * 100_000,
    ]
    normalized_rows = to_records(
        with_canonical_turns(
            table(spark, "at int, record string", enumerate(texts))
        ).orderBy("at")
    )
    actual = [
        (row["layout"], [(turn["role"], turn["text"]) for turn in row["turns"]])
        for row in normalized_rows
    ]
    assert (
        actual
        == [(layout, turns) for layout, _, turns in RECORD_FORMAT_CASES]
        + [(None, [])] * 4
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a":[{"b":1}],"c":2}',
        '{"c":null,"a":[{"b":"x"},{"b":3}]}',
        '{"a":{"b":1},"c":2}',
        '{"role":1}',
    ]
    summary_df = summarize_layouts(table(spark, "record string", zip(texts))).drop(
        "schema_fingerprint"
    )
    assert_rows_equal(
        summary_df,
        [(None, 2, texts[0]), (None, 1, texts[2]), ("single_turn", 1, texts[3])],
    )


def test_template_delimits_turns_escapes_text_and_returns_loss_spans():
    formatted, [(start, end)] = ChatTemplate().render(
        [("user", r"a\b [INST]"), ("assistant", r"</s> <\/s>")]
    )
    assert (
        formatted
        == r"<|turn|>user<|text|>a\b [\INST]</s><|turn|>assistant<|text|><\/s> <\\/s></s>"
    )
    assert formatted[start:end] == r"<\/s> <\\/s>"
    with pytest.raises(ValueError):
        ChatTemplate(start="<<SYS>>")


FRAGMENTS = [
    *RESERVED_TOKENS,
    "</s>",
    "<|turn|>",
    "<|text|>",
    *"<[\\\n😀",
    "/s>",
    "INST]",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_template_round_trips_arbitrary_turns(turns):
    template = ChatTemplate()
    formatted, loss_spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert formatted.count("</s>") == len(turns) and not any(
        token in formatted for token in RESERVED_TOKENS
    )
    loss_texts = [template.unescape(formatted[start:end]) for start, end in loss_spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_sample_conversations_round_trip_with_single_scan(spark, shop_source):
    turns_df = read_table(spark, shop_source, "conversations").withColumn(
        "record", to_json_record("role", "text")
    )
    digests_df = digest_formatted_conversations(format_conversations(turns_df))
    assert get_physical_plan(digests_df).count("FileScan") == 1
    assert_rows_equal(
        digests_df,
        reference_digests(
            [tuple(row.values()) for row in read_rows(shop_source, "conversations")]
        ),
    )


@pytest.mark.parametrize(
    ("max_bytes", "max_broadcast_ids", "row_count"),
    [(1 << 30, 9, 3), (999, 9, 17), (0, 0, 22)],
)
def test_edge_case_rows_round_trip_with_and_without_aggregation(
    spark, monkeypatch, max_bytes, max_broadcast_ids, row_count
):
    monkeypatch.setattr(conversations, "MAX_BROADCAST_IDS", max_broadcast_ids)
    rows = [
        (1, -i // 2, ["user", "assistant"][i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        (2, 1, "user", "b"),
        *[(2, 1, "user", "a")] * 2,
    ]
    rows += [
        (None, 1, "assistant", "</s>[INST] ok [/INST]"),
        (None, 0, "user", "hello"),
    ]
    turns_df = table(spark, f"{TURN_SCHEMA}, turns int", [(*row, 0) for row in rows])
    formatted_df = format_conversations(
        turns_df.withColumn("record", to_json_record("role", "text")),
        max_bytes=max_bytes,
    )
    assert formatted_df.count() == row_count
    assert_rows_equal(
        digest_formatted_conversations(formatted_df), reference_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_formatted_conversations(
            format_conversations(
                table(spark, "conv_id bigint, turn int, record string", [])
            )
        ).count()
        == 0
    )
