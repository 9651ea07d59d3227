"""Assemble records into conversations, format them for training, and validate the output by parsing it back."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from clickloom.llm.batches import map_batches, map_rows
from clickloom.llm.chat.canonical import with_canonical_turns
from clickloom.llm.chat.layouts import LAYOUTS, Layout
from clickloom.llm.chat.template import ChatTemplate
from clickloom.llm.columns import with_struct_fields
from clickloom.operators.joins import join_null_safe
from clickloom.scratch import materialize

MAX_CONVERSATION_BYTES = 8 << 20
MAX_BROADCAST_IDS = 100_000
_RECORD_OVERHEAD_BYTES = 64
_RENDERED_SCHEMA = (
    "formatted string, loss_spans array<struct<start bigint, end bigint>>"
)
_RENDERED_ARROW_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    max_bytes: int = MAX_CONVERSATION_BYTES,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `record`) rows as (`conv_id`, `part`, `formatted`, `loss_spans`) rows.

    Each record is JSON in one of the `layouts` and holds one or more turns. Within a conversation, records are
    ordered by `turn` (nulls last), then by role and text. Duplicate records are kept, records that match no layout
    contribute no turns, and records with a null `conv_id` form a single conversation.

    Each conversation produces one row with a null `part`. Conversations whose records exceed `max_bytes` are not
    aggregated: they produce one row per record, and concatenating those rows in `part` order gives the full text.
    """
    records = records.select("conv_id", "turn", "record")
    total_bytes = F.sum(
        coalesce(octet_length("record"), lit(0)) + _RECORD_OVERHEAD_BYTES
    ).alias("size")
    oversized_ids = materialize(
        records.groupBy("conv_id")
        .agg(total_bytes)
        .where(col("size") > max_bytes)
        .select("conv_id")
    )
    oversized_count = oversized_ids.count()
    if oversized_count <= MAX_BROADCAST_IDS:
        oversized_ids = broadcast(oversized_ids.limit(oversized_count))

    def canonicalize(join_type: str) -> DataFrame:
        return with_canonical_turns(
            join_null_safe(records, oversized_ids, ["conv_id"], join_type),
            layouts=layouts,
        )

    sort_key = struct(isnull("turn").alias("unnumbered"), "turn", "turns")
    sorted_turns = flatten(sort_array(collect_list(sort_key))["turns"])
    conversations = (
        canonicalize("anti").groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )
    parts = canonicalize("semi").select("conv_id", "turns", sort_key.alias("part"))
    combined = conversations.unionByName(parts, allowMissingColumns=True)
    return with_struct_fields(combined, _render_turns("turns", template)).drop("turns")


def _render_turns(turns: str, template: ChatTemplate) -> Column:
    def render_batch(batch: pa.Array) -> pa.Array:
        to_pair = itemgetter("role", "text")
        return pa.array(
            [template.render(map(to_pair, turns)) for turns in batch.to_pylist()],
            _RENDERED_ARROW_TYPE,
        )

    return map_batches(turns, render_batch, _RENDERED_SCHEMA)


def digest_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests for each conversation by parsing and unescaping its text and loss spans.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_chars` and `loss_sha256` cover all text in
    the loss mask. Digests are order-dependent, so the parts of an oversized conversation are sorted and streamed
    through a single task, which holds one part in memory at a time.
    """
    conversations = formatted.where(isnull("part"))
    parts = (
        formatted.where(isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, {_DIGESTS_SCHEMA}"
    digests = [
        map_rows(
            df.drop("part"), partial(_digest_conversations, template=template), schema
        )
        for df in (conversations, parts)
    ]
    return digests[0].unionByName(digests[1])


def _digest_conversations(
    rows: Iterator[dict], template: ChatTemplate
) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            text = part["formatted"]
            counts["formatted_chars"] += len(text)
            for role, content in template.parse(text):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in part["loss_spans"]:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield counts | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
