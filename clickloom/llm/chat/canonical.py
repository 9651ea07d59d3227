"""Convert records with mixed layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths. Layout lookups are cached by fingerprint within
each batch. The fingerprint also groups unmatched records so that new layout mappings can be written for them.
"""

import json
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, make_valid_utf8, struct, to_json

from clickloom.llm.batches import map_batches
from clickloom.llm.chat.layouts import LAYOUTS, Layout, field_paths
from clickloom.llm.columns import with_struct_fields

TURNS_SCHEMA = "array<struct<role string, text string>>"
_FIELDS = f"schema_fingerprint string, layout string, turns {TURNS_SCHEMA}"
_ARROW_FIELDS = pa.struct(
    {
        "schema_fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def to_json_record(*columns: str) -> Column:
    """Serialize flat or nested columns to a JSON record. Null fields are kept so they do not change its layout."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def with_canonical_turns(
    df: DataFrame,
    record_col: Column | str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Parse the JSON in `record_col` and add its `schema_fingerprint`, `layout` name and (role, text) `turns`.

    A null or missing role or text becomes an empty string, and numbers and booleans keep their source text. Records
    that are null, invalid JSON or match no layout (e.g. the answer is an object) get a null layout and no turns.
    """
    return with_struct_fields(
        df,
        map_batches(
            make_valid_utf8(record_col),
            partial(_convert_records, layouts=layouts),
            _FIELDS,
        ),
    )


def _convert_records(texts: pa.Array, layouts: Sequence[Layout]) -> pa.Array:
    layout_cache: dict[str, Layout | None] = {}
    converted = []
    for record in map(_parse_record, texts.to_pylist()):
        paths = field_paths(record)
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if layout.fits(paths)), None
            )
        layout = layout_cache[fingerprint]
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        turns = [
            (
                turn["role"].encode(errors="replace"),
                turn["text"].encode(errors="replace"),
            )
            for turn in (layout.turns(record) if layout else ())
        ]
        converted.append((fingerprint, layout and layout.name, turns))
    return pa.array(converted, _ARROW_FIELDS)


def _parse_record(text: str | None) -> object:
    try:
        return json.loads(text or "null", parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None


def summarize_layouts(
    df: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the layout (null if unmatched), record count and shortest example record for each fingerprint."""
    converted_df = with_canonical_turns(
        df.select(col(record_col).alias("record")), layouts=layouts
    )
    shortest_record = F.min(struct(length("record"), "record"))["record"]
    return converted_df.groupBy("schema_fingerprint", "layout").agg(
        count("*").alias("n_records"), shortest_record.alias("example")
    )
