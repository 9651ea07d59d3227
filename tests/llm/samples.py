"""Shared test inputs and pure-Python helpers. All texts are synthetic."""

import hashlib
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "Two WORDS",
    "a b c",
    "ÉCOLE école İstanbul \u212aelvin ΣΊΣΥΦΟΣ straße",
    "no\u00a0break\u2003spaces\u0085here \x1c\x1f and\x00nul",
    "😀😀 👨‍👩‍👧 日本語のテキスト 𒀀 e\u0301",
    "it's they'll I'M 12,345.678 <|endoftext|> x<|endoftext|><|endoftext|>  end  ",
    "same line\nsame line\n\n\n  \n  \nsame line\r\nsame line ",
    "echo " * 3_000,
    "x" * 40_000,
    " ".join(f"word{i * i % 7919}" for i in range(150_000)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def read_rows(sf_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return df.select(order_by, name).toArrow().sort_by(order_by)[1].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
