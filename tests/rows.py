"""Helpers for building small input tables in tests."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.schemas import get_schema_ddl

EPOCH = datetime(1970, 1, 1)
SITE_OFFSET = timedelta(hours=10)
_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}
_COLUMNS = (
    *(
        "event_date",
        "event_timestamp",
        "table_suffix",
        "loaded_at",
        "user_id",
        "event_params",
        "user_properties",
    ),
    *("device", "geo", "traffic_source", "ecommerce", "user_ltv"),
)


def march_utc(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a naive UTC datetime in March 2024. Out-of-range components carry over to the next larger unit."""
    return datetime(2024, 3, 1) + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def entry(key: str | None, value: str | int | float | None) -> dict:
    """Build a key-value entry, storing the value in the field that matches its Python type."""
    return {
        "key": key,
        "value": None if value is None else {_VALUE_FIELD_BY_TYPE[type(value)]: value},
    }


def event(
    name: str,
    at: datetime,
    visitor: str | None = "v",
    session: int | None = 1,
    usd: float | None = None,
    **fields,
):
    """Build an export event that was loaded on time. Fields that are not export columns become event parameters."""
    local_time = at + SITE_OFFSET
    params = {"ga_session_id": session} | {
        key: value for key, value in fields.items() if key not in _COLUMNS
    }
    return {
        "event_name": name,
        "event_timestamp": to_epoch_micros(at),
        "event_date": f"{local_time:%Y%m%d}",
        "user_pseudo_id": visitor,
        "event_params": [
            entry(key, value) for key, value in params.items() if value is not None
        ],
        "ecommerce": {"purchase_revenue": usd, "purchase_revenue_in_usd": usd},
        "table_suffix": f"{local_time:%Y%m%d}",
        "loaded_at": datetime(
            local_time.year, local_time.month, local_time.day, 20, tzinfo=UTC
        ),
    } | {key: value for key, value in fields.items() if key in _COLUMNS}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table_name)))
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_export_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_input_df(spark, "export_events", list(events))


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in a source directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and a list of tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
