"""Batch and streaming readers for the input tables.

A source directory (`sf_dir`) stores each table as `<name>.parquet`, either a single file or a directory of files.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    monotonically_increasing_id,
    split_part,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from clickloom.sources import files
from clickloom.sources.schemas import EXPORT_SCHEMA, get_schema_ddl

INTRADAY_PREFIX = "intraday_"
_SHARD_FOLDER_PREFIX = "table_suffix="


def table_path(sf_dir: str, table: str) -> str:
    """Return the path of a table in a source directory."""
    return f"{sf_dir}/{table}.parquet"


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a table from a source directory using its declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(table_path(sf_dir, table))


def read_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the event export from a source directory."""
    return read_table(spark, sf_dir, "export_events")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all shards of a Parquet export, either unpartitioned or partitioned by `table_suffix`."""
    return (
        spark.read.schema(get_schema_ddl("export_events"))
        .parquet(path)
        .select(*EXPORT_SCHEMA)
    )


def read_shard_range(
    spark: SparkSession, path: str, start_shard: str, end_shard: str
) -> DataFrame:
    """Read an inclusive range of shards, without listing or opening other partition directories."""
    return _read_shard_partitions(
        spark, path, lambda shard: start_shard <= shard <= end_shard
    ).where(in_shard_range(start_shard, end_shard))


def read_shards(spark: SparkSession, path: str, shards: Collection[str]) -> DataFrame:
    """Read the given shards, without listing or opening other partition directories."""
    return _read_shard_partitions(spark, path, lambda shard: shard in shards).where(
        col("table_suffix").isin(*shards)
    )


def _read_shard_partitions(
    spark: SparkSession, path: str, shard_filter: Callable[[str], bool]
) -> DataFrame:
    partition_dirs = [
        name
        for name in files.list_directory(spark, path)
        if name.startswith(_SHARD_FOLDER_PREFIX)
    ]
    if not partition_dirs:
        return read_export(spark, path)
    reader = spark.read.schema(get_schema_ddl("export_events")).option("basePath", path)
    return reader.parquet(
        *[
            f"{path}/{name}"
            for name in partition_dirs
            if shard_filter(_shard_from_path(name))
        ]
    ).select(*EXPORT_SCHEMA)


def _shard_from_path(partition_dir: str) -> str:
    return unquote(partition_dir.rpartition(_SHARD_FOLDER_PREFIX)[2])


def shard_versions(
    events: DataFrame, known_versions: Mapping[str, str]
) -> dict[str, str]:
    """Return a hash of the file paths and modification times of each shard partition that `events` reads.

    Shards that match `known_versions` are unchanged, and their files are not opened. Changed shards are included
    only if `events` contains all their rows, since a filter could select different rows of the same files next run.
    """
    spark = events.sparkSession
    files_by_dir = defaultdict(list)
    for path in sorted(map(unquote, events.inputFiles())):
        files_by_dir[dirname(path)].append(path)
    shard_dirs = {
        _shard_from_path(directory): directory
        for directory in files_by_dir
        if basename(directory).startswith(_SHARD_FOLDER_PREFIX)
    }
    if not shard_dirs or len(shard_dirs) < len(files_by_dir):
        return {}

    file_metadata = spark.read.format("binaryFile").load(list(files_by_dir))
    checksums = file_metadata.groupBy(split_part("path", lit("/"), lit(-2))).agg(
        bit_xor(xxhash64("path", "modificationTime"))
    )
    versions = {
        _shard_from_path(dir_name): hashlib.sha256(
            repr(
                (files_by_dir[shard_dirs[_shard_from_path(dir_name)]], checksum)
            ).encode()
        ).hexdigest()[:32]
        for dir_name, checksum in checksums.collect()
    }
    changed_shards = [
        shard
        for shard, version in versions.items()
        if known_versions.get(shard) != version
    ]
    unfiltered_events = spark.read.schema(events.schema).parquet(
        *[shard_dirs[shard] for shard in changed_shards]
    )
    has_all_rows = (
        events.where(col("table_suffix").isin(changed_shards)).count()
        == unfiltered_events.count()
    )
    return {
        shard: version
        for shard, version in versions.items()
        if has_all_rows or shard not in changed_shards
    }


def in_shard_range(start_shard: str, end_shard: str) -> Column:
    """Return an inclusive shard range filter. Comparison is lexicographic, so date ranges exclude intraday shards."""
    return col("table_suffix").between(start_shard, end_shard)


def shard_names(df: DataFrame) -> list[str]:
    """Collect the distinct shard names in `df`. There are at most two per calendar day."""
    return [row.table_suffix for row in df.select("table_suffix").distinct().collect()]


def is_intraday() -> Column:
    """Return whether the row is in a provisional intraday shard, whose rows reappear in the later daily shard."""
    return col("table_suffix").startswith(INTRADAY_PREFIX)


def read_validated_export(
    spark: SparkSession, path: str, optional: Collection[str] = ("loaded_at",)
) -> DataFrame:
    """Like `read_export`, but raise ValueError on missing required columns or nested fields instead of reading nulls."""
    events = read_export(spark, path)
    first_file = unquote(min(events.inputFiles(), default=path))
    partition_columns = (
        {"table_suffix"}
        if basename(dirname(first_file)).startswith(_SHARD_FOLDER_PREFIX)
        else set()
    )
    present_or_optional = (
        _field_paths(spark.read.parquet(first_file).schema)
        | partition_columns
        | set(optional)
    )
    missing_fields = (
        _field_paths(StructType.fromDDL(get_schema_ddl("export_events")))
        - present_or_optional
    )
    outermost_missing = sorted(
        name for name in missing_fields if name.rpartition(".")[0] not in missing_fields
    )
    if outermost_missing:
        raise ValueError(f"the export at {path} lacks {', '.join(outermost_missing)}")
    return events


def _field_paths(data_type: DataType, prefix: str = "") -> set[str]:
    if isinstance(data_type, ArrayType):
        return _field_paths(data_type.elementType, prefix)
    paths = set()
    for field in data_type if isinstance(data_type, StructType) else []:
        paths |= {prefix + field.name} | _field_paths(
            field.dataType, f"{prefix}{field.name}."
        )
    return paths


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `df` to parallelize expensive parsing. Shuffles only if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines dump files into the `export_lines` schema."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a directory. A backlog is split across micro-batches."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a table from a source directory as a stream."""
    path = table_path(sf_dir, table)
    if files.list_directory(spark, path) == [f"{table}.parquet"]:
        # The table is a single file, which the file stream source accepts only as a glob pattern.
        path = table_path(sf_dir, "{" + table + "}")
    return stream_files(spark, path, table)
