"""Fault injection helpers that simulate a cluster failure mid-job and inspect the files left on disk."""

import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from clickloom.plans.export.shards import write_shards
from clickloom.sources.inputs import read_export
from clickloom.sources.warehouse import Table, Warehouse
from tests.rows import make_export_df


class SimulatedFailure(Exception):
    pass


def get_table_path(table: Table) -> Path:
    return Path(table.folder.removeprefix("file:"))


def list_data_files(table: Table) -> set[str]:
    """Return the table's Parquet files as 'partition/name' paths."""
    return {
        f"{path.parent.name}/{path.name}"
        for path in get_table_path(table).glob("*=*/*.parquet")
    }


def export_with_unreadable_shard(
    target: Warehouse, events: list[dict], shard: str
) -> DataFrame:
    """Return a sharded export with `shard` corrupted, so any job that reads that shard fails."""
    table = write_shards(make_export_df(target.spark, *events), target)
    corrupt_partition(table, shard)
    return read_export(target.spark, table.folder)


def corrupt_partition(table: Table, partition: str) -> None:
    """Corrupt the partition's files so reads fail, preserving file names and timestamps."""
    for path in (get_table_path(table) / f"{table.partition_by}={partition}").glob(
        "*.parquet"
    ):
        original_stat = path.stat()
        # Deliberately corrupted for the test.
        path.write_text("not a Parquet file")
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stop_after(
    method: str, losing: str | None = None, of_table: str | None = None
) -> Iterator[None]:
    """Fail the enclosed job right after its first call to a `Table` method, optionally only on `of_table`.

    `losing` names a partition directory to delete, simulating one the call had removed or not yet written.
    """
    original = getattr(Table, method)

    def call_then_fail(table: Table, *args, **kwargs):
        result = original(table, *args, **kwargs)
        if of_table not in (None, table.name):
            return result
        if losing:
            shutil.rmtree(get_table_path(table) / losing)
        raise SimulatedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, method, call_then_fail)
        yield
