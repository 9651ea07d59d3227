"""The partitioned Parquet tables that the jobs maintain.

Parquet tables have no MERGE or DELETE, so both are implemented as overwrites of the affected partitions. Stored
rows are deleted only through Spark table statements, and only from tables created by this module: a directory or
catalog entry owned by anything else is rejected. Each table supports only one writer at a time.
"""

import copy
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from clickloom.functions.values import sql_literal
from clickloom.operators.joins import join_null_safe, split_by_bloom_filter
from clickloom.scratch import shared_scratch_dir
from clickloom.session import temporary_settings
from clickloom.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OWNER_PROPERTY = "clickloom.table_id"

# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows by partition.
MAX_OPEN_FILES = 64
# Each open file buffers a row group plus one page per column, so both limits are set below Parquet's defaults.
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.row.count.limit": "4000",
}


def _hash_path(folder: str) -> str:
    return hashlib.sha256(folder.encode()).hexdigest()[:16]


def _table_definition(schema: StructType, properties: dict) -> dict:
    return {
        "columns": {field.name: field.dataType.simpleString() for field in schema},
        "properties": properties,
    }


class Warehouse:
    """A directory of tables, registered as one catalog namespace. Both are created on the first write."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.namespace = namespace or f"clickloom_{_hash_path(self.folder)}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared scratch directory, for one-off runs."""
        return cls(spark, f"{shared_scratch_dir(spark)}/warehouse-{uuid.uuid4().hex}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a scratch warehouse, and delete its files and namespace on exit."""
        with files.temporary_folder(spark, shared_scratch_dir(spark)) as folder:
            warehouse = cls(spark, folder)
            try:
                yield warehouse
            finally:
                spark.sql(f"DROP NAMESPACE IF EXISTS `{warehouse.namespace}` CASCADE")

    def table(
        self,
        name: str,
        partition_by: str,
        cluster_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> "Table":
        """Return a handle to a table, which need not exist yet.

        Rebalancing before a write produces one file per small partition and splits large ones across tasks. It
        costs a shuffle, so disable it when the input is already grouped by partition.
        """
        return Table(self, name, partition_by, cluster_by, rebalance)


class Table:
    """A table with one partition column. Partition values are represented as strings, with None for null.

    The schema and properties are also persisted to a file in the table directory, so a job can resume against a
    catalog where the table is not registered, such as the in-memory catalog of a new session.

    `insert_missing`, `upsert` and `replace_where` evaluate their input repeatedly, so materialize expensive inputs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_by: str,
        cluster_by: Sequence[str],
        rebalance: bool,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.identifier = f"`{warehouse.namespace}`.`{name}`"
        self.folder = f"{warehouse.folder}/{name}"
        self.partition_by = partition_by
        self._cluster_by = cluster_by
        self._rebalance = rebalance
        self._state_file = f"{self.folder}/_table.json"
        self._state = self._stored_state()
        if self.exists:
            self._register(self._state.get("stand_in") or self.folder)

    @property
    def exists(self) -> bool:
        """Whether the table has been created; it may still be empty."""
        return "columns" in self._state

    @property
    def properties(self) -> dict[str, Any]:
        """The settings and progress markers stored with the table."""
        return dict(self._state.get("properties", {}))

    def set_properties(self, **properties: Any) -> None:
        """Persist JSON-serializable table properties; `description` also sets the table comment in the catalog."""
        self._save(properties=self.properties | properties)
        if "description" in properties:
            self.spark.sql(
                f"COMMENT ON TABLE {self.identifier} IS {sql_literal(properties['description'])}"
            )

    def read(self, partitions: set[str | None] | None = None) -> DataFrame:
        """Read the table, or only the given `partitions`, with the columns in their declared order."""
        df = self.spark.table(self.identifier).selectExpr(*self._state["columns"])
        return df if partitions is None else df.where(self._in_partitions(partitions))

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions, or an empty set if the table is empty or does not exist."""
        if not self.exists:
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        values = {unquote(row.partition.partition("=")[2]) for row in partition_rows}
        return {None if value == _NULL_PARTITION else value for value in values}

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values in `rows`. Spark writes empty strings to the null partition."""
        return {
            row[0] or None
            for row in rows.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._create(_table_definition(schema, {}), None)

    def recover(self) -> "Table":
        """Complete any interrupted write. Every write calls this first; read-only callers must not call it."""
        if staging_dir := self._state.get("stand_in"):
            self._publish(self._unpublished(staging_dir))
            draft = self._unpublished(self.folder)
            # Limit each task to one input file, so that copies preserve the sort order without re-sorting.
            split_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
            with temporary_settings(
                self.spark, {"spark.sql.files.openCostInBytes": split_bytes}
            ):
                draft._swap(self.read(), clearing=draft.partitions())
            self._publish(draft)
            self._save(stand_in=None)
        if pending := self._state.get("pending"):
            self._swap(
                self.spark.read.schema(self._ddl()).parquet(pending["folder"]),
                pending["partitions"],
            )
            self._save(pending=None, properties=self.properties | pending["properties"])
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        self.recover().create_if_absent(rows.schema)
        self._write(rows.select(*self._state["columns"]), self.folder)
        self._register_partitions()

    def overwrite(
        self,
        rows: DataFrame,
        preserve_properties: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Create or replace the table, including its schema and all properties not in `preserve_properties`.

        Readers see no change until every row is written, so a failed write leaves the old table, if any, intact.
        A replacement is written to a staging directory, which serves reads while the table directory is rewritten.
        """
        preserved = {
            name: value
            for name, value in self.recover().properties.items()
            if name in preserve_properties
        }
        definition = _table_definition(rows.schema, preserved | properties)
        if not self.exists:
            self._create(definition, rows)
            return
        with self._staging_folder() as staging_dir:
            self._write(rows, staging_dir)
            self._save(**definition, stand_in=staging_dir)
            self.recover()

    def overwrite_partitions(
        self, rows: DataFrame, clearing: Iterable[str | None] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and drop any other partitions listed in `clearing`.

        `rows` must not be read from this table.
        """
        if self.recover().partitions():
            self._swap(rows, clearing)
        else:
            self.append(rows)

    def drop_partitions(self, values: Iterable[str | None]) -> None:
        """Drop partitions and delete their data."""
        self.recover()._drop(values)

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the minimum row for each new key. Keys are matched null-safely and must determine the partition."""
        payload = struct(*[name for name in rows.columns if name not in keys])
        new_df = (
            rows.groupBy(*keys)
            .agg(F.min(payload).alias("details"))
            .select(*keys, "details.*")
        )
        if self.recover().partitions():
            existing_df = self.read(self.partitions_of(rows))
            new_df = join_null_safe(
                new_df, existing_df.select(*keys), keys, "left_anti"
            )
        self.append(new_df)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        **properties: Any,
    ) -> None:
        """Delete existing rows whose keys appear in `replacing` (default: `rows`), then insert `rows`.

        A key may move to an earlier partition but never to a later one, so older partitions are not scanned.
        """
        changes_df = rows if replacing is None else replacing
        if (all_partitions := self.recover().partitions()) and (
            target_partitions := self.partitions_of(changes_df)
        ):
            min_partition = min(value or "" for value in target_partitions)
            scan_partitions = {
                value
                for value in all_partitions
                if value is None or value >= min_partition
            }
            existing_df = self.read(scan_partitions)
            changed_keys = changes_df.select(*keys)
            candidates_df, _ = split_by_bloom_filter(existing_df, changed_keys, keys)
            if stale_partitions := self.partitions_of(
                join_null_safe(candidates_df, changed_keys, keys, "left_semi")
            ):
                candidates_df, unmatched_df = split_by_bloom_filter(
                    self.read(target_partitions | stale_partitions), changed_keys, keys
                )
                unchanged_df = join_null_safe(
                    candidates_df, changed_keys, keys, "left_anti"
                ).unionByName(unmatched_df)
                self.rewrite(
                    target_partitions | stale_partitions,
                    unchanged_df.unionByName(rows),
                    **properties,
                )
                return
        self.append(rows)
        self.set_properties(**properties)

    def rewrite(
        self, partitions: set[str | None], rows: DataFrame, **properties: Any
    ) -> None:
        """Replace the entire contents of `partitions` with `rows`, which may be read from this table.

        Spark replaces partitions one at a time, so an interruption could lose the only copy of some rows. The data
        is therefore staged and recorded as pending first, which lets the next writer complete the overwrite.
        """
        with self.recover()._staging_folder() as staging_dir:
            rows.write.option("compression", files.COMPRESSION).parquet(staging_dir)
            self._save(
                pending={
                    "folder": staging_dir,
                    "partitions": list(partitions),
                    "properties": properties,
                }
            )
            self.recover()

    def replace_where(
        self,
        condition: Column,
        rows: DataFrame,
        partitions: set[str | None] | None = None,
        **properties: Any,
    ) -> None:
        """Delete rows matching `condition` and insert `rows`. If given, `partitions` must cover all matching rows."""
        self.recover()
        matched_partitions = (
            self.partitions_of(self.read().where(condition))
            if partitions is None
            else partitions
        )
        affected = matched_partitions | self.partitions_of(rows)
        self.rewrite(
            affected,
            self.read(affected).where(~condition.eqNullSafe(True)).unionByName(rows),
            **properties,
        )

    def _staging_folder(self) -> AbstractContextManager[str]:
        def is_referenced(folder: str) -> bool:
            state = self._stored_state()
            return folder in (
                state.get("stand_in"),
                (state.get("pending") or {}).get("folder"),
            )

        return files.temporary_folder(
            self.spark, f"{self.warehouse.folder}/_staging", is_referenced
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Use a new attempt ID: the committer commits every finished task with the same ID, even from a killed run.
        self._save(appends=self._state.get("appends", 0) + 1)
        options = {
            "mapreduce.job.application.attempt.id": self._state["appends"],
            "compression": files.COMPRESSION,
        }
        writer = self._laid_out(rows).write.options(**options)
        with temporary_settings(rows.sparkSession, self._write_settings()):
            writer.partitionBy(self.partition_by).mode("append").parquet(folder)

    def _swap(self, rows: DataFrame, clearing: Iterable[str | None] = ()) -> None:
        aligned_df = self._laid_out(rows).selectExpr(
            *self._data_columns(), self.partition_by
        )
        with temporary_settings(rows.sparkSession, self._write_settings()):
            aligned_df.write.insertInto(self.identifier, overwrite=True)
        if stale_partitions := self.partitions().intersection(clearing):
            self._drop(stale_partitions - self.partitions_of(rows))

    def _write_settings(self) -> dict[str, str]:
        """Return settings that enable concurrent partition writers, unless the table requires sorted files.

        By default, Spark first sorts each task's rows by partition. Nested events expand to thirty times their
        on-disk size in that sort, causing spills several times the size of the table.
        """
        if self._cluster_by:
            return {}
        return {
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
            **_PARQUET_BUFFER_OPTIONS,
        }

    def _drop(self, values: Iterable[str | None]) -> None:
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self._data_columns())} LIMIT 0"
        )
        for value in values:
            partition_spec = f"PARTITION ({self.partition_by} = {sql_literal(value)})"
            # The table is external, so dropping a partition alone would leave its data on disk.
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} {partition_spec} {empty_query}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {partition_spec}"
            )

    def _create(self, definition: dict, rows: DataFrame | None) -> None:
        """Reserve the directory, write the data, then publish the table. Discard data from interrupted attempts."""
        if not self._state and any(
            name[0] not in "._"
            for name in files.list_directory(self.spark, self.folder)
        ):
            raise FileExistsError(
                f"{self.folder} holds files that are not a table of this warehouse"
            )
        self._is_registered()
        self._save(appends=self._state.get("appends", 0))
        draft = self._unpublished(self.folder, **definition)
        draft._drop(draft.partitions())
        if rows is not None:
            self._write(rows, self.folder)
            draft._register_partitions()
        self._save(**definition)
        self._publish(draft)

    def _unpublished(self, location: str, **definition: Any) -> "Table":
        """Register and return a draft of this table at `location`, under a catalog name that readers do not use."""
        draft = copy.copy(self)
        draft.identifier = f"`{self.warehouse.namespace}`.`{self.name}__draft`"
        # Data copied into a draft has already been rebalanced and sorted as needed.
        draft._state, draft._rebalance, draft._cluster_by = (
            self._state | definition,
            False,
            (),
        )
        draft._unregister()
        draft._register(location)
        return draft

    def _publish(self, draft: "Table") -> None:
        self._unregister()
        self.spark.sql(f"ALTER TABLE {draft.identifier} RENAME TO {self.identifier}")

    def _unregister(self) -> None:
        if self._is_registered():
            self.spark.sql(f"DROP TABLE {self.identifier}")

    def _is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(self.identifier):
            return False
        owner = (
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.identifier} ('{_OWNER_PROPERTY}')"
            )
            .first()
            .value
        )
        if owner != _hash_path(self.folder):
            raise FileExistsError(
                f"the catalog already has a table {self.identifier} that is stored elsewhere"
            )
        return True

    def _register(self, location: str) -> None:
        if not self._is_registered():
            namespace = self.warehouse.namespace
            warehouse_dir = self.warehouse.folder
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {sql_literal(warehouse_dir)}"
            )
            self.spark.sql(f"""
                CREATE TABLE {self.identifier} ({self._ddl()})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression '{files.COMPRESSION}')
                PARTITIONED BY ({self.partition_by})
                LOCATION {sql_literal(location)}
                COMMENT {sql_literal(self.properties.get("description", ""))}
                TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_hash_path(self.folder)}')
                """)
        self._register_partitions()

    def _register_partitions(self) -> None:
        # Gathering statistics would list every file of the table after each append.
        with temporary_settings(
            self.spark, {"spark.sql.hive.gatherFastStats": "false"}
        ):
            self.spark.catalog.recoverPartitions(self.identifier)

    def _stored_state(self) -> dict:
        return json.loads(files.read_text(self.spark, self._state_file) or "{}")

    def _save(self, **changes: Any) -> None:
        files.write_text(
            self.spark, self._state_file, json.dumps(self._state | changes, indent=1)
        )
        self._state |= changes

    def _ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in self._state["columns"].items()
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if self._rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        if self._cluster_by:
            rows = rows.sortWithinPartitions(self.partition_by, *self._cluster_by)
        return rows

    def _data_columns(self) -> list[str]:
        return [name for name in self._state["columns"] if name != self.partition_by]

    def _in_partitions(self, values: set[str | None]) -> Column:
        predicate = col(self.partition_by).cast("string").isin(sorted(values - {None}))
        return (
            predicate | col(self.partition_by).isNull() if None in values else predicate
        )
