"""A merge-on-read table for streaming upserts, where each batch writes only its own rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, LongType, StructType

from clickloom.functions.values import sql_literal
from clickloom.scratch import spooled
from clickloom.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 64


class LiveTable:
    """A catalog view that applies a change log (`<name>_changes`) on top of a base table (`<name>_settled`).

    Batches are only appended to the change log. Late data spans many days, so rewrites are deferred to `compact`.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: str, keys: Sequence[str]
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.identifier = f"`{warehouse.namespace}`.`{name}`"
        self.settled = warehouse.table(f"{name}_settled", partition_by)
        self.changes = warehouse.table(f"{name}_changes", "batch_no", rebalance=False)
        self._keys = keys
        if self.changes.exists:
            self._register()

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.settled.create_if_absent(schema)
        self.changes.create_if_absent(
            StructType([*schema])
            .add("is_kept", BooleanType())
            .add("batch_no", LongType())
        )
        self._register()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.spark.table(self.identifier)

    def upsert(self, rows: DataFrame, only: Column | None = None) -> None:
        """Idempotently upsert one row per key. Rows that do not satisfy `only` are treated as deletes."""
        batch_numbers = self._batches()
        is_kept = lit(True) if only is None else only.eqNullSafe(True)
        batch_no = lit(max(batch_numbers, default=0) + 1).cast("bigint")
        self.changes.append(
            rows.withColumns({"is_kept": is_kept, "batch_no": batch_no})
        )
        if len(batch_numbers) + 1 >= BATCHES_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Merge changes into the base table, then drop batches oldest first so a crash cannot restore stale rows."""
        with spooled(self.spark.sql(self._latest_changes())) as latest_changes:
            self.settled.upsert(
                latest_changes.where("is_kept").drop("is_kept"),
                self._keys,
                replacing=latest_changes,
            )
        self.changes.drop_partitions(map(str, self._batches()))

    def _batches(self) -> list[int]:
        return sorted(map(int, self.changes.partitions()))

    def _latest_changes(self) -> str:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY batch_no DESC) AS age"
        return f"SELECT * EXCEPT (batch_no, age) FROM (SELECT *, {row_number_expr} FROM {self.changes.identifier}) WHERE age = 1"

    def _register(self) -> None:
        if self.spark.catalog.tableExists(self.identifier):
            if (
                self.spark.catalog.getTable(self.identifier).description
                != self._description()
            ):
                raise FileExistsError(
                    f"the catalog already has a table {self.identifier} that is stored elsewhere"
                )
            return
        columns = ", ".join(self.settled.read().columns)
        self.spark.sql(f"""
            CREATE VIEW {self.identifier} COMMENT {sql_literal(self._description())} AS
            SELECT {columns} FROM {self.settled.identifier} settled
            LEFT ANTI JOIN {self.changes.identifier} changed
            ON {" AND ".join(f"settled.{key} <=> changed.{key}" for key in self._keys)}
            UNION ALL
            SELECT {columns} FROM ({self._latest_changes()}) WHERE is_kept
            """)

    def _description(self) -> str:
        return f"The latest rows of {self.settled.name} and {self.changes.name}"
