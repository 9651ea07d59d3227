import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from clickloom.scratch import spooled
from clickloom.sources import live_table
from clickloom.sources.live_table import LiveTable
from clickloom.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.rows import make_df
from tests.stopping import list_data_files, get_table_path, stop_after

EXISTING_ROWS = [("a", 1, "old"), ("b", 2, "old"), ("b", 3, "old"), ("c", 4, "old")]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "day string, id bigint, note string", list(values)
    )


@pytest.fixture
def table(target, rows):
    notes = target.table("notes", partition_by="day")
    notes.overwrite(rows(*EXISTING_ROWS), description="Version 1")
    return notes


def test_table_is_registered_in_a_new_namespace(spark, target, table):
    assert spark.catalog.databaseExists(target.namespace)
    assert spark.catalog.getTable(table.identifier).description == "Version 1"
    assert_rows_equal(
        spark.sql(f"SELECT day, id, note FROM {target.namespace}.notes"), EXISTING_ROWS
    )


def test_table_is_recovered_when_missing_from_catalog(spark, target, table):
    spark.sql(f"DROP TABLE {table.identifier}")
    reopened = target.table("notes", partition_by="day")
    assert reopened.properties == {"description": "Version 1"}
    assert_rows_equal(reopened.read(), EXISTING_ROWS)


def test_table_recovers_from_interrupted_state_file_rename(target, table):
    (get_table_path(table) / "_table.json").rename(
        get_table_path(table) / "_table.json.draft"
    )
    assert target.table("notes", partition_by="day").properties == {
        "description": "Version 1"
    }


def test_overwrite_replaces_schema_partitions_and_properties(table, rows):
    table.overwrite(rows(("b", 9, "new")).drop("note"))
    assert_rows_equal(table.read(), [("b", 9)])
    assert table.properties == {}
    assert {name.split("/")[0] for name in list_data_files(table)} == {"day=b"}


def test_failed_overwrite_leaves_table_unchanged_and_cleans_up_staging(
    spark, target, table, rows
):
    files_before = list_data_files(table)
    failing_df = (
        rows(("b", 1, ""), ("z", 0, ""))
        .repartition(2)
        .selectExpr("day", "1 DIV id AS ratio")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df, description="Version 2")
    assert_rows_equal(
        spark.sql(f"SELECT day, id, note FROM {target.namespace}.notes"), EXISTING_ROWS
    )
    assert spark.catalog.getTable(table.identifier).description == "Version 1"
    assert target.table("notes", partition_by="day").properties == {
        "description": "Version 1"
    }
    assert list_data_files(table) == files_before
    assert not list(get_table_path(table).parent.glob("_staging/*"))


@pytest.mark.parametrize("is_catalog_lost", [False, True])
def test_readers_see_complete_new_table_during_overwrite_swap(
    spark, target, table, rows, is_catalog_lost
):
    replacement = [("b", 8, "new"), ("d", 9, "new")]
    with stop_after("_swap", losing="day=b"):
        table.overwrite(rows(*replacement), description="Version 2")
    if is_catalog_lost:
        spark.sql(f"DROP TABLE {table.identifier}")
    reopened = target.table("notes", partition_by="day")
    assert_rows_equal(reopened.read(), replacement)
    assert spark.catalog.getTable(table.identifier).description == "Version 2"

    reopened.append(rows(("e", 10, "new")))
    assert_rows_equal(
        spark.read.parquet(table.folder).select("day", "id", "note"),
        [*replacement, ("e", 10, "new")],
    )
    assert [
        entry.name
        for entry in spark.catalog.listTables(target.namespace)
        if not entry.isTemporary
    ] == ["notes"]


def test_overwrite_copies_file_by_file_and_preserves_order_without_another_sort(
    spark, target, monkeypatch
):
    notes = target.table(
        "notes", partition_by="day", cluster_by=["note"], rebalance=False
    )
    replacement = spark.range(400, numPartitions=20).selectExpr(
        "'a' AS day", "id", "string(id % 7) AS note"
    )
    notes.overwrite(replacement.limit(1))
    original_insert = DataFrameWriter.insertInto
    plans = []

    def explain_and_insert(writer, name, overwrite):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {name} SELECT * FROM {{rows}}", rows=writer._df
            )
            .first()
            .plan
        )
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    notes.overwrite(replacement)
    [plan] = plans
    assert "WriteFiles" in plan and "Sort " not in plan
    values_per_file = [
        pq.ParquetFile(path).read()["note"].to_pylist()
        for path in get_table_path(notes).glob("*=*/*.parquet")
    ]
    assert [values == sorted(values) for values in values_per_file] == [True] * 20
    assert_rows_equal(notes.read(), replacement)


def test_interrupted_initial_write_registers_no_table_and_discards_orphan_files(
    spark, target, rows
):
    with stop_after("_write"):
        target.table("notes", partition_by="day").overwrite(rows(*EXISTING_ROWS))
    notes = target.table("notes", partition_by="day")
    assert not notes.exists and not spark.catalog.tableExists(notes.identifier)
    notes.append(rows(("b", 9, "new")))
    assert_rows_equal(notes.read(), [("b", 9, "new")])


def test_temporary_warehouse_is_cleaned_up_on_exit(spark, rows):
    with Warehouse.temporary(spark) as warehouse:
        notes = warehouse.table("notes", partition_by="day")
        notes.overwrite(rows(*EXISTING_ROWS))
    assert not get_table_path(
        notes
    ).parent.exists() and not spark.catalog.databaseExists(warehouse.namespace)


@pytest.mark.parametrize("stop", ["_swap", "upsert"])
def test_live_table_reads_are_consistent_before_during_and_after_compaction(
    target, rows, monkeypatch, stop
):
    def open_table() -> LiveTable:
        return LiveTable(target, "notes", "day", ["id"])

    monkeypatch.setattr(live_table, "BATCHES_PER_COMPACTION", 2)
    open_table().create_if_absent(rows().schema)
    for batch in (
        EXISTING_ROWS[:2],
        [*EXISTING_ROWS[2:], ("c", None, "old")],
        [("b", 4, "moved"), ("b", 2, "newer")],
    ):
        open_table().upsert(rows(*batch))
    assert open_table().settled.read().count() == 5
    last_batch = rows(("b", 2, "newest"), ("b", 3, "gone"), ("c", None, "new"))
    keep_condition = col("note") != "gone"
    expected = [
        ("a", 1, "old"),
        ("b", 2, "newest"),
        ("b", 4, "moved"),
        ("c", None, "new"),
    ]

    with stop_after(stop):
        open_table().upsert(last_batch, keep_condition)
    assert_rows_equal(open_table().read(), expected)
    open_table().upsert(last_batch, keep_condition)
    assert_rows_equal(open_table().read(), expected)
    assert_rows_equal(open_table().settled.read(), expected)
    assert not list_data_files(open_table().changes)


def test_partition_values_may_be_null_or_need_escaping(spark, tmp_path, rows):
    edge_case_table = Warehouse(spark, str(tmp_path / "it's hourly")).table(
        "odd", partition_by="day"
    )
    edge_case_table.append(rows((None, 1, ""), ("a/b=c %41'", 2, ""), ("007", 3, "")))
    assert edge_case_table.partitions() == {None, "a/b=c %41'", "007"}
    edge_case_table.upsert(rows((None, 1, "new")), ["id"])
    edge_case_table.drop_partitions(["a/b=c %41'"])
    assert_rows_equal(edge_case_table.read(), [(None, 1, "new"), ("007", 3, "")])
    edge_case_table.drop_partitions([None])
    assert {name.split("/")[0] for name in list_data_files(edge_case_table)} == {
        "day=007"
    }


def test_insert_missing_is_null_safe_and_preserves_existing_files(table, rows):
    files_before = list_data_files(table)
    batch = rows(
        ("b", 2, "new"), ("b", None, "new"), ("b", None, "new"), ("d", 5, "new")
    )
    for _ in range(2):
        table.insert_missing(batch, ["day", "id"])
    assert_rows_equal(
        table.read(), [*EXISTING_ROWS, ("b", None, "new"), ("d", 5, "new")]
    )
    assert files_before <= list_data_files(table)


def test_append_ignores_uncommitted_files_from_a_killed_run(table, rows):
    uncommitted_dir = (
        get_table_path(table) / "_temporary/0/task_202403010000_0001_m_000000/day=a"
    )
    shutil.copytree(get_table_path(table) / "day=c", uncommitted_dir)
    table.append(rows(("d", 5, "new")))
    assert_rows_equal(table.read(), [*EXISTING_ROWS, ("d", 5, "new")])


def test_upsert_moves_key_across_partitions_and_drops_empty_partition(
    target, table, rows
):
    unchanged_files = {
        name for name in list_data_files(table) if name.startswith("day=a")
    }
    table.upsert(rows(("b", 4, "moved"), ("b", 2, "new")), ["id"], mark=7)
    assert_rows_equal(
        table.read(),
        [("a", 1, "old"), ("b", 2, "new"), ("b", 3, "old"), ("b", 4, "moved")],
    )
    assert table.partitions() == {"a", "b"}
    assert table.properties["mark"] == 7
    assert unchanged_files <= list_data_files(table)
    assert not list((get_table_path(table).parent / "_staging").iterdir())


def test_replace_where_keeps_rows_whose_condition_is_null(table, rows):
    table.append(rows(("b", None, "old")))
    table.replace_where(col("id") >= 3, rows(("d", 5, "new")))
    assert_rows_equal(
        table.read(),
        [("a", 1, "old"), ("b", 2, "old"), ("b", None, "old"), ("d", 5, "new")],
    )


def test_interrupted_partition_swap_is_completed_only_by_the_next_writer(
    target, table, rows
):
    with stop_after("_swap", losing="day=b"):
        table.upsert(rows(("b", 2, "new")), ["id"], mark=7)
    files_after_failure = list_data_files(table)
    reopened = target.table("notes", partition_by="day")
    assert list_data_files(reopened) == files_after_failure
    assert "mark" not in reopened.properties

    reopened.append(rows(("b", 5, "new")))
    assert_rows_equal(
        reopened.read(),
        [EXISTING_ROWS[0], ("b", 2, "new"), *EXISTING_ROWS[2:], ("b", 5, "new")],
    )
    assert reopened.properties["mark"] == 7


def test_stored_staged_and_spooled_rows_are_compressed_with_zstd(table, rows):
    def read_codecs(paths) -> set[str]:
        footers = [
            pq.read_metadata(str(path).removeprefix("file://")) for path in paths
        ]
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    with stop_after("_swap"):
        table.rewrite({"b"}, rows(("b", 2, "new")))
    assert read_codecs(get_table_path(table).glob("*=*/*.parquet")) == {"ZSTD"}
    assert read_codecs(get_table_path(table).parent.glob("_staging/*/*.parquet")) == {
        "ZSTD"
    }
    with spooled(table.read()) as spooled_df:
        assert read_codecs(spooled_df.inputFiles()) == {"ZSTD"}


def test_rewriting_empty_string_partition_preserves_null_partition_rows(table, rows):
    table.append(rows((None, 8, "old")))
    table.upsert(rows(("", 9, "new"), ("a", 1, "old")), ["id"])
    assert_rows_equal(
        table.read(), [*EXISTING_ROWS, (None, 8, "old"), (None, 9, "new")]
    )


def test_overwrite_rejects_directory_with_unrelated_files(tmp_path, target, rows):
    unrelated_file = tmp_path / "warehouse/notes/day=a/precious.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        target.table("notes", partition_by="day").overwrite(rows(*EXISTING_ROWS))
    assert unrelated_file.read_text() == "keep"


def test_overwrite_rejects_table_registered_at_another_location(
    spark, tmp_path, target, table, rows
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), target.namespace)
    with pytest.raises(FileExistsError):
        other_warehouse.table("notes", partition_by="day").overwrite(rows())
    assert_rows_equal(table.read(), EXISTING_ROWS)
