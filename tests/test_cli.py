import json
import shlex
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from clickloom.cli import main
from clickloom.registry import named_queries
from tests.comparing import assert_rows_equal
from tests.rows import event, march_utc, write_source

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    events = [
        event(name, march_utc(day, 10), session=day)
        for day in (1, 9)
        for name in ("page_view", "exception")
    ]
    body = '{"protoPayload": {"resourceName": "d/tables/events_20240301"}}'
    messages = [{"message_id": 1, "published_at": march_utc(2), "body": body}]
    write_source(tmp_path, export_events=events * 2, log_messages=messages)
    (tmp_path / "events_20240301-0.json").write_text(json.dumps(events[0], default=str))
    return tmp_path


@pytest.mark.parametrize(
    ("command", "source", "table", "rows"),
    [
        ("build --tables missing_pages", "export_events.parquet", "missing_pages", 4),
        (
            "refresh-sessions --run-time 2024-03-10 --first-load-days 3",
            "export_events.parquet",
            "user_sessions",
            1,
        ),
        ("upsert-sessions", "export_events.parquet", "user_sessions", 2),
        ("merge-errors", "export_events.parquet", "website_errors_incremental", 4),
        ("merge-errors --once", "export_events.parquet", "website_errors_distinct", 2),
        ("deduplicate", "export_events.parquet", "events_distinct", 4),
        ("reconcile", "export_events.parquet", "events_reconciled", 8),
        ("validate", "export_events.parquet", "events_published", 8),
        ("ingest", "events_20240301-0.json", "events_ingested", 1),
        ("stream user-sessions", "", "live_user_sessions", 2),
        (
            "stream hourly-traffic --max-lateness '30 days'",
            "",
            "live_hourly_traffic",
            2,
        ),
        ("notify --webhook https://hooks.example --site-id a", "", "webhook_outbox", 1),
        ("reload-shards", "", "events_copy", 4),
    ],
)
def test_command_populates_target_table(
    spark, folder, target, command, source, table, rows
):
    main(
        [
            *shlex.split(command),
            "--source",
            str(folder / source),
            "--target",
            target.folder,
        ]
    )
    assert spark.table(f"{target.namespace}.{table}").count() == rows


def test_retention_is_set_and_applied_in_custom_namespace(spark, folder):
    common_args = [
        "--target",
        str(folder / "tables"),
        "--namespace",
        "shop",
        "--run-time",
        "2024-03-10T09:00+10:00",
    ]
    with pytest.raises(SystemExit, match="no sessions table"):
        main(["retain-sessions", "--days", "8", *common_args])
    main(
        [
            "refresh-sessions",
            "--source",
            str(folder / "export_events.parquet"),
            *common_args,
        ]
    )
    main(["retain-sessions", "--days", "8", *common_args])
    assert_rows_equal(spark.sql("SELECT ga_session_id FROM shop.user_sessions"), [(9,)])


def test_query_writes_output_and_refuses_to_overwrite(spark, folder):
    command = [
        "query",
        "error_groups",
        "--source",
        str(folder),
        "--output",
        str(folder / "result"),
    ]
    main(command)
    assert_rows_equal(
        spark.read.parquet(str(folder / "result")).select("occurrences"), [(4,)]
    )
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_query_trains_on_current_data_and_rejects_invalid_options(spark, tmp_path):
    events = [
        event(name, datetime(2026, 5, day), medium, day, medium=medium)
        for day in range(1, 21)
        for name, medium in [
            ("page_view", "email"),
            ("purchase", "email"),
            ("page_view", "social"),
        ]
    ]
    query_args = [
        "query",
        "purchase_propensity",
        "--source",
        write_source(tmp_path, export_events=events),
    ]
    main([*query_args, "--date", "2026-05-20", "--output", str(tmp_path / "scores")])
    scores = dict(
        spark.read.parquet(str(tmp_path / "scores"))
        .select("user_pseudo_id", "score")
        .collect()
    )
    assert scores["social"] < 0.4 < 0.6 < scores["email"]
    for options, message in [
        ([], "needs --date"),
        (["--date", "2026-05-01"], "nothing to learn from"),
        (["--date", "2026-05-20", "--run-time", "2026-05-20"], "no use for --run-time"),
    ]:
        with pytest.raises(SystemExit, match=message):
            main([*query_args, *options])


def test_query_persists_tables_only_when_target_is_given(spark, folder, target):
    query_args = [
        "query",
        "website_errors_merge_once",
        "--source",
        str(folder),
        "--run-time",
        "2024-03-05",
        "2024-03-11",
    ]
    namespace_count = spark.sql("SHOW NAMESPACES").count()
    main(query_args)
    assert spark.sql("SHOW NAMESPACES").count() == namespace_count
    main([*query_args, "--target", target.folder])
    stored_df = spark.table(f"{target.namespace}.website_errors_distinct")
    assert_rows_equal(
        stored_df.select("last_updated"), [(march_utc(5),), (march_utc(11),)]
    )


def test_erases_accounts_listed_in_file(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        export_events=[
            event("a", march_utc(1), user, user_id=user) for user in ("x", "y")
        ],
    )
    requests_path = tmp_path / "requests.txt"
    target_args = ["--target", target.folder]
    requests_path.write_text("x\n\n")
    main(["validate", "--source", f"{source}/export_events.parquet", *target_args])
    main(
        [
            "erase-accounts",
            "--source",
            str(requests_path),
            "--export-table",
            "events_published",
            *target_args,
        ]
    )
    assert_rows_equal(
        spark.table(f"{target.namespace}.events_published").select("user_id"), [("y",)]
    )


def test_build_resumes_in_another_process(folder):
    build_args = [
        "build",
        "--source",
        str(folder / "export_events.parquet"),
        "--target",
        str(folder / "tables"),
    ]
    build_args += ["--run-time", "2024-03-10", "--tables", "missing_pages"]
    main(build_args)
    script = (
        f"import sys; sys.path.append({str(PROJECT_ROOT)!r}); import clickloom.__main__"
    )
    command = [sys.executable, "-c", script, *build_args, "website_errors"]
    result = subprocess.run(
        command, cwd=folder, capture_output=True, text=True, timeout=300, check=True
    )
    assert result.stdout.strip().endswith("built: website_errors")


def test_every_query_is_listed_and_documented_in_readme(capsys):
    main(["queries"])
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert listed == [[name, query.__doc__] for name, query in named_queries().items()]
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"`{name}`" not in readme] == []
