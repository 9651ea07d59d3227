import os
from pathlib import Path

import pytest

from clickloom.operators import edit_distance, iteration, joins, timeline
from clickloom.session import build_session
from clickloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            # Use a half-hour offset with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


def _sample_source(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample source {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def shop_source() -> str:
    """Return the path to a sample dataset with six weeks of traffic for a small shop."""
    return _sample_source("sf0.01")


@pytest.fixture(scope="session")
def large_shop_source() -> str:
    """Return the path to a dataset ten times the size of `shop_source`, large enough for model evaluation."""
    return _sample_source("sf0.1")


@pytest.fixture(scope="session")
def awkward_source(spark, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(timeline, "SLICE_COUNT", 12)
    monkeypatch.setattr(iteration, "HUB_SPLITS", 4)
    monkeypatch.setattr(edit_distance, "MAX_PAIRS_PER_BUCKET", 30)


@pytest.fixture(params=["shop", "awkward"])
def source(request) -> str:
    """Parametrize over the shop dataset and the edge-case dataset, treating the latter's most frequent keys as hot."""
    if request.param == "awkward":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
