"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from smeltery.plans.lake import Lake
from smeltery.session import build_session, create_isolated_session
from smeltery.workspace import create_local_df
from tests.awkward import EDGE_CASE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Disable the optimizing JIT compiler: its overhead outweighs the gain on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            # Use a zone with a DST gap in the test data's month to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so tiny tables shuffle like large ones."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return an empty lake with unique catalog database names."""
    suffix = uuid.uuid4().hex[:8]
    return Lake(
        str(tmp_path / "lake"), f"bronze_{suffix}", f"silver_{suffix}", f"gold_{suffix}"
    )


@pytest.fixture
def new_folder(tmp_path) -> str:
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "new")


@pytest.fixture
def write_files(tmp_path):
    """Return a helper that writes ``{relative path: text}`` under a temporary directory and returns its path."""
    root = tmp_path / "files"

    def write(files: dict[str, str]) -> str:
        for relative_path, text in files.items():
            (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
            (root / relative_path).write_text(text, encoding="utf-8", newline="")
        return str(root)

    return write


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_ROWS, [])
    )
