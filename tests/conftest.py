import os
from pathlib import Path

import pytest

from driftwell.operators import sequences
from driftwell.session import build_session
from driftwell.tables.warehouse import Warehouse
from tests.lakes import write_empty_lake, write_edge_case_lake


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # DST starts on 10 March 2024 in this zone, so any dependence on the session time zone shows in the results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task so that tests can exercise task retries.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_lake() -> str:
    return get_test_lake_path("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return get_test_lake_path("sf0.01")


@pytest.fixture(scope="session")
def large_lake() -> str:
    return get_test_lake_path("sf0.1")


@pytest.fixture(scope="session")
def rough_lake(small_lake, tmp_path_factory) -> str:
    return write_edge_case_lake(small_lake, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_lake(small_lake, tmp_path_factory) -> str:
    return write_empty_lake(small_lake, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def thin_slices(monkeypatch):
    """Lower the slicing thresholds so that ordered windows split their partitions even on small test data."""
    monkeypatch.setattr(sequences, "ROWS_PER_PROBE", 1)
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 3)
