import os
from pathlib import Path

import pytest

from salesmart.session import build_session
from tests import snapshots


def get_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return snapshots.write_snapshot(
        tmp_path_factory.mktemp("awkward"),
        **snapshots.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return snapshots.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    """Parametrize a test over an edge-case snapshot and a realistic snapshot."""
    return request.getfixturevalue(request.param)
