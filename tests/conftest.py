from __future__ import annotations

import os
from pathlib import Path

import pytest

from milieu.runtime import session_settings
from milieu.session import build_session
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def _awkward_tables(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def awkward_dir(spark, _awkward_tables):
    """Yield the edge-case tables with a non-UTC session time zone; results must not be affected."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield _awkward_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
