"""Shared pytest fixtures. ``TEST_DATA_DIR`` points to the folder of sample tables at several scale factors."""

import os
from pathlib import Path

import pytest

from plaintlake import Lake, build_session
from tests import awkward_tables

AWKWARD, EMPTY = "awkward", "empty"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{AWKWARD},{EMPTY}",
        help=f"comma-separated table sets: folders in TEST_DATA_DIR, '{AWKWARD}' (with an optional seed) or '{EMPTY}'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A non-UTC time zone with a half-hour offset and daylight saving exposes any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == EMPTY:
        return awkward_tables.write(tmp_path_factory.mktemp(EMPTY), {})
    if request.param.startswith(AWKWARD):
        return awkward_tables.write(
            tmp_path_factory.mktemp(AWKWARD),
            awkward_tables.generate_tables(request.param),
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake", prefix="test_")


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder
