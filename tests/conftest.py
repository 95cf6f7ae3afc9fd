"""Shared fixtures. ``TEST_DATA_DIR`` is the directory that contains the generated tables."""

import os

import pytest

from sessionveil.session import create_session
from tests import samples
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A zone far from UTC with a half-hour offset exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated(request):
    """Generated tables with realistic sizes and distributions."""
    return Tables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables"))
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case tables with many nulls, ties, duplicates and boundary values."""
    return Tables(tmp_path_factory.mktemp("awkward")).add(
        **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Empty tables, except for the public country lookup table."""
    empty_tables = {name: [] for name in samples.generate_edge_case_tables()}
    return Tables(tmp_path_factory.mktemp("empty")).add(
        **{**empty_tables, "geo_countries": samples.COUNTRIES}
    )


@pytest.fixture(params=["generated", "awkward"])
def filled(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path):
    """A temporary data directory for the test to populate."""
    return Tables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"
