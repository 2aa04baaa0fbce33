from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridtally.session import build_session
from tests.market import generate_edge_case_market
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the library regardless of pytest's working directory.
    paths = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    session = build_session(
        8, {"spark.driver.memory": "4g", "spark.log.level": "ERROR"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as "sf0.01", to its sample data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path_factory):
    """Factory that creates a data directory from rows keyed by table name. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
