"""Shared fixtures for the Spark session, input directories, and forcing large-data code paths on small inputs."""

import os
from pathlib import Path

import pytest

from hemifit.operators import joins, ordering
from hemifit.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds to disable broadcast joins and trigger skew handling on small groups."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(ordering, "ROWS_PER_RANDOM_SLICE", 2)


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
