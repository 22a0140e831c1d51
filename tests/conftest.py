import os
from pathlib import Path

import pytest

from tests.edge_data import build_edge_case_tables
from tests.support import create_local_session, write_dataset
from tillstream.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture
def command_line(spark):
    """Restore the session time zone after a CLI command sets it to UTC."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("edge"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_data", "edge_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def waits(monkeypatch):
    """Record retry delays, in seconds, instead of sleeping."""
    delays = []
    monkeypatch.setattr("tillstream.sinks.retry.sleep", delays.append)
    return delays
