"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from asknown import build_session
from asknown.operators import skew
from tests.made_up import make_messy_tables, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory):
    return write_data_dir(make_messy_tables(seed=1), tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the skew and broadcast thresholds so small inputs exercise the hot-key and large-table code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


@pytest.fixture(params=["sample_dir", "unruly_dir", "empty_dir"])
def any_data_dir(request):
    if request.param == "unruly_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
