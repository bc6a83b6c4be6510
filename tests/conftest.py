import os
from pathlib import Path

import pytest

from sparrowmill.operators import joins
from sparrowmill.session import start_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Disable AQE coalescing so that even tiny tables span several partitions, as they would on a cluster.
    session = start_session(
        "sparrowmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def mixed_dir(spark, tmp_path_factory, small_dir):
    """Return a directory containing the small sample tables plus the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"), odd_rows.TABLES, added_to=small_dir
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Disable broadcasting of lookup tables and salt every join key with more than two rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
