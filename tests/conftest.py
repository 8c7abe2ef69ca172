"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sinks import tables
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry failed tasks once, to mimic a cluster.
    session = build_session("starmart-tests", "local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty("derby.system.home", str(base_dir))
    yield session
    session.stop()


@pytest.fixture
def schema(spark):
    return tables.create_scratch_schema(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory, sample_dir):
    return made_up.write_skewed_tables(sample_dir, tmp_path_factory.mktemp("crowded"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
