"""Shared fixtures: a local SparkSession, a fresh workspace per test, and the test datasets."""

import os

import pytest

from cupel.session import build_session
from cupel.workspace import Workspace
from tests import odd_data
from tests.support import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return odd_data.build(source_dir, tmp_path_factory.mktemp("odd data"))


@pytest.fixture
def landing(workspace, tmp_path):
    return LandingZone(workspace, tmp_path / "_my landing [1]")
