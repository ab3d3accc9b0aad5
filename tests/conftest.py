from __future__ import annotations

import os

import pytest

from tests import awkward_tables
from tests.support import LARGE_DATA_CONF, write_tables
from tidyforce.session import build_session, using

# Spark's generated classes are too short-lived in tests to benefit from the optimizing JIT.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with using(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def at_any_size(spark, request):
    with using(spark, request.param):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
