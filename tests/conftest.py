"""Shared Spark session and data directory fixtures."""

import os

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables
from tillwork.operators.cuts import MIN_ROWS_CONF_KEY
from tillwork.operators.intervals import LANE_ROWS_CONF_KEY
from tillwork.session import build_session, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # The tests run many tiny queries, so planning and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # A time zone with a half-hour offset and daylight saving exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def shop(spark, tmp_path_factory):
    """Return a factory that writes rows to a new data directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths: key splitting and shuffle joins."""
    settings = {MIN_ROWS_CONF_KEY: "1", LANE_ROWS_CONF_KEY: "2"}
    with configured(spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
