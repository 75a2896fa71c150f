"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark import cloudpickle

import tests
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import get_data_dir, write_tables
from wardline.plans.features import feature_table
from wardline.session import build_session

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fail on codegen compilation errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("wardline-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        EDGE_CASE_ROWS,
        on_top_of=get_data_dir("sf0.001"),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory containing an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def features(spark, data_dir):
    """Return the materialized feature table built from ``data_dir``."""
    return feature_table(spark, data_dir, name="test_features")
