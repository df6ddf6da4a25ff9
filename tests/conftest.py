"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from hitmill import default_countries
from tests import by_hand, made_up


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with DST, to catch time zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def countries(spark):
    return default_countries(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a named query on the given log lines and auxiliary tables."""

    def run_query(*args, **tables):
        return by_hand.answer(spark, tmp_path_factory.mktemp("tables"), *args, **tables)

    return run_query


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), countries=made_up.COUNTRIES
    )
