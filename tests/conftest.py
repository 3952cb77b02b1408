import contextlib
import functools
import os

import pytest
from pyspark.sql import SparkSession

from ratelab.operators.joins import BROADCAST_THRESHOLD_KEY
from ratelab.sources import slices
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset with DST to verify that results are independent of the time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@contextlib.contextmanager
def _override_conf(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@pytest.fixture
def setting(spark):
    return functools.partial(_override_conf, spark)


@pytest.fixture
def slices_of_four_rows(spark):
    """Force the store to split date partitions into time slices, as it would for millions of rows."""
    with _override_conf(spark, slices.SLICE_ROWS_CONF_KEY, "4"):
        yield


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcast joins to exercise the code paths for large tables."""
    with (
        _override_conf(spark, BROADCAST_THRESHOLD_KEY, "-1"),
        _override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small test data into a single partition."""
    with _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
