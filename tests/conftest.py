"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from batchgate.session import create_session
from tests import odd_data
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            # Keep even tiny tables in several partitions, as they would be on a cluster.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["odd", "sample"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
