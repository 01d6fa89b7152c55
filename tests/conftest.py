"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.inputs import SkewedDataGenerator, write_tables
from tickloom.operators.ordering import SLICE_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local session whose time zone has a DST transition within the test data, which must not affect results."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("tickloom tests", spark_conf)


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """Session that forces slicing of even tiny keys and time grids, and splits groups across Arrow batches."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    return session


@pytest.fixture(params=["spark", "slicing_spark"], ids=["whole", "sliced"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample() -> str:
    """Directory of realistic sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Directory of small tables with skewed and dirty data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **SkewedDataGenerator(seed=0).tables()
    )


@pytest.fixture(
    params=[("spark", "sample"), ("slicing_spark", "awkward")],
    ids=["sample", "awkward"],
)
def setting(request) -> tuple[SparkSession, str]:
    """``(spark, sf_dir)`` for a predefined query: sample data with default settings, or skewed data with slicing."""
    return tuple(map(request.getfixturevalue, request.param))
