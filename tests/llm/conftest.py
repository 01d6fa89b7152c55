"""Spark session and test data fixtures for the corpus operators."""

import os
import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import scratch


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Session that forces large-corpus query plans: no broadcasts, no partition coalescing, small Arrow batches."""
    session = spark.newSession()
    session.conf.set(scratch.BROADCAST_BYTES_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    return session


@pytest.fixture(params=["spark", "shuffling_spark"], ids=["broadcast", "shuffled"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Directory of sample tables small enough for quadratic-time reference implementations."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Directory of sample tables with enough labels for a holdout set."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def needs_python(monkeypatch) -> Callable[[DataFrame], bool]:
    """Return a check for whether a DataFrame, or any materialized intermediate, runs Python on the executors."""
    materialized_dfs = []
    original_materialize = scratch.materialize_measuring
    monkeypatch.setattr(
        scratch,
        "materialize_measuring",
        lambda df, **kwargs: materialized_dfs.append(df)
        or original_materialize(df, **kwargs),
    )

    def uses_python(result_df: DataFrame) -> bool:
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*materialized_dfs, result_df)
        )
        return any(re.search("Python|Pandas|Arrow|RDD", plan) for plan in plans)

    return uses_python
