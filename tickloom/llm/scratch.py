"""Materialize intermediate tables for operators with corpus-sized shuffles."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from tickloom.session import materialize_measuring

BROADCAST_BYTES_SETTING = "spark.tickloom.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 64
_MATERIALIZE_CONF = {
    # Downstream steps read the materialized table, so shuffle files can be deleted without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: batches of large rows are held both off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` to shared storage and return it with its metrics: the ``rows`` count and any ``measures``."""
    with _settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_measuring(df, rows=count("*"), **measures)


def materialize_for_join(
    df: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """Materialize the narrow side of a join, with a broadcast hint if it is small and a sort-merge hint otherwise.

    Spark can split skewed keys in a shuffle join against a table, but not against an aggregation.
    ``payload_bytes`` is the size of a row's arrays and strings.
    """
    row_bytes = (
        lit(_BYTES_PER_ROW) if payload_bytes is None else payload_bytes + _BYTES_PER_ROW
    )
    table, metrics = store(df, size=F.sum(row_bytes))
    max_broadcast_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(table)
        if (metrics["size"] or 0) <= max_broadcast_bytes
        else table.hint("merge")
    )


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
