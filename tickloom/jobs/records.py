"""Batch jobs over a stored record log."""

from pyspark.sql import SparkSession

from tickloom.analytics.records import WINDOW_SIZE, encode_sums, compute_keyed_sums
from tickloom.sources.tables import read_table
from tickloom.sources.topics import open_topic


def send_keyed_sums(
    spark: SparkSession, *, records: str, topic: str, size: int = WINDOW_SIZE
) -> None:
    """Send the per-key sums of a stored log to a topic, as 32-bit wire records in window order."""
    open_topic(topic).send(
        encode_sums(
            compute_keyed_sums(read_table(spark, records, "topic_records"), size)
        )
    )
