"""Batch jobs over stored broker messages and reference weather polls. A rerun overwrites a job's tables atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickloom.analytics import calibration, coherence, sensors
from tickloom.analytics.sensors import (
    MOVING_AVERAGE_LENGTH,
    READING_FIELD,
    SENSOR_TOPIC,
)
from tickloom.sinks.journal import Entry, Journal, Snapshot
from tickloom.sources.tables import read_table


def read_feed(spark: SparkSession, messages: str, polls: str) -> DataFrame:
    """Read the ``messages`` and ``polls`` tables and merge them into a single feed."""
    source_dfs = read_table(spark, messages, "sensor_messages"), read_table(
        spark, polls, "weather_polls"
    )
    return coherence.merge_feeds(*source_dfs)


def write_checks(entry: Entry, checks_df: DataFrame, replace: bool = False) -> None:
    """Write failed checks to the ``alarms`` table and all others to ``passed``."""
    columns_by_table = dict.fromkeys(("alarms", "passed"), checks_df.columns)
    entry.split(
        checks_df, expr("if(alarm, 'alarms', 'passed')"), columns_by_table, replace
    )


def extract_readings(
    spark: SparkSession,
    *,
    messages: str,
    output: str,
    topic: str = SENSOR_TOPIC,
    field: str = READING_FIELD,
) -> Snapshot:
    """Publish typed ``readings``, routing malformed or unusable sensor messages to ``quarantine``.

    Messages that only report other fields are excluded from both tables.
    """
    metadata_cols = ("msg_id", "site", "ts")
    classified_df = (
        sensors.classify_payloads(
            read_table(spark, messages, "sensor_messages"), topic, field
        )
        .selectExpr(
            *metadata_cols,
            "sensor",
            "reading",
            "kind",
            "if(reading IS NULL, payload, NULL) AS payload",
        )
        .filter(col("kind") != f"no_{field}")
        .distinct()
    )
    columns_by_table = {
        "readings": (*metadata_cols, "sensor", "reading"),
        "quarantine": (*metadata_cols, "kind", "payload"),
    }
    journal = Journal(spark, output)
    with journal.entry() as entry:
        entry.split(
            classified_df,
            expr("if(reading IS NULL, 'quarantine', 'readings')"),
            columns_by_table,
            replace=True,
        )
    return journal.snapshot()


def backfill_coherence(
    spark: SparkSession,
    *,
    messages: str,
    polls: str,
    output: str,
    length: int = MOVING_AVERAGE_LENGTH,
) -> Snapshot:
    """Recompute the coherence check for every poll and publish the result to either ``alarms`` or ``passed``."""
    checks_df = coherence.check_polls(read_feed(spark, messages, polls), length=length)
    journal = Journal(spark, output)
    with journal.entry() as entry:
        write_checks(entry, checks_df, replace=True)
    return journal.snapshot()


def calibrate_sites(
    spark: SparkSession, *, messages: str, polls: str, output: str
) -> Snapshot:
    """Publish ``lines``, the per-site linear calibration of the sensor average against the reference temperature."""
    return Journal(spark, output).publish(
        lines=calibration.fit_calibration(read_feed(spark, messages, polls))
    )


def learn_thresholds(
    spark: SparkSession, *, messages: str, polls: str, output: str, percent: int = 95
) -> Snapshot:
    """Publish each site's learned ``thresholds`` with test results, plus the matching ``messages`` for the monitor."""
    journal = Journal(spark, output)
    with journal.entry() as entry:
        thresholds_df = entry.cache(
            calibration.learn_thresholds(read_feed(spark, messages, polls), percent)
        )
        entry.replace("thresholds", thresholds_df.drop("last_poll_at"))
        entry.replace("messages", calibration.build_threshold_messages(thresholds_df))
    return journal.snapshot()
