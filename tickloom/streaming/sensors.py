"""Streaming jobs that process broker messages and trusted reference polls."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.analytics import coherence, sensors
from tickloom.analytics.coherence import FEED_ORDER, MESSAGE_SIDE
from tickloom.analytics.sensors import (
    MOVING_AVERAGE_LENGTH,
    MESSAGE_ORDER,
    SENSOR_TOPIC,
    SHARED_THRESHOLD_TOPIC,
    THRESHOLD_TOPIC,
)
from tickloom.functions.clock import ALLOWED_LATENESS, exceeds_duration, to_micros
from tickloom.functions.numbers import array_mean
from tickloom.jobs.sensors import write_checks
from tickloom.operators.ranking import last_rows
from tickloom.sinks.hourly import HourlyPartitionedTable
from tickloom.sinks.journal import Entry
from tickloom.sources.tables import SCHEMAS, read_json_stream, read_stream
from tickloom.streaming.job import RowStreamJob
from tickloom.streaming.merged import MergedFeedJob
from tickloom.streaming.progress import advance_mark

UNROUTED = "unrouted"


@dataclass(kw_only=True)
class MessageRouter(RowStreamJob):
    """Route incoming JSON messages to one partition per subscribed topic, plus one for all other topics.

    Lines that are malformed or lack an ID or timestamp go to the dead-letter table ``unreadable``.
    """

    messages: str
    subscriptions: tuple[str, ...] = (
        SENSOR_TOPIC,
        THRESHOLD_TOPIC,
        SHARED_THRESHOLD_TOPIC,
    )

    arrival = "landed_at"

    @cached_property
    def table(self) -> HourlyPartitionedTable:
        schema = f"{SCHEMAS['sensor_messages']}, route string"
        return HourlyPartitionedTable(
            self.spark, f"{self.output}/routes", schema, key="msg_id", outer=["route"]
        )

    def source(self) -> DataFrame:
        route = when(col("topic").isin(*self.subscriptions), col("topic")).otherwise(
            UNROUTED
        )
        return read_json_stream(
            self.spark, self.messages, "sensor_messages"
        ).withColumn("route", route)

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        is_valid = F.expr(
            "unreadable_line IS NULL AND msg_id IS NOT NULL AND ts IS NOT NULL"
        )
        self.table.insert_new(
            entry.cache(batch_df).filter(is_valid).drop("unreadable_line")
        )
        entry.append("unreadable", batch_df.filter(~is_valid))

    def summary(self) -> DataFrame:
        """Summarize the stored messages by site and route."""
        return (
            self.table.read()
            .groupBy("site", "route")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count_if(payload IS NULL) AS null_payloads"),
                F.expr("zeroifnull(sum(octet_length(payload))) AS payload_bytes"),
                F.expr("min(ts) AS first_ts"),
                F.expr("max(ts) AS last_ts"),
            )
        )


@dataclass(kw_only=True)
class CoherenceMonitor(MergedFeedJob):
    """Check every poll against its site's sensor average; failures go to ``alarms``, the rest to ``passed``.

    Messages and polls must arrive in event-time order, within ``max_skew`` of each other. If ``forward_to``
    is set, each alarm is also published to that topic as JSON, keyed by site.
    """

    messages: str
    polls: str
    sensor_topic: str = SENSOR_TOPIC
    threshold_topic: str = THRESHOLD_TOPIC
    length: int = MOVING_AVERAGE_LENGTH
    forward_to: str | None = None

    def source(self) -> DataFrame:
        messages_df = read_stream(self.spark, self.messages, "sensor_messages")
        return coherence.merge_feeds(
            messages_df, read_stream(self.spark, self.polls, "weather_polls")
        )

    def advance(self, batch_df: DataFrame, entry: Entry) -> None:
        events_df = coherence.parse_feed_events(
            batch_df, self.sensor_topic, self.threshold_topic
        )
        events_df = entry.with_stored("recent", entry.cache(events_df))
        checks_df = self._checks(events_df, entry)
        if self.forward_to:
            self.forward(
                _build_alarm_records(entry.cache(checks_df)), self.forward_to, entry
            )
        write_checks(entry, checks_df)
        entry.carry("recent", self._still_needed(events_df))

    def _checks(self, events_df: DataFrame, entry: Entry) -> DataFrame:
        return coherence.check_events(events_df, coherence.PER_SITE, self.length)

    def _still_needed(self, events_df: DataFrame) -> DataFrame:
        """Return the state for the next batch: each site's last ``length`` readings and latest threshold."""
        is_reading = isnotnull("reading")
        messages_df = events_df.filter(f"side = {MESSAGE_SIDE}").distinct()
        latest_df = last_rows(
            messages_df, self.length, FEED_ORDER, by=["site", is_reading]
        )
        return latest_df.filter(is_reading | (col("place") == 1)).drop("place")


def _build_alarm_records(checks_df: DataFrame) -> DataFrame:
    """Serialize failed checks as topic records, using the timestamp in microseconds as ``window_no``."""
    payload = to_json(struct(*checks_df.drop("alarm").columns), {"timeZone": "UTC"})
    return checks_df.filter("alarm").select(
        col("site").alias("record_key"),
        unix_micros("ts").alias("window_no"),
        col("site").cast("binary").alias("wire_key"),
        payload.cast("binary").alias("wire_value"),
    )


@dataclass(kw_only=True)
class SharedThresholdMonitor(CoherenceMonitor):
    """Check polls from all sites against a single global threshold, which any site can update."""

    threshold_topic: str = SHARED_THRESHOLD_TOPIC

    def _checks(self, events_df: DataFrame, entry: Entry) -> DataFrame:
        site_checks_df = entry.cache(super()._checks(events_df, entry))
        return coherence.recheck_with_global_threshold(site_checks_df, events_df)


@dataclass(kw_only=True)
class OrderedMovingAverage(RowStreamJob):
    """Append each site's moving average to ``averages`` in event-time order, from messages in ingestion order.

    Readings are buffered until the watermark passes them. Messages that arrive more than
    ``lateness`` after their event time go to the ``late`` table.
    """

    messages: str
    lateness: timedelta = ALLOWED_LATENESS
    length: int = MOVING_AVERAGE_LENGTH

    arrival = "landed_at"

    def source(self) -> DataFrame:
        return read_stream(self.spark, self.messages, "sensor_messages")

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        watermark = batch_df.agg(
            unix_micros(F.max("landed_at")) - to_micros(self.lateness)
        ).first()[0]
        is_emitted = _is_before_horizon(entry.marks.get("horizon"))
        is_final = _is_before_horizon(advance_mark(entry, "horizon", watermark))
        is_late = exceeds_duration("ts", "landed_at", self.lateness) | is_emitted
        entry.append("late", batch_df.filter(is_late).distinct())

        readings_df = entry.cache(
            entry.with_stored(
                "readings", sensors.extract_readings(batch_df.filter(~is_late))
            ).distinct()
        )
        entry.append(
            "averages", self._averages(readings_df.filter(is_final)).filter(~is_emitted)
        )
        lookback_df = last_rows(
            readings_df.filter(is_final), self.length, MESSAGE_ORDER, by=["site"]
        ).drop("place")
        entry.carry("readings", lookback_df.unionByName(readings_df.filter(~is_final)))

    def end(self, entry: Entry) -> None:
        readings_df = entry.before.read("readings")
        entry.append(
            "averages",
            self._averages(readings_df).filter(
                ~_is_before_horizon(entry.marks["horizon"])
            ),
        )

    def _averages(self, readings_df: DataFrame) -> DataFrame:
        return sensors.with_moving_average(
            readings_df, sensors.PER_SITE.without_copies(), self.length
        ).drop("reading")


def _is_before_horizon(watermark: int | None) -> Column:
    return lit(False) if watermark is None else unix_micros("ts") < watermark


@dataclass(kw_only=True)
class SiteState(RowStreamJob):
    """Maintain a lookup table of each site's current average and threshold from unordered messages."""

    messages: str
    length: int = MOVING_AVERAGE_LENGTH

    def source(self) -> DataFrame:
        return read_stream(self.spark, self.messages, "sensor_messages")

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        latest_df = last_rows(
            sensors.extract_readings(batch_df).distinct(),
            self.length,
            MESSAGE_ORDER,
            by=["site"],
        )
        readings_df = latest_df.selectExpr(
            "site", "array(struct(ts, msg_id, reading)) AS recent"
        )
        thresholds_df = sensors.thresholds(batch_df).selectExpr(
            "site", "struct(ts, msg_id, k) AS threshold"
        )
        # collect_list stays small: each site has few row versions, each with at most ``length`` readings.
        newest_first_expr = (
            "sort_array(array_distinct(flatten(collect_list(recent))), false)"
        )
        merge_exprs = {
            "recent": f"reverse(slice({newest_first_expr}, 1, {self.length}))",
            "threshold": "max(threshold)",
        }
        grouped_by_site = readings_df.unionByName(
            thresholds_df, allowMissingColumns=True
        ).groupBy("site")
        updates_df = grouped_by_site.agg(
            *(F.expr(expr).alias(name) for name, expr in merge_exprs.items())
        )
        entry.upsert("sites", updates_df, key=["site"], aggregates=merge_exprs)

    def sites(self) -> DataFrame:
        """Return each site's retained reading count (``held``), ``average``, last ``read_at`` and threshold ``k``."""
        return self.read("sites").select(
            "site",
            size("recent").alias("held"),
            zeroifnull(array_mean("recent.reading")).alias("average"),
            array_max("recent.ts").alias("read_at"),
            zeroifnull("threshold.k").alias("k"),
        )
