"""Queries over ``sensor_messages`` and ``weather_polls``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import jobs
from tickloom.analytics import calibration, coherence, sensors
from tickloom.session import new_scratch_path
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import load, table_path
from tickloom.streaming.sensors import (
    CoherenceMonitor,
    MessageRouter,
    OrderedMovingAverage,
    SharedThresholdMonitor,
    SiteState,
)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sensor_messages")


def _input_paths(folder: str) -> dict[str, str]:
    return {
        "messages": table_path(folder, "sensor_messages"),
        "polls": table_path(folder, "weather_polls"),
    }


def _load_feed(spark: SparkSession, folder: str) -> DataFrame:
    return coherence.merge_feeds(
        _messages(spark, folder), load(spark, folder, "weather_polls")
    )


def _replay_in_arrival_order[Job](
    job: type[Job], spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Job:
    with TableReplayer(
        spark, folder, "sensor_messages", by="landed_at", file_format=file_format
    ) as replayer:
        return job(
            spark,
            messages=replayer.inbox("sensor_messages"),
            output=new_scratch_path(spark),
        ).consume(replayer)


def _run_alarm_monitor(
    monitor: type[CoherenceMonitor], spark: SparkSession, folder: str
) -> DataFrame:
    with TableReplayer(
        spark, folder, "sensor_messages", "weather_polls", by="ts"
    ) as replayer:
        sources = {
            "messages": replayer.inbox("sensor_messages"),
            "polls": replayer.inbox("weather_polls"),
        }
        return (
            monitor(spark, output=new_scratch_path(spark), **sources)
            .consume(replayer)
            .read("alarms")
        )


def extract_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse typed temperature readings from the raw messages."""
    return jobs.extract_readings(
        spark, messages=_input_paths(folder)["messages"], output=new_scratch_path(spark)
    ).read("readings")


def threshold_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's threshold history with validity intervals."""
    return sensors.build_threshold_history(_messages(spark, folder))


def payload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each site's sensor messages by parse outcome."""
    return sensors.audit_payloads(_messages(spark, folder))


def field_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly range of each numeric field in the sensor payloads."""
    return sensors.compute_field_ranges(_messages(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's ten-reading moving average, including the readings in each window."""
    return sensors.compute_moving_average(_messages(spark, folder))


def single_feed_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a global ten-reading moving average across all sites."""
    return sensors.compute_global_moving_average(_messages(spark, folder))


def smoothed_site_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled, smoothed temperature series for each site at one-minute intervals."""
    return sensors.compute_smoothed_levels(_messages(spark, folder))


def sample_latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each site's reference temperature to one-minute intervals using forward fill."""
    return coherence.resample_polls(load(spark, folder, "weather_polls"))


def threshold_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each poll to the threshold in effect as of its timestamp."""
    return coherence.join_threshold_asof(_load_feed(spark, folder))


def coherence_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill coherence checks for all stored polls and union the ``alarms`` and ``passed`` outputs."""
    outputs = jobs.backfill_coherence(
        spark, **_input_paths(folder), output=new_scratch_path(spark)
    )
    return outputs.read("alarms").unionByName(outputs.read("passed"))


def single_feed_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Check each poll against a global moving average and threshold shared by all sites."""
    return coherence.check_polls(_load_feed(spark, folder), coherence.ALL_SITES).select(
        "poll_id", "average", "k", "alarm"
    )


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each site's consecutive alarms into episodes."""
    return coherence.find_alarm_episodes(_load_feed(spark, folder))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alarms that alternative window lengths and thresholds would have raised."""
    return coherence.backtest_thresholds(_load_feed(spark, folder))


def stale_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Find polls that were checked against a stale or missing sensor average."""
    return coherence.find_stale_averages(_load_feed(spark, folder))


def sensor_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's deviation from its site's reference temperature."""
    return coherence.compute_sensor_deviation(_load_feed(spark, folder))


def approx_deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate deviation quantiles across all sites for each ten-minute window."""
    return calibration.compute_deviation_quantiles(_load_feed(spark, folder))


def site_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression per site to calibrate its sensor average."""
    return jobs.calibrate_sites(
        spark, **_input_paths(folder), output=new_scratch_path(spark)
    ).read("lines")


def learned_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Learn each site's threshold from its earlier polls and count alarms on the later, held-out polls."""
    return jobs.learn_thresholds(
        spark, **_input_paths(folder), output=new_scratch_path(spark)
    ).read("thresholds")


def route_messages_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replay messages as JSON Lines through the router and summarize its output by site and route."""
    return _replay_in_arrival_order(MessageRouter, spark, folder, "json").summary()


def stream_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten-reading moving averages in event-time order from an out-of-order stream.

    Messages that exceed the allowed lateness are excluded.
    """
    return _replay_in_arrival_order(OrderedMovingAverage, spark, folder).read(
        "averages"
    )


def stream_site_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookup table of each site's average and threshold at the end of the stream."""
    return _replay_in_arrival_order(SiteState, spark, folder).sites()


def coherence_alarm_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alarms that the streaming monitor publishes across a restart."""
    return _run_alarm_monitor(CoherenceMonitor, spark, folder).drop("alarm")


def stream_shared_threshold_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alarms that the streaming monitor publishes using the threshold shared by all sites."""
    return _run_alarm_monitor(SharedThresholdMonitor, spark, folder).drop(
        "difference", "alarm", "verdict"
    )
