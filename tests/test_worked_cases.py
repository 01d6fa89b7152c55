"""Edge cases of the built-in queries, with hand-computed expected results. All messages are synthetic."""

import json
from datetime import date

from tests.support.compare import assert_same_rows
from tests.support.inputs import at, write_tables
from tickloom.plans import mesh, records, sensors, traffic

SECONDS_PER_DAY = 86_400
MIDNIGHT_OFFSET_SECONDS = 1800


def reading(seconds: int, kelvin: float, sensor: str | None = None) -> tuple:
    payload = json.dumps({"sensor": sensor, "fields": {"temperature": kelvin}})
    return seconds, "s", "sensors", at(seconds), payload, at(seconds)


def make_threshold_message(seconds: int, threshold: float) -> tuple:
    return 1000 + seconds, "s", "threshold", at(seconds), str(threshold), at(seconds)


def make_poll(seconds: int, kelvin: float | None) -> tuple:
    return seconds, "s", at(seconds), {"tempk": kelvin}


def make_record(
    partition: int,
    offset: int,
    value: int | None = 1,
    key: str | None = "k",
    aborted: bool = False,
) -> tuple:
    return (
        partition,
        offset,
        at(offset),
        key,
        value and value.to_bytes(4, signed=True),
        aborted,
    )


def test_backtest_alarms_strictly_above_threshold_and_skips_polls_before_first_reading(
    spark, tmp_path
):
    polls = [make_poll(0, 999), make_poll(2, 285), make_poll(3, None)]
    data_dir = write_tables(
        tmp_path,
        sensor_messages=[reading(1, 280), reading(2, 284)],
        weather_polls=polls,
    )
    alarm_settings = {(length, k) for length in (5, 10, 20) for k in (1, 2)}
    expected = [
        ("s", length, k, 1, int((length, k) in alarm_settings))
        for length in (1, 5, 10, 20)
        for k in (1, 2, 3, 5)
    ]
    assert_same_rows(sensors.threshold_backtest(spark, data_dir), expected)


def test_alarm_episodes_ignore_failed_polls(spark, tmp_path):
    polls = [
        make_poll(1, 282),
        make_poll(2, 283),
        make_poll(3, None),
        make_poll(4, 270),
        make_poll(5, 278),
        make_poll(9000, 284),
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_messages=[reading(0, 280), make_threshold_message(1, 2)],
        weather_polls=polls,
    )
    expected = [(2, "s", at(2), at(5), 2, 10), (9000, "s", at(9000), None, 1, 4)]
    assert_same_rows(sensors.alarm_episodes(spark, data_dir), expected)


def test_sensor_deviation_uses_poll_and_threshold_with_same_timestamp(spark, tmp_path):
    messages = [
        reading(0, 999, "a"),
        reading(1, 281, "a"),
        make_threshold_message(2, 2),
        reading(2, 282, "a"),
        reading(4, 277),
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_messages=messages,
        weather_polls=[make_poll(1, 280), make_poll(3, None)],
    )
    assert_same_rows(
        sensors.sensor_deviation(spark, data_dir),
        [("s", "a", 2, 1.5, 2, 1, 0), ("s", None, 1, 3, 3, 0, 1)],
    )


def test_previous_rank_may_be_outside_top_n_but_must_be_from_previous_day(
    spark, tmp_path
):
    day1_visits = [
        (1, page, at(MIDNIGHT_OFFSET_SECONDS - 0.000001))
        for page in (1, 2, 3, 4, 5, 6, None)
    ]
    day2_visits = [
        (user, None, at(MIDNIGHT_OFFSET_SECONDS)) for user in (1, 1, None)
    ] + [(2, 6, at(MIDNIGHT_OFFSET_SECONDS)), (2, 6, None)]
    data_dir = write_tables(
        tmp_path,
        access_log=[
            *day1_visits,
            *day2_visits,
            (1, 6, at(MIDNIGHT_OFFSET_SECONDS + 2 * SECONDS_PER_DAY)),
        ],
    )
    expected = [(date(2024, 3, 9), page, page, 1, 1, None) for page in range(1, 6)]
    expected += [
        (date(2024, 3, 10), 1, None, 3, 1, 7),
        (date(2024, 3, 10), 2, 6, 1, 1, 6),
    ]
    assert_same_rows(
        traffic.daily_top_pages(spark, data_dir),
        [*expected, (date(2024, 3, 12), 1, 6, 1, 1, None)],
    )


def test_partition_resumes_at_first_pending_record_or_after_last_offset(
    spark, tmp_path
):
    topic_records = [make_record(0, offset) for offset in (*range(9), 8)] + [
        make_record(0, 50, aborted=True)
    ]
    topic_records += [
        make_record(1, 20),
        make_record(1, 25, None),
        make_record(1, 30),
        make_record(2, 7, aborted=True),
    ]
    data_dir = write_tables(tmp_path, topic_records=topic_records)
    assert_same_rows(
        records.resume_offsets(spark, data_dir),
        [(0, 9, 0, 51), (1, 1, 2, 25), (2, 0, 0, 8)],
    )


def test_reconciliation_counts_aborted_values_only_after_they_are_sent(spark, tmp_path):
    int32_max = 2**31 - 1
    topic_records = [make_record(0, offset, int32_max) for offset in range(8)] + [
        make_record(0, 8, None),
        make_record(0, 9, -5, aborted=True),
    ]
    topic_records += [
        make_record(0, 10, 7, aborted=True),
        make_record(1, 0, 3, key=None),
        make_record(1, 1, 4, key=""),
    ]
    expected = [
        ("k", 11, 1, 1, 8 * int32_max - 5, 7, -5),
        (None, 1, 0, 0, 0, 3, 0),
        ("", 1, 0, 0, 0, 4, 0),
    ]
    assert_same_rows(
        records.sum_reconciliation(
            spark, write_tables(tmp_path, topic_records=topic_records)
        ),
        expected,
    )


def test_parent_is_unknown_before_first_heartbeat_and_dead_after_three_missed_periods(
    spark, tmp_path
):
    heartbeats = [
        (s, "g", "child", "relay" if s < 300 else None, at(s), at(s))
        for s in (10, 130, 250, 310)
    ]
    data_dir = write_tables(
        tmp_path, heartbeats=[*heartbeats, (1, "g", "relay", "g", at(60), at(60))]
    )
    expected = [
        (60, "relay", "unknown_parent"),
        (300, "relay", "dead_parent"),
        (360, None, "no_parent"),
    ]
    assert_same_rows(
        mesh.orphaned_nodes(spark, data_dir),
        [("g", at(tick), "child", *details) for tick, *details in expected],
    )
