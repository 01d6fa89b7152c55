"""Tests that streaming jobs match the batch results regardless of batch boundaries, restarts and retries."""

from dataclasses import fields
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.inputs import Inbox, split_between_duplicates, read_table_rows
from tests.support.models import expected_registry_log, replay_registries
from tickloom import streaming
from tickloom.plans import mailbox_sql, mesh_sql, records_sql, sensors_sql, traffic_sql
from tickloom.sinks.journal import Entry
from tickloom.sources.tables import table_path

IN_TIME = "ts"
AS_LANDED = "landed_at"
SHUFFLED = None
STREAM_INPUTS = {
    "page_visits": "visits",
    "topic_records": "topic",
    "sensor_messages": "messages",
    "weather_polls": "polls",
    "heartbeats": "heartbeats",
    "mailbox_limits": "limits",
    "mailbox_messages": "messages",
}
STATIC_INPUTS = {"history": "access_log", "registry": "node_registry"}
VISITS = ["page_visits"]
RECORDS = ["topic_records"]
MESSAGES = ["sensor_messages"]
BEATS = ["heartbeats"]
SENSOR_FEEDS = ["sensor_messages", "weather_polls"]
MAIL = ["mailbox_limits", "mailbox_messages"]


class RestartCase(NamedTuple):
    """A job class, its input tables and arrival order, its result method or table, and the reference SQL."""

    job: type
    tables: list[str]
    arrival: str | None
    result: str
    sql: str


RESTART_CASES = [
    RestartCase(
        streaming.TrafficMonitor,
        VISITS,
        SHUFFLED,
        "windows",
        traffic_sql.HISTORY_COMPARISON,
    ),
    RestartCase(
        streaming.RunningTopPages,
        VISITS,
        SHUFFLED,
        "top",
        traffic_sql.RUNNING_TOP_PAGES,
    ),
    RestartCase(
        streaming.GlobalSumForwarder, RECORDS, IN_TIME, "sums", records_sql.GLOBAL_SUMS
    ),
    RestartCase(
        streaming.KeyedSumForwarder, RECORDS, IN_TIME, "sums", records_sql.KEYED_SUMS
    ),
    RestartCase(
        streaming.TopicArchive,
        RECORDS,
        SHUFFLED,
        "records",
        records_sql.ARCHIVED_RECORDS,
    ),
    RestartCase(
        streaming.MailboxThrottle,
        MAIL,
        IN_TIME,
        "delivered",
        mailbox_sql.DELIVERED_MESSAGES,
    ),
    RestartCase(
        streaming.CoherenceMonitor, SENSOR_FEEDS, IN_TIME, "alarms", sensors_sql.ALARMS
    ),
    RestartCase(
        streaming.SharedThresholdMonitor,
        SENSOR_FEEDS,
        IN_TIME,
        "alarms",
        sensors_sql.SHARED_THRESHOLD_ALARMS,
    ),
    RestartCase(
        streaming.OrderedMovingAverage,
        MESSAGES,
        AS_LANDED,
        "averages",
        sensors_sql.TIMELY_MOVING_AVERAGES,
    ),
    RestartCase(
        streaming.SiteState, MESSAGES, SHUFFLED, "sites", sensors_sql.SITE_STATE
    ),
    RestartCase(
        streaming.HeartbeatIngest, BEATS, SHUFFLED, "summary", mesh_sql.HOURLY_SUMMARY
    ),
    RestartCase(
        streaming.RegistryUpsert, BEATS, SHUFFLED, "nodes", mesh_sql.MERGED_REGISTRY
    ),
    RestartCase(
        streaming.ParentChangeFeed, BEATS, IN_TIME, "changes", mesh_sql.CHANGE_FEED
    ),
    RestartCase(
        streaming.ParentHistory, BEATS, AS_LANDED, "spells", mesh_sql.PARENT_SPELLS
    ),
    RestartCase(
        streaming.MissingNodeMonitor,
        BEATS,
        AS_LANDED,
        "missing",
        mesh_sql.MISSING_WITHOUT_LATE_BEATS,
    ),
    RestartCase(
        streaming.TopologyPublisher, BEATS, IN_TIME, "edges", mesh_sql.LIVE_EDGES
    ),
]


def get_rows_in_arrival_order(
    folder: str, tables: list[str], arrival_column: str | None
) -> list[tuple[str, tuple]]:
    """Return (table, row) pairs in arrival order, breaking ties by table and then by the leading id columns."""
    rows = [(table, row) for table in tables for row in read_table_rows(folder, table)]
    if arrival_column is SHUFFLED:
        return rows
    time_index = {
        table: pq.read_schema(table_path(folder, table)).names.index(arrival_column)
        for table in tables
    }
    return sorted(
        rows,
        key=lambda item: (
            item[1][time_index[item[0]]],
            tables.index(item[0]),
            item[1][:2],
        ),
    )


def inject_crash(job, monkeypatch, after_commit: bool) -> None:
    """Fail the job's next batch immediately before or after its journal entry is committed."""
    original_commit = Entry.commit

    def failing_commit(entry: Entry) -> None:
        if after_commit:
            original_commit(entry)
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(Entry, "commit", failing_commit)
        job.drain()


def run_with_crashes(
    job_class,
    spark,
    folder: str,
    tables,
    arrival_column,
    tmp_path: Path,
    monkeypatch,
    **settings,
):
    """Run a job over four batches (one empty) with two injected crashes, using a new instance for each run."""
    input_folders = {table: Inbox(tmp_path, table) for table in tables}
    settings |= {
        STREAM_INPUTS[table]: input_folder.path
        for table, input_folder in input_folders.items()
    }
    settings |= {
        f.name: table_path(folder, STATIC_INPUTS[f.name])
        for f in fields(job_class)
        if f.name in STATIC_INPUTS
    }

    def create_job():
        return job_class(spark, output=str(tmp_path / "out"), **settings)

    create_job().open()
    first, second, third = split_between_duplicates(
        get_rows_in_arrival_order(folder, tables, arrival_column), 3
    )
    for batch, crash_after_commit in (
        (first, None),
        ([], None),
        (second, True),
        (third, False),
    ):
        for table, input_folder in input_folders.items():
            input_folder.land(row for source, row in batch if source == table)
        if crash_after_commit is not None:
            inject_crash(create_job(), monkeypatch, crash_after_commit)
        create_job().drain()
    create_job().finish()
    create_job().finish()
    return create_job()


@pytest.mark.parametrize("case", RESTART_CASES, ids=lambda case: case.job.__name__)
def test_job_matches_reference_sql(case, spark, awkward, tmp_path, monkeypatch):
    job = run_with_crashes(
        case.job, spark, awkward, case.tables, case.arrival, tmp_path, monkeypatch
    )
    result_df = (
        getattr(job, case.result)()
        if hasattr(job, case.result)
        else job.read(case.result)
    )
    expected = run_sql(case.sql, awkward)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert "out_of_order" not in job.journal.snapshot().tables


def test_gateway_monitor_matches_reference_model(spark, awkward, tmp_path, monkeypatch):
    settings = {"capacity": 4, "max_missed": 2}
    job = run_with_crashes(
        streaming.GatewayMonitor,
        spark,
        awkward,
        BEATS,
        IN_TIME,
        tmp_path,
        monkeypatch,
        **settings,
    )
    heartbeats = read_table_rows(awkward, "heartbeats")
    sweeps = replay_registries(heartbeats, **settings)[1]
    expected_log = expected_registry_log(heartbeats, **settings)
    assert_same_rows(
        job.read("log").select("beat_id", "event", "slot", "evicted"), expected_log
    )
    assert_same_rows(job.read("live"), [sweep for sweep in sweeps if sweep[-1]])
    assert_same_rows(job.read("missing"), [sweep for sweep in sweeps if not sweep[-1]])


def test_final_windows_account_for_every_visit(spark, awkward, tmp_path, monkeypatch):
    job = run_with_crashes(
        streaming.FinalWindows, spark, awkward, VISITS, AS_LANDED, tmp_path, monkeypatch
    )
    windows_df = job.read("windows")
    assert (
        windows_df.count()
        == windows_df.select("page", "window_start").distinct().count()
    )
    per_page_df = (
        windows_df.groupBy("page")
        .sum("visits")
        .toDF("page", "counted")
        .join(job.read("dropped"), "page")
    )
    total_visits_sql = f"SELECT page, sum(visits)::BIGINT AS visits FROM ({traffic_sql.TOP_PAGE_WINDOWS}) GROUP BY page"
    assert_same_rows(
        per_page_df.selectExpr("page", "counted + dropped AS visits"),
        run_sql(total_visits_sql, awkward),
    )
    assert (
        per_page_df.filter("dropped < 0").isEmpty()
        and not per_page_df.filter("dropped > 0").isEmpty()
    )
