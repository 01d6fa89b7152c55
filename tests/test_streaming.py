"""Tests for the side outputs, starting offsets and state of the streaming jobs. All messages are synthetic."""

import json
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.inputs import Inbox, create_arrow_table, at, write_tables
from tickloom import streaming
from tickloom.sources.tables import table_path
from tickloom.sources.topics import FolderTopic


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def make_records(offsets, key: str = "k") -> list[tuple]:
    return [
        (0, offset, at(offset), key, offset.to_bytes(4), False) for offset in offsets
    ]


def make_heartbeat(
    seconds: int, node: str = "n", parent: str | None = "g", delay: int = 0
) -> tuple:
    return seconds, "g", node, parent, at(seconds), at(seconds + delay)


def reading(seconds: int, kelvin: float, delay: int = 0) -> tuple:
    return (
        seconds,
        "s",
        "sensors",
        at(seconds),
        json.dumps({"fields": {"temperature": kelvin}}),
        at(seconds + delay),
    )


def ingest_rows(job, input_folder: Inbox, rows) -> None:
    input_folder.land(rows)
    job.drain()


def test_each_consumer_group_has_its_own_starting_offset(spark, tmp_path, output):
    topic = Inbox(tmp_path, "topic_records")

    def create_forwarder(job_class, group):
        return job_class(spark, topic=topic.path, output=output, group=group)

    early_job = create_forwarder(streaming.KeyedSumForwarder, "early")
    late_job = create_forwarder(streaming.KeyedSumForwarder, "late")
    early_job.open()
    topic.land(make_records(range(1, 6)))
    late_job.open()
    topic.land(make_records(range(6, 17)))
    jobs = [
        early_job,
        late_job,
        create_forwarder(streaming.GlobalSumForwarder, "global"),
    ]
    for job in jobs:
        job.drain()
    assert [to_sorted_tuples(job.read("sums").select("total")) for job in jobs] == [
        [(55,)],
        [(105,)],
        [(55,)],
    ]


def test_resume_fails_with_different_window_size(spark, tmp_path, output):
    topic = Inbox(tmp_path, "topic_records")
    streaming.GlobalSumForwarder(spark, topic=topic.path, output=output).open()
    with pytest.raises(ValueError, match="began with"):
        streaming.GlobalSumForwarder(
            spark, topic=topic.path, output=output, size=5
        ).drain()


def test_resume_fails_without_checkpoint(spark, tmp_path, output):
    topic = Inbox(tmp_path, "topic_records")
    ingest_rows(
        streaming.TopicArchive(spark, topic=topic.path, output=output),
        topic,
        make_records([1]),
    )
    output_copy = shutil.copytree(
        output, tmp_path / "copied", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streaming.TopicArchive(spark, topic=topic.path, output=str(output_copy)).drain()


def test_wrong_length_values_are_rejected_once_and_count_toward_window_size(
    spark, tmp_path, output
):
    topic = Inbox(tmp_path, "topic_records")
    job = streaming.GlobalSumForwarder(spark, topic=topic.path, output=output, size=3)
    malformed = (0, 2, at(2), "k", b"\x01", False)
    ingest_rows(job, topic, [*make_records([1]), malformed, malformed])
    ingest_rows(job, topic, [malformed, *make_records([3])])
    assert to_sorted_tuples(job.read("rejects")) == [malformed]
    assert to_sorted_tuples(job.read("sums").select("total")) == [(4,)]


def test_higher_offset_is_processed_despite_earlier_timestamp(spark, tmp_path, output):
    topic = Inbox(tmp_path, "topic_records")
    job = streaming.GlobalSumForwarder(spark, topic=topic.path, output=output, size=2)
    ingest_rows(job, topic, make_records([5]))
    ingest_rows(job, topic, [(0, 6, at(1), "k", (7).to_bytes(4), False)])
    assert to_sorted_tuples(job.read("sums").select("total")) == [(12,)]


def test_held_messages_are_delivered_only_on_release_and_flagged(
    spark, tmp_path, output
):
    messages = Inbox(tmp_path, "mailbox_messages")
    limits = Inbox(tmp_path, "mailbox_limits")
    job = streaming.MailboxThrottle(
        spark, messages=messages.path, limits=limits.path, output=output, pass_limit=1
    )
    rows = [(i, "w", at(i), "x", "y", "forward", False) for i in range(1, 6)]
    ingest_rows(job, messages, rows[:3])
    assert to_sorted_tuples(job.read("delivered").select("mail_id")) == [(1,)]
    limits.land([(1, "w", at(3.5), 0, 9)])
    ingest_rows(job, messages, rows[3:])
    released = [(*row[:-1], True, "released", 4) for row in rows[1:4]]
    assert to_sorted_tuples(job.read("delivered")) == [
        (*rows[0], "passed", None),
        *released,
        (*rows[4], "passed", None),
    ]


def test_coherence_monitor_separates_alarms_from_passed_checks(spark, tmp_path, output):
    messages = Inbox(tmp_path, "sensor_messages")
    polls = Inbox(tmp_path, "weather_polls")
    inputs = {"messages": messages.path, "polls": polls.path}
    job = streaming.CoherenceMonitor(
        spark, output=output, threshold_topic="k", **inputs
    )
    thresholds = [
        (seconds, "s", "k", at(seconds), k, at(seconds))
        for seconds, k in [(110, "2"), (230, "0.5")]
    ]
    messages.land(
        [
            reading(70, 280),
            reading(80, 282),
            reading(100, 284),
            reading(200, 290),
            *thresholds,
        ]
    )
    ingest_rows(
        job,
        polls,
        [
            (s, "s", at(s), {"tempk": k})
            for s, k in [(60, 281), (120, 284), (180, 285), (240, 284.25)]
        ],
    )
    alarms, passed = (
        to_sorted_tuples(job.read(t).select("poll_id", "average", "k", "difference"))
        for t in ("alarms", "passed")
    )
    assert alarms == [(60, 0, 0, 281), (180, 282, 2, 3)]
    assert passed == [(120, 282, 2, 2), (240, 284, 0.5, 0.25)]


def test_readings_are_buffered_and_those_past_allowed_lateness_are_quarantined(
    spark, tmp_path, output
):
    messages = Inbox(tmp_path, "sensor_messages")
    job = streaming.OrderedMovingAverage(spark, messages=messages.path, output=output)
    ingest_rows(job, messages, [reading(100, 4)])
    assert job.read("averages").isEmpty()
    ingest_rows(
        job,
        messages,
        [reading(50, 2, delay=600), reading(60, 99, delay=601), reading(800, 6)],
    )
    assert to_sorted_tuples(job.read("averages").select("msg_id", "recent")) == [
        (50, [2]),
        (100, [2, 4]),
    ]
    job.finish()
    assert to_sorted_tuples(job.read("averages").select("msg_id", "average")) == [
        (50, 2),
        (100, 3),
        (800, 4),
    ]
    assert to_sorted_tuples(job.read("late")) == [reading(60, 99, delay=601)]
    with pytest.raises(RuntimeError, match="finished"):
        job.drain()


def test_router_partitions_by_route_and_deduplicates_messages(spark, tmp_path, output):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    job = streaming.MessageRouter(spark, messages=str(landing_dir), output=output)
    common_fields = {
        "site": "s",
        "payload": "{é\n",
        "ts": at(0.000001).isoformat(),
        "landed_at": at(1).isoformat(),
    }
    topics = ["sensors", "threshold/all", "Sensors"]
    lines = [
        json.dumps({"msg_id": i, "topic": topic, **common_fields})
        for i, topic in enumerate(topics)
    ]
    for name, content in {"first": lines[:2], "second": [*lines, "{cut off"]}.items():
        (landing_dir / name).write_text("\n".join(content))
        job.drain()
    routes = sorted(path.name for path in Path(output).glob("routes/route=*"))
    assert routes == ["route=sensors", "route=threshold%2Fall", "route=unrouted"]
    assert to_sorted_tuples(job.table.read().select("msg_id", "ts", "payload")) == [
        (i, at(0.000001), "{é\n") for i in range(3)
    ]
    assert to_sorted_tuples(job.read("unreadable").select("unreadable_line")) == [
        ("{cut off",)
    ]


def test_late_heartbeats_are_written_to_their_event_time_partition(
    spark, tmp_path, output
):
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.HeartbeatIngest(spark, heartbeats=uploads.path, output=output)
    ingest_rows(job, uploads, [make_heartbeat(0), make_heartbeat(1800)])
    ingest_rows(job, uploads, [make_heartbeat(5, delay=90_000)])
    ids_by_partition = {
        str(partition_dir.relative_to(f"{output}/heartbeats")): sorted(
            pq.read_table(partition_dir)["beat_id"].to_pylist()
        )
        for partition_dir in Path(output).glob("heartbeats/*/ts_hour=*")
    }
    assert ids_by_partition == {
        "ts_date=2024-03-09/ts_hour=23": [0, 5],
        "ts_date=2024-03-10/ts_hour=0": [1800],
    }


def test_orphaned_files_from_aborted_write_are_not_published(spark, tmp_path, output):
    orphaned_dir = Path(
        output,
        "heartbeats/_temporary/0/task_0_0000_m_000000/ts_date=2024-03-09/ts_hour=23",
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table("heartbeats", [make_heartbeat(0)]),
        orphaned_dir / "part-0.parquet",
    )
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.HeartbeatIngest(spark, heartbeats=uploads.path, output=output)
    ingest_rows(job, uploads, [make_heartbeat(0)])
    assert job.table.read().count() == 1


def test_uploads_missing_required_column_are_rejected(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    uploads.land([make_heartbeat(1)])
    pq.write_table(
        create_arrow_table("heartbeats", [make_heartbeat(0)]).drop_columns("gateway"),
        f"{uploads.path}/faulty.parquet",
    )
    job = streaming.HeartbeatIngest(spark, heartbeats=uploads.path, output=output)
    with pytest.raises(Exception, match=r"lacks the required columns \['gateway'\]"):
        job.drain()
    assert job.table.read().isEmpty()


def test_out_of_order_rows_are_quarantined(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.ParentChangeFeed(spark, heartbeats=uploads.path, output=output)
    ingest_rows(job, uploads, [make_heartbeat(60)])
    ingest_rows(
        job,
        uploads,
        [
            make_heartbeat(30, parent="other"),
            make_heartbeat(60),
            make_heartbeat(90, parent=None),
        ],
    )
    assert to_sorted_tuples(job.read("changes").select("beat_id", "kind")) == [
        (60, "registered"),
        (90, "updated"),
    ]
    assert to_sorted_tuples(job.read("out_of_order")) == [
        make_heartbeat(30, parent="other")
    ]


def test_late_heartbeat_splits_validity_interval_idempotently(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.ParentHistory(spark, heartbeats=uploads.path, output=output)
    ingest_rows(
        job,
        uploads,
        [
            make_heartbeat(0, parent=None),
            make_heartbeat(10),
            make_heartbeat(20),
            make_heartbeat(40),
            make_heartbeat(50),
            make_heartbeat(60, parent="p"),
        ],
    )
    for _ in range(2):
        ingest_rows(job, uploads, [make_heartbeat(30, parent="p")])
        assert to_sorted_tuples(job.read("spells").drop("gateway", "node")) == [
            (1, None, at(0), at(10), 1),
            (2, "g", at(10), at(30), 2),
            (3, "p", at(30), at(40), 1),
            (4, "g", at(40), at(60), 2),
            (5, "p", at(60), None, 1),
        ]


def test_idle_gateway_is_checked_for_missing_nodes_while_stream_runs(
    spark, tmp_path, output
):
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.MissingNodeMonitor(spark, heartbeats=uploads.path, output=output)
    ingest_rows(job, uploads, [make_heartbeat(20)])
    ingest_rows(
        job,
        uploads,
        [make_heartbeat(100, delay=601), (1, "elsewhere", "m", None, at(900), at(900))],
    )
    assert to_sorted_tuples(job.read("missing")) == [
        ("g", "n", at(240), 3),
        ("g", "n", at(300), 4),
    ]
    assert to_sorted_tuples(job.read("late")) == [make_heartbeat(100, delay=601)]


def test_topology_publisher_evicts_dead_nodes_from_state(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    job = streaming.TopologyPublisher(spark, heartbeats=uploads.path, output=output)
    ingest_rows(
        job,
        uploads,
        [
            make_heartbeat(20, "dead"),
            make_heartbeat(70, "fading"),
            make_heartbeat(190, "fresh"),
        ],
    )
    assert to_sorted_tuples(job.read("beats").select("node")) == [
        ("fading",),
        ("fresh",),
    ]


def test_wall_clock_sweeps_continue_without_new_input(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    uploads.land([make_heartbeat(0)])
    period = timedelta(seconds=0.5)
    job = streaming.WallClockMonitor(
        spark, heartbeats=uploads.path, output=output, period=period, max_missed=2
    )
    query = job.start()
    deadline = time.monotonic() + 120
    try:
        while (
            job.journal.snapshot().marks.get("sweep_no", 0) < 4
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert job.read("alerts").filter("node = 'n' AND missed >= 2").count() > 0


def test_missed_count_depends_on_elapsed_time_not_batch_count(spark, tmp_path, output):
    uploads = Inbox(tmp_path, "heartbeats")
    uploads.land([make_heartbeat(0)])
    for now in (1000, 1001, 1002, 1179, 1180, 1181, 7000):
        job = streaming.WallClockMonitor(
            spark, heartbeats=uploads.path, output=output, clock=lambda: now
        )
        job.drain()
    assert to_sorted_tuples(
        job.read("alerts").selectExpr("unix_seconds(swept_at)", "missed")
    ) == [(1180, 3), (7000, 100)]


def make_poll(poll_id: int, seconds: int, kelvin: float, site: str = "s") -> tuple:
    return poll_id, site, at(seconds), {"tempk": kelvin}


def test_rows_with_equal_timestamps_may_arrive_in_any_order_or_batch(
    spark, tmp_path, output
):
    messages = Inbox(tmp_path, "sensor_messages")
    polls = Inbox(tmp_path, "weather_polls")
    topic = FolderTopic(str(tmp_path / "topic"))
    inputs = {"messages": messages.path, "polls": polls.path}
    job = streaming.CoherenceMonitor(
        spark, output=output, forward_to=topic.path, **inputs
    )
    first = (9, *reading(10, 280)[1:])
    second = (3, *reading(10, 300)[1:])
    ingest_rows(job, messages, [first])
    messages.land([first, second])
    ingest_rows(job, polls, [make_poll(8, 20, 290)])
    ingest_rows(
        job, polls, [make_poll(2, 20, 250, site="other"), make_poll(8, 20, 290)]
    )
    assert [
        to_sorted_tuples(job.read(table).select("poll_id"))
        for table in ("alarms", "passed")
    ] == [[(2,)], [(8,)]]
    assert "out_of_order" not in job.journal.snapshot().tables
    ((site, payload),) = to_sorted_tuples(
        topic.sent(spark).select("record_key", "wire_value")
    )
    assert (site, json.loads(payload)["poll_id"]) == ("other", 2)


@pytest.mark.parametrize("skew", [0, 60])
def test_late_poll_is_processed_within_max_skew_and_quarantined_otherwise(
    spark, tmp_path, output, skew
):
    messages = Inbox(tmp_path, "sensor_messages")
    polls = Inbox(tmp_path, "weather_polls")
    inputs = {"messages": messages.path, "polls": polls.path}
    job = streaming.CoherenceMonitor(
        spark, output=output, max_skew=timedelta(seconds=skew), **inputs
    )
    thresholds = [
        (seconds, "s", "threshold", at(seconds), k, at(seconds))
        for seconds, k in [(5, "5"), (30, "1")]
    ]
    ingest_rows(job, messages, [reading(10, 280), *thresholds])
    ingest_rows(job, polls, [make_poll(1, 20, 283), make_poll(2, 40, 283)])
    job.finish()
    assert to_sorted_tuples(job.read("alarms").select("poll_id", "k")) == [(2, 1)]
    assert to_sorted_tuples(job.read("passed").select("poll_id", "k")) == (
        [(1, 5)] if skew else []
    )
    assert to_sorted_tuples(
        job.journal.read("out_of_order", "event_id int").select("event_id")
    ) == ([] if skew else [(1,)])


def test_records_before_committed_offset_are_quarantined(spark, tmp_path, output):
    topic = Inbox(tmp_path, "topic_records")
    job = streaming.GlobalSumForwarder(spark, topic=topic.path, output=output)
    ingest_rows(job, topic, make_records(range(10, 20)))
    ingest_rows(job, topic, make_records([*range(10), 19]))
    assert to_sorted_tuples(job.read("out_of_order")) == make_records(range(10))


def test_messages_for_hot_recipient_are_delivered_in_arrival_order(
    slicing_spark, tmp_path, output
):
    messages = Inbox(tmp_path, "mailbox_messages")
    limits = Inbox(tmp_path, "mailbox_limits")
    job = streaming.MailboxThrottle(
        slicing_spark, messages=messages.path, limits=limits.path, output=output
    )
    ingest_rows(
        job, messages, [(i, "w", at(i), "x", "y", "forward", False) for i in range(500)]
    )
    files = sorted(Path(output).glob("entry-*/delivered/*.parquet"))
    assert [
        mail_id
        for file in files
        for mail_id in pq.read_table(file)["mail_id"].to_pylist()
    ] == list(range(500))


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, output, monkeypatch):
    topic = Inbox(tmp_path, "topic_records")
    for start in (1, 0):
        topic.land(make_records(range(start, 60, 2)))
    job = streaming.GlobalSumForwarder(
        spark, topic=topic.path, output=output, max_batch_rows=25
    )
    original_process = job.process

    def fail_on_second_batch(batch_df, entry):
        assert "sums" not in entry.before.tables, "made to fail"
        original_process(batch_df, entry)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(job, "process", fail_on_second_batch)
        job.drain()
    job.drain()
    assert len(list(Path(job.root).glob("entry-*/sums"))) == 3
    assert to_sorted_tuples(job.read("sums").select("total")) == [
        (45 + 100 * window,) for window in range(6)
    ]
    assert "out_of_order" not in job.journal.snapshot().tables


def test_dropped_late_visits_are_reported_while_job_runs(spark, tmp_path, output):
    history_path = table_path(
        write_tables(tmp_path / "tables", access_log=[(1, 7, None)]), "access_log"
    )
    visits = Inbox(tmp_path, "page_visits")
    job = streaming.FinalWindows(
        spark, history=history_path, visits=visits.path, output=output
    )
    ingest_rows(job, visits, [(1, at(3), 7, at(3)), (2, at(1003), 7, at(1003))])
    ingest_rows(job, visits, [(3, at(3), 7, at(1004))])
    assert to_sorted_tuples(job.read("dropped")) == [(7, 6, 2)]


def test_top_pages_snapshot_stays_readable_after_later_batches(spark, tmp_path, output):
    history_path = table_path(
        write_tables(tmp_path / "tables", access_log=[(1, 7, None)]), "access_log"
    )
    visits = Inbox(tmp_path, "page_visits")
    job = streaming.RunningTopPages(
        spark, history=history_path, visits=visits.path, output=output, max_files=1
    )
    job.open()
    snapshot_df = job.read("top")
    for visit_id in range(4):
        visits.land([(visit_id, at(3), 7, at(3))])
    job.drain()
    assert (
        to_sorted_tuples(snapshot_df.select("total")),
        to_sorted_tuples(job.read("top").select("total")),
    ) == ([(1,)], [(5,)])
