"""Tests that micro-batch writes and lookups scale with the changed data, not with the job's history."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import to_sorted_tuples
from tests.support.inputs import Inbox, at
from tickloom import streaming
from tickloom.sinks.journal import Snapshot


def get_latest_row_counts(job) -> dict[str, int]:
    """Return the row count of each table in the job's latest journal entry."""
    table_dirs = (
        path for path in max(Path(job.root).glob("entry-*")).iterdir() if path.is_dir()
    )
    return {
        table_dir.name: sum(
            pq.read_metadata(file).num_rows for file in table_dir.glob("*.parquet")
        )
        for table_dir in table_dirs
    }


def test_late_heartbeat_rewrites_only_affected_node_history(spark, tmp_path):
    heartbeats = Inbox(tmp_path, "heartbeats")
    job = streaming.ParentHistory(
        spark,
        heartbeats=heartbeats.path,
        output=str(tmp_path / "out"),
        max_batch_rows=200,
    )
    heartbeats.land(
        (
            20 * second + node,
            "g",
            f"n{node}",
            f"p{second // 10}",
            at(second),
            at(second),
        )
        for second in range(30)
        for node in range(20)
    )
    job.drain()
    heartbeats.land([(9000, "g", "n0", "other", at(12.5), at(31))])
    job.drain()
    assert get_latest_row_counts(job) == {"beats": 1, "spells": 4, "open_spells": 1}
    node_history = to_sorted_tuples(
        job.read("spells").filter("node = 'n0'").select("spell_no", "parent", "beats")
    )
    assert node_history == [
        (1, "p0", 10),
        (2, "p1", 3),
        (3, "other", 1),
        (4, "p1", 7),
        (5, "p2", 10),
    ]
    assert job.read("spells").count() == 62


def test_idle_recipient_state_is_not_rewritten(spark, tmp_path):
    messages = Inbox(tmp_path, "mailbox_messages")
    limits = Inbox(tmp_path, "mailbox_limits")
    job = streaming.MailboxThrottle(
        spark, messages=messages.path, limits=limits.path, output=str(tmp_path / "out")
    )
    for mail_ids in (range(200), [200]):
        messages.land(
            (i, f"w{i % 50}", at(i), "x", "y", "forward", False) for i in mail_ids
        )
        job.drain()
    assert get_latest_row_counts(job) == {
        "delivered": 3,
        "gates": 1,
        "held": 2,
        "last_ids": 1,
    }
    assert job.read("held").count() == 98


def test_archive_is_read_only_when_batch_may_contain_duplicates(
    spark, tmp_path, monkeypatch
):
    topic = Inbox(tmp_path, "topic_records")
    job = streaming.TopicArchive(spark, topic=topic.path, output=str(tmp_path / "out"))
    tables_read, original_read = [], Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args, **kwargs: tables_read.append(args[1])
        or original_read(*args, **kwargs),
    )
    for offsets, expected_lookups in (([0, 2], 0), ([5, 6], 0), ([0, 1, 7], 1)):
        topic.land(
            (0, offset, at(3600 * offset), "k", None, False) for offset in offsets
        )
        job.drain()
        assert (
            tables_read.count("records"),
            get_latest_row_counts(job)["records"],
        ) == (expected_lookups, 2)
