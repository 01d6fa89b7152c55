"""Tests for atomic journal commits and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import to_sorted_tuples
from tests.support.inputs import create_df
from tickloom.folders import Folder
from tickloom.session import materialize, release, get_shared_dir
from tickloom.sinks.journal import Journal


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path))


def ids(df) -> list[int]:
    return [row_id for (row_id,) in to_sorted_tuples(df)]


def test_tables_are_appended_to_or_replaced(spark, journal, tmp_path):
    for start in (0, 2):
        with journal.entry() as entry:
            entry.append("log", spark.range(start, start + 2))
            entry.replace("current", spark.range(start, start + 2))
            entry.marks["start"] = start
        journal.publish(other=spark.range(1))
    snapshot = Journal(spark, str(tmp_path)).snapshot()
    assert (ids(snapshot.read("log")), ids(snapshot.read("current"))) == (
        [0, 1, 2, 3],
        [2, 3],
    )
    assert ids(
        snapshot.read("log", as_long_as=lambda metadata: metadata["start"] > 0)
    ) == [2, 3]
    assert snapshot.marks == {"start": 2}


def test_failed_entry_is_rolled_back(spark, journal, tmp_path):
    journal.publish(sound=spark.range(1))
    with pytest.raises(Exception, match="made to fail"), journal.entry() as entry:
        entry.marks["changed"] = True
        entry.replace("sound", spark.range(5))
        entry.replace(
            "broken",
            spark.range(1).selectExpr("string(raise_error('made to fail')) AS text"),
        )
    snapshot = journal.snapshot()
    assert (ids(snapshot.read("sound")), snapshot.marks, list(snapshot.tables)) == (
        [0],
        {},
        ["sound"],
    )
    assert [path.name for path in tmp_path.glob("entry-*")] == ["entry-00000000"]


def test_concurrent_writers_cannot_commit_same_entry(spark, journal, tmp_path):
    with pytest.raises(FileExistsError), journal.entry() as entry:
        entry.replace("table", spark.range(5))
        Journal(spark, str(tmp_path)).publish(table=spark.range(1))
    assert ids(journal.read("table")) == [0]


def test_numbering_continues_after_old_entries_are_archived(spark, journal, tmp_path):
    for i in range(4):
        journal.publish(table=spark.range(i, i + 1))
    for name in ("entry-00000000", "entry-00000001"):
        (tmp_path / name).rename(tmp_path / f"archived-{name}")
    reopened = Journal(spark, str(tmp_path))
    assert ids(reopened.read("table")) == [3]
    assert reopened.publish(table=spark.range(1)).entries == 5


def test_reading_missing_table_requires_schema(journal):
    assert journal.read("absent", "id bigint").columns == ["id"]
    with pytest.raises(FileNotFoundError):
        journal.read("absent")


def test_upserts_are_compacted(spark, journal):
    for i in range(20):
        with journal.entry() as entry:
            updates_df = spark.range(i, i + 1, numPartitions=1).selectExpr(
                "'all' AS key", "id"
            )
            entry.upsert("sum", updates_df, key=["key"], aggregates={"id": "sum(id)"})
    assert to_sorted_tuples(journal.read("sum")) == [("all", 190)]
    assert len(journal.read("sum").inputFiles()) < 6


def test_upserts_and_deletes_resolve_to_one_row_per_key(spark, journal, tmp_path):
    for updates, deleted_keys in [
        ([(1, "a"), (2, "b"), (None, "c")], []),
        ([(1, None), (3, "d")], [(2,)]),
        ([], [(3,), (9,)]),
    ]:
        with journal.entry() as entry:
            updates_df = create_df(spark, "key int, value string", updates)
            entry.upsert(
                "table",
                updates_df,
                key=["key"],
                deleted=create_df(spark, "key int", deleted_keys),
            )
    snapshot = Journal(spark, str(tmp_path)).snapshot()
    assert to_sorted_tuples(snapshot.read("table")) == [(None, "c"), (1, None)]
    assert to_sorted_tuples(
        snapshot.read("table", matching=create_df(spark, "key int", [(None,), (2,)]))
    ) == [(None, "c")]


def test_read_avoids_one_filesystem_call_per_entry(
    spark, journal, tmp_path, monkeypatch
):
    for i in range(125):
        with journal.entry() as entry:
            entry.marks["number"] = i
            if i in (3, 8, 10, 99, 100, 123):
                entry.append("log", spark.range(i, i + 1, numPartitions=1))
    snapshot, calls = journal.snapshot(), []
    with journal.entry() as entry:
        entry.append("log", spark.range(1))
    original_resolve = Folder._resolve
    monkeypatch.setattr(
        Folder,
        "_resolve",
        lambda folder, name: calls.append(name) or original_resolve(folder, name),
    )
    assert ids(
        snapshot.read("log", as_long_as=lambda metadata: metadata["number"] > 3)
    ) == [8, 10, 99, 100, 123]
    assert len(calls) < 10


def test_split_replaces_table_that_receives_no_rows(spark, journal):
    for step in (1, 2):
        with journal.entry() as entry:
            columns_by_table = {"even": ["id"], "odd": ["id"]}
            entry.split(
                spark.range(0, 4, step),
                expr("if(id % 2 = 0, 'even', 'odd')"),
                columns_by_table,
                replace=True,
            )
    assert (ids(journal.read("even")), ids(journal.read("odd"))) == ([0, 2], [])


def test_state_cleanup_only_deletes_state_from_current_run(spark, tmp_path):
    for num_entries in (1, 5):
        journal = Journal(spark, str(tmp_path))
        for _ in range(num_entries):
            with journal.entry() as entry:
                entry.carry("state", spark.range(1))
    assert sorted(
        int(path.parent.name[-1]) for path in Path(tmp_path).glob("entry-*/state")
    ) == [0, 3, 4, 5]


def test_release_only_deletes_dataframes_materialized_in_current_run(spark):
    materialized_df = materialize(spark.range(3))
    folder = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    release(spark.read.parquet(folder.root))
    assert ids(materialized_df) == [0, 1, 2]
    release(materialized_df)
    assert not folder.exists()


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    return Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext": Mock(master=master, getCheckpointDir=lambda: None),
        }
    )


def test_shared_dir_uses_cluster_config():
    assert (
        get_shared_dir(create_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session("yarn", None))
