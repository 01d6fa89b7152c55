"""Tests for replaying stored tables in batches."""

from itertools import pairwise

from tests.support.compare import assert_same_rows
from tests.support.inputs import read_table_rows
from tickloom.folders import Folder
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import read_table


def test_replay_delivers_all_rows_in_time_ordered_batches_across_tables(spark, awkward):
    tables = ("page_visits", "heartbeats")
    with TableReplayer(spark, awkward, *tables, by="ts", parts=3) as replayer:
        batch_timestamps = [
            [
                row.ts
                for t in tables
                for row in read_table(
                    spark, f"{replayer.inbox(t)}/{batch}", t
                ).collect()
                if row.ts
            ]
            for batch in replayer
        ]
        for table in tables:
            assert_same_rows(
                read_table(spark, replayer.inbox(table), table),
                read_table_rows(awkward, table),
            )
    assert len(batch_timestamps) == 3 and all(
        max(earlier) < min(later) for earlier, later in pairwise(batch_timestamps)
    )
    assert not Folder(spark, replayer.inbox("heartbeats")).exists()
