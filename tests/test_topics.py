"""Tests for folder-backed topics and for the Kafka topic behavior that needs no broker."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import to_sorted_tuples
from tests.support.inputs import create_df
from tickloom import jobs
from tickloom.analytics.records import decode_records, encode_sums
from tickloom.sources.tables import table_path
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    iter_producer_batches,
    open_topic,
    to_kafka,
)


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:9092,b:9092/sums") == KafkaTopic(
        "a:9092,b:9092", "sums"
    )
    assert open_topic("hdfs:///topics/sums") == FolderTopic("hdfs:///topics/sums")
    with pytest.raises(ValueError, match="topic"):
        open_topic("kafka://a:9092")


@pytest.mark.parametrize(
    ("from_start", "committed_only", "expected"),
    [
        (True, True, ("earliest", "read_committed")),
        (False, False, ("latest", "read_uncommitted")),
    ],
)
def test_read_options_set_starting_offsets_and_isolation_level(
    from_start, committed_only, expected
):
    options = KafkaTopic("a:9092", "input").read_options(from_start, committed_only)
    assert (options["startingOffsets"], options["kafka.isolation.level"]) == expected


def test_sums_round_trip_through_kafka_format(spark):
    sums = [(None, 0, -1), ("", 1, 55), ("é", 12, 2**31 - 1)]
    produced_df = to_kafka(
        encode_sums(
            create_df(spark, "record_key string, window_no bigint, total bigint", sums)
        )
    )
    assert produced_df.dtypes[2] == (
        "headers",
        "array<struct<key:string,value:binary>>",
    )
    metadata_exprs = [
        "0 AS partition",
        "bigint(string(headers[0].value)) AS offset",
        "timestamp_seconds(0) AS timestamp",
    ]
    consumed_df = produced_df.selectExpr("key", "value", *metadata_exprs)
    assert (
        to_sorted_tuples(
            decode_records(from_kafka(consumed_df)).select(
                "record_key", "offset_no", "amount"
            )
        )
        == sums
    )


def test_each_key_is_written_to_one_partition_in_window_order(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    jobs.send_keyed_sums(
        session, records=table_path(sample, "topic_records"), topic=str(tmp_path)
    )
    records_by_key = defaultdict(list)
    for file in sorted(Path(tmp_path).glob("send=*/partition_no=*/*.parquet")):
        for record in pq.read_table(file).to_pylist():
            records_by_key[record["wire_key"]].append(
                (file.parent.name, record["window_no"])
            )
    assert len({records[0][0] for records in records_by_key.values()}) > 1
    assert all(
        records == [(records[0][0], n) for n in range(len(records))]
        for records in records_by_key.values()
    )


def create_encoded_sums(spark, key: str, window_numbers):
    sums = [(key, window_no, 1) for window_no in window_numbers]
    return encode_sums(
        create_df(spark, "record_key string, window_no bigint, total bigint", sums)
    )


def test_sends_are_ordered_and_retries_are_idempotent(spark, tmp_path):
    for window_no in (0, 1, 1, 2, 3, 0, 4):
        FolderTopic(str(tmp_path)).send(
            create_encoded_sums(spark, "sum", [window_no]),
            send_id=f"batch-{9 - window_no}",
        )
    files = sorted(tmp_path.glob("*/*/*.parquet"))
    assert [
        window_no
        for file in files
        for window_no in pq.ParquetFile(file).read()["window_no"].to_pylist()
    ] == [*range(5)]


def test_hot_key_is_produced_by_one_task_per_batch(spark):
    records = create_encoded_sums(spark, "busy", range(6, -1, -1)).union(
        create_encoded_sums(spark, "quiet", [40])
    )
    batches = [
        batch.selectExpr("window_no", "spark_partition_id()").collect()
        for batch in iter_producer_batches(records, per_turn=3)
    ]
    hot_key_batches = [
        [row for row in batch if row.window_no != 40] for batch in batches
    ]
    assert [[window_no for window_no, _ in batch] for batch in hot_key_batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
    assert (
        all(
            len({partition_id for _, partition_id in batch}) == 1
            for batch in hot_key_batches
        )
        and len(batches[0]) == 4
    )
