"""Partitioned logs of keyed records: Kafka topics and a file-based substitute.

Both are consumed as streams with the ``topic_records`` schema, and both accept rows of ``record_key``,
``window_no``, ``wire_key`` and ``wire_value``. Each key's records are delivered in ``window_no`` order.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from tickloom.folders import Folder
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import row_index, with_running_columns
from tickloom.session import materialize_measuring, create_empty_df, release
from tickloom.sources.tables import SCHEMAS, read_stream, read_table

_KAFKA_SCHEME = "kafka://"
_PRODUCER_RECORD_SCHEMA = "record_key string, window_no bigint, wire_key binary, wire_value binary, wrapped boolean, partition_no int"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def read_options(self, from_start: bool, committed_only: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if from_start else "latest",
            "kafka.isolation.level": (
                "read_committed" if committed_only else "read_uncommitted"
            ),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
        }

    def subscribe(
        self, spark: SparkSession, from_start: bool, committed_only: bool
    ) -> DataFrame:
        """Read the topic's records as a stream."""
        return from_kafka(
            spark.readStream.format("kafka").load(
                **self.read_options(from_start, committed_only)
            )
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, since the broker already skips records before the latest offset."""
        return create_empty_df(spark, SCHEMAS["topic_records"])

    def send(self, records: DataFrame, send_id: str | None = None) -> None:
        """Produce the records with at-least-once delivery; the broker does not deduplicate by ``send_id``."""
        for batch_df in iter_producer_batches(records):
            to_kafka(batch_df).write.format("kafka").save(**self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A folder of Parquet files that emulates a topic with ``partitions`` partitions."""

    path: str
    partitions: int = 4

    def subscribe(
        self, spark: SparkSession, from_start: bool, committed_only: bool
    ) -> DataFrame:
        """Stream all records. To start at the latest offset, the consumer must skip the :meth:`backlog`."""
        records = read_stream(spark, self.path, "topic_records")
        return records.filter("NOT aborted") if committed_only else records

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read the records already in the topic."""
        return read_table(spark, self.path, "topic_records")

    def send(self, records: DataFrame, send_id: str | None = None) -> None:
        """Append the records atomically, using ``send_id`` as an idempotency key.

        Records are written to ``send=<number>-<id>/partition_no=<partition>`` and hash-partitioned by key, so
        reading the files in path order preserves per-key ordering.
        """
        folder = Folder(records.sparkSession, self.path)
        staging_id = uuid.uuid4().hex
        send_id = send_id or staging_id
        if folder.last_name(f"send=????????-{send_id}"):
            return
        sort_cols = ["partition_no", "record_key", "window_no"]
        df = records.withColumn(
            "partition_no", pmod(F.hash("wire_key"), lit(self.partitions))
        )
        writer = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.partitionBy("partition_no")
        )
        writer.parquet(folder.path(f"_draft-{staging_id}"))
        latest_send = folder.last_name("send=*") or "send=0"
        sequence_no = int(latest_send.removeprefix("send=").partition("-")[0]) + 1
        folder.rename(f"_draft-{staging_id}", f"send={sequence_no:08d}-{send_id}")

    def sent(self, spark: SparkSession) -> DataFrame:
        """Read the records written by :meth:`send`."""
        return (
            spark.read.schema(_PRODUCER_RECORD_SCHEMA).parquet(self.path).drop("send")
        )


def open_topic(address: str) -> KafkaTopic | FolderTopic:
    """Return a Kafka topic for ``kafka://<servers>/<name>``, or a folder topic for any other path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<servers>/<topic>, got {address!r}")
    return KafkaTopic(servers, name)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``topic_records``. The broker does not report which records were aborted."""
    return kafka_df.selectExpr(
        "bigint(`partition`) AS partition_no",
        "`offset` AS offset_no",
        "`timestamp` AS ts",
        "string(key) AS record_key",
        "value AS record_value",
        "false AS aborted",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows, with a ``window_no`` header that lets consumers detect duplicates."""
    header = "struct('window_no' AS key, encode(string(window_no), 'UTF-8') AS value)"
    return records.selectExpr(
        "wire_key AS key", "wire_value AS value", f"array({header}) AS headers"
    )


def iter_producer_batches(
    records: DataFrame, per_turn: int = 1_000_000
) -> Iterator[DataFrame]:
    """Yield batches to produce sequentially, each with up to ``per_turn`` records per key and one task per key.

    A batch is valid only until the next one is requested.
    Kafka guarantees ordering only per producer, so tasks that share a hot key must not run concurrently.
    """
    indexed_df = with_running_columns(
        records,
        Ordering(("record_key",), ("window_no", "wire_value")),
        _place=row_index(),
    )
    materialized_df, metrics = materialize_measuring(
        indexed_df, last=coalesce(F.max("_place"), lit(-1))
    )
    for start in range(0, metrics["last"] + 1, per_turn):
        batch_df = materialized_df.filter(
            col("_place").between(start, start + per_turn - 1)
        )
        yield batch_df.repartition("record_key").sortWithinPartitions(
            "record_key", "_place"
        ).drop("_place")
    release(materialized_df)
