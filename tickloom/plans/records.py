"""Queries over ``topic_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.analytics import records
from tickloom.functions.wire import decode_int32
from tickloom.jobs.records import send_keyed_sums
from tickloom.session import run_concurrently, new_scratch_path
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import load, table_path
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.records import (
    GlobalSumForwarder,
    KeyedSumForwarder,
    TopicArchive,
)


def _run_with_replay[Job](job: type[Job], spark: SparkSession, folder: str) -> Job:
    with TableReplayer(spark, folder, "topic_records", by="ts") as replayer:
        return job(
            spark, topic=replayer.inbox("topic_records"), output=new_scratch_path(spark)
        ).consume(replayer)


def global_count_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of each tumbling window of ten committed records across the whole log."""
    sums_df = records.compute_global_sums(load(spark, folder, "topic_records"))
    return sums_df.select("window_no", "record_key", "total", "closed_at")


def keyed_count_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of each tumbling window of ten records per key."""
    return records.compute_keyed_sums(load(spark, folder, "topic_records"))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offsets that the global sum can commit without losing pending records."""
    return records.compute_resume_offsets(load(spark, folder, "topic_records"))


def sum_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each key's input records with its forwarded sums."""
    return records.reconcile(load(spark, folder, "topic_records"))


def encode_sum_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-key sums as written to an output topic in the 32-bit wire format."""
    topic = new_scratch_path(spark)
    send_keyed_sums(spark, records=table_path(folder, "topic_records"), topic=topic)
    return FolderTopic(topic).sent(spark).drop("partition_no")


def global_sum_forwarder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global sums over windows of ten committed records, streamed across a restart."""
    return (
        _run_with_replay(GlobalSumForwarder, spark, folder)
        .read("sums")
        .select("window_no", "record_key", "total")
    )


def keyed_sum_forwarder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-key sums over windows of ten records, streamed across a restart."""
    return (
        _run_with_replay(KeyedSumForwarder, spark, folder)
        .read("sums")
        .drop("closed_at")
    )


def topic_archive_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive of decoded committed records, written across a restart."""
    return _run_with_replay(TopicArchive, spark, folder).read("records")


def broker_sum_forwarder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records published to the two output topics when both forwarders consume the same input topic."""
    with TableReplayer(spark, folder, "topic_records", by="ts") as replayer:
        topic = replayer.inbox("topic_records")
        forwarders = [
            forwarder_cls(
                spark,
                topic=topic,
                output=new_scratch_path(spark),
                group=group,
                forward_to=new_scratch_path(spark),
            )
            for group, forwarder_cls in {
                "global": GlobalSumForwarder,
                "keyed": KeyedSumForwarder,
            }.items()
        ]
        for job in forwarders:
            job.open()
        for _ in replayer:
            run_concurrently(spark, [job.drain for job in forwarders])
    global_df, keyed_df = (
        FolderTopic(job.forward_to).sent(spark).withColumn("sums", lit(job.group))
        for job in forwarders
    )
    decoded_total = decode_int32("wire_value").alias("total")
    return global_df.unionByName(keyed_df).select(
        "sums", "record_key", "window_no", decoded_total, "wrapped"
    )
