"""Streaming jobs that consume a topic of keyed integer records. A ``topic`` is a directory or a ``kafka://`` URL."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickloom.analytics.records import (
    PER_KEY,
    GLOBAL_ORDERING,
    WINDOW_SIZE,
    decode_amounts,
    get_completed_sums,
    decode_records,
    encode_sums,
)
from tickloom.functions.clock import HOUR, build_time_range_filter, period_no
from tickloom.functions.wire import value_status
from tickloom.operators.count_windows import sum_count_windows, window_progress
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.ordering import Ordering
from tickloom.sinks.journal import Entry
from tickloom.sources.topics import open_topic
from tickloom.streaming.job import RowStreamJob
from tickloom.streaming.progress import advance_mark, make_entry_filter_since


@dataclass(kw_only=True)
class _SumForwarder(RowStreamJob):
    """Base job that commits ``sums``, ``rejects``, ``pending`` windows and consumer ``positions`` atomically.

    Progress is tracked per consumer ``group``. If ``forward_to`` is set, sums are also published to that
    topic with at-least-once delivery; ``window_no`` identifies duplicates. Records behind their partition's
    position, whether redelivered or previously unseen, are written to the ``out_of_order`` table.
    """

    topic: str
    group: str = "default"
    forward_to: str | None = None
    size: int = WINDOW_SIZE

    ordering: ClassVar[Ordering]
    from_start: ClassVar[bool]
    committed_only: ClassVar[bool]

    @property
    def root(self) -> str:
        return f"{self.output}/group-{self.group}"

    def source(self) -> DataFrame:
        return open_topic(self.topic).subscribe(
            self.spark, self.from_start, self.committed_only
        )

    def begin(self, entry: Entry) -> None:
        if not self.from_start:
            start_positions_df = _compute_partition_positions(
                open_topic(self.topic).backlog(self.spark), entry
            )
            entry.carry(
                "positions",
                start_positions_df.withColumn("skipped_offset", col("high_offset")),
            )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        new_records_df = _consume_new_records(batch_df, entry)
        partition_cols = self.ordering.by
        pending_df = (
            entry.before.read("pending") if "pending" in entry.before.tables else None
        )
        windows_df = sum_count_windows(
            decode_amounts(new_records_df, *partition_cols),
            "amount",
            self.ordering.balanced_on(batch_df),
            self.size,
            pending_df,
        )
        sums_df = get_completed_sums(entry.cache(windows_df))
        entry.append("sums", sums_df)
        entry.append(
            "rejects",
            new_records_df.filter(
                value_status("record_value") == "malformed"
            ).distinct(),
        )
        entry.carry("pending", window_progress(windows_df, partition_cols, self.size))
        if self.forward_to:
            self.forward(encode_sums(sums_df), self.forward_to, entry)


def _consume_new_records(records_df: DataFrame, entry: Entry) -> DataFrame:
    """Advance each partition's position past ``records_df`` and return the records not yet consumed.

    A record is new if either its timestamp or its offset is past all previous ones in its partition, so
    the source may deliver records in either timestamp order or offset order.
    """
    entry.carry("positions", _compute_partition_positions(records_df, entry))
    if "positions" not in entry.before.tables:
        return records_df
    joined_df = records_df.join(
        broadcast_if_small(entry.before.read("positions")), "partition_no", "left"
    )
    is_new = F.expr(
        "last IS NULL OR struct(ts, offset_no) > last OR offset_no > high_offset"
    )
    is_consumed_or_skipped = F.expr(
        "offset_no IN (last.offset_no, high_offset) OR (offset_no <= skipped_offset) IS TRUE"
    )
    out_of_order_df = joined_df.filter(~is_new & ~is_consumed_or_skipped).select(
        *records_df.columns
    )
    if out_of_order_df.count():
        entry.append("out_of_order", out_of_order_df)
    return joined_df.filter(is_new).select(*records_df.columns)


def _compute_partition_positions(records_df: DataFrame, entry: Entry) -> DataFrame:
    """Return each partition's ``last`` record, ``high_offset`` and ``skipped_offset`` (last offset skipped at start)."""
    position_exprs = {
        "last": "struct(ts, offset_no)",
        "high_offset": "offset_no",
        "skipped_offset": "bigint(NULL)",
    }
    positions_df = records_df.selectExpr(
        "partition_no", *(f"{expr} AS {name}" for name, expr in position_exprs.items())
    )
    return (
        entry.with_stored("positions", positions_df)
        .groupBy("partition_no")
        .agg(*(F.max(name).alias(name) for name in position_exprs))
    )


class GlobalSumForwarder(_SumForwarder):
    """Sum every ``size`` committed records across a topic, exactly once, starting from the earliest offset."""

    ordering, from_start, committed_only = GLOBAL_ORDERING, True, True


class KeyedSumForwarder(_SumForwarder):
    """Sum every ``size`` records per key. A new consumer group starts after the topic's latest record."""

    ordering, from_start, committed_only = PER_KEY, False, False


@dataclass(kw_only=True)
class TopicArchive(RowStreamJob):
    """Decode and deduplicate a topic's committed records into the ``records`` table, in any arrival order.

    A record above its partition's highest offset is always new. The rest are checked against the stored
    records, scanning only the time ranges around their timestamps.
    """

    topic: str

    def source(self) -> DataFrame:
        return open_topic(self.topic).subscribe(
            self.spark, from_start=True, committed_only=True
        )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        records_df = decode_records(batch_df)
        if "high_offsets" in entry.before.tables:
            high_offsets_df = broadcast_if_small(entry.before.read("high_offsets"))
            possible_duplicates_df = batch_df.join(
                high_offsets_df, "partition_no"
            ).filter("offset_no <= high_offset")
            hourly_bounds_df = possible_duplicates_df.groupBy(
                period_no("ts", HOUR)
            ).agg(unix_micros(F.min("ts")), unix_micros(F.max("ts")))
            if time_ranges := [
                (start, end) for _, start, end in hourly_bounds_df.collect()
            ]:
                stored_df = entry.before.read(
                    "records", as_long_as=make_entry_filter_since(min(time_ranges)[0])
                )
                records_df = records_df.join(
                    stored_df.filter(build_time_range_filter("ts", time_ranges)),
                    ["partition_no", "offset_no"],
                    "left_anti",
                )
        entry.append("records", records_df)
        advance_mark(
            entry, "latest_ts", batch_df.selectExpr("unix_micros(max(ts))").first()[0]
        )
        offsets_df = entry.with_stored(
            "high_offsets",
            batch_df.selectExpr("partition_no", "offset_no AS high_offset"),
        )
        entry.carry(
            "high_offsets",
            offsets_df.groupBy("partition_no").agg(
                F.max("high_offset").alias("high_offset")
            ),
        )
