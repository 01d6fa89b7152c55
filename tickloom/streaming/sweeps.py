"""Streaming jobs that run a liveness sweep over a heartbeat stream at every tick.

All gateways share one clock, so idle gateways are checked too. Only heartbeats that can still
affect an unprocessed tick are kept in state between batches.
"""

import time
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.analytics.nodes import extract_registry_events
from tickloom.functions.clock import (
    ALLOWED_LATENESS,
    to_interval_string,
    exceeds_duration,
    to_micros,
)
from tickloom.operators.admission import (
    DEFAULT_CAPACITY,
    admit_heartbeats,
    timeline_ordering,
)
from tickloom.operators.liveness import (
    HEARTBEAT_COLUMNS,
    HEARTBEAT_ORDER,
    NODE_KEY,
    NODE_ORDERING,
    LivenessSweep,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import previous_row
from tickloom.sinks.journal import Entry
from tickloom.streaming.progress import extract_new_records, advance_mark
from tickloom.streaming.registry import HeartbeatJob


@dataclass(kw_only=True)
class _SweepJob(HeartbeatJob):
    """Base job with two high-water marks: ``swept`` (last published tick) and ``heard`` (latest heartbeat period)."""

    period: timedelta = LivenessSweep().period
    max_missed: int = LivenessSweep().max_missed

    tracked: ClassVar[Ordering] = NODE_ORDERING
    only_alive: ClassVar[bool | None] = None

    def __post_init__(self):
        self.sweep = LivenessSweep(self.period, self.max_missed)

    @abstractmethod
    def publish(self, ticks_df: DataFrame, entry: Entry) -> None:
        """Write the newly finalized ticks."""

    def end(self, entry: Entry) -> None:
        if entry.marks["heard"] is not None:
            self._advance(
                entry.before.read("beats"),
                self.tracked,
                entry.marks["heard"] + 1,
                entry,
            )

    def _period_of(self, ts_micros: int | None) -> int | None:
        return None if ts_micros is None else ts_micros // to_micros(self.period)

    def _advance(
        self,
        heartbeats_df: DataFrame,
        ordering: Ordering,
        end_tick: int | None,
        entry: Entry,
    ) -> None:
        """Publish ticks through ``end_tick`` and keep the heartbeats later ticks need in the ``beats`` state table."""
        spans_df = entry.cache(self.sweep.spans(heartbeats_df, ordering))
        last_published_tick = entry.marks.get("swept")
        end_tick = advance_mark(entry, "swept", end_tick) or 0
        self.publish(
            self.sweep.ticks(spans_df, end_tick, last_published_tick, self.only_alive),
            entry,
        )
        open_spans_df = spans_df.filter(
            f"next_period IS NULL OR next_period > {end_tick}"
        )
        if self.only_alive:
            open_spans_df = open_spans_df.filter(self.sweep.death() > end_tick + 1)
        entry.carry("beats", open_spans_df.select(*heartbeats_df.columns))


@dataclass(kw_only=True)
class TopologyPublisher(_SweepJob):
    """Append each tick's live node-to-parent ``edges``. Heartbeats must arrive in event-time order."""

    only_alive = True

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        new_records = extract_new_records(batch_df, entry, "beat_id")
        latest_period = advance_mark(
            entry, "heard", self._period_of(new_records.latest)
        )
        heartbeats_df = entry.with_stored(
            "beats", new_records.rows.select(*HEARTBEAT_COLUMNS)
        )
        self._advance(
            heartbeats_df,
            self.tracked.balanced_on(batch_df, new_records.size),
            latest_period,
            entry,
        )

    def publish(self, ticks_df: DataFrame, entry: Entry) -> None:
        entry.append("edges", ticks_df.select("gateway", "tick", "node", "parent"))


@dataclass(kw_only=True)
class MissingNodeMonitor(_SweepJob):
    """Append each tick's dead nodes to ``missing``. Heartbeats must arrive in ingestion order.

    A tick is finalized once the watermark (latest ingestion time minus ``lateness``) reaches it.
    Heartbeats delayed by more than ``lateness`` go to the ``late`` table.
    """

    lateness: timedelta = ALLOWED_LATENESS

    arrival, only_alive = "landed_at", False

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        is_late = exceeds_duration("ts", "landed_at", self.lateness)
        row_count, watermark, max_ts = batch_df.agg(
            count("*"),
            unix_micros(F.max("landed_at")) - to_micros(self.lateness),
            unix_micros(F.max(when(~is_late, col("ts")))),
        ).first()
        watermark_period = advance_mark(entry, "settled", self._period_of(watermark))
        latest_period = advance_mark(entry, "heard", self._period_of(max_ts))
        entry.append("late", batch_df.filter(is_late).distinct())
        heartbeats_df = entry.with_stored(
            "beats", batch_df.filter(~is_late).select(*NODE_KEY, *HEARTBEAT_ORDER)
        )
        end_tick = (
            None if latest_period is None else min(watermark_period, latest_period + 1)
        )
        self._advance(
            heartbeats_df,
            self.tracked.balanced_on(batch_df, row_count),
            end_tick,
            entry,
        )

    def publish(self, ticks_df: DataFrame, entry: Entry) -> None:
        entry.append("missing", ticks_df.select(*NODE_KEY, "tick", "missed"))


@dataclass(kw_only=True)
class GatewayMonitor(_SweepJob):
    """Maintain a registry of ``capacity`` slots per gateway. Heartbeats must arrive in event-time order.

    Registrations, replacements, rejections and parent updates are appended to ``log``. At every tick,
    each occupied slot is written to either ``live`` or ``missing``.
    """

    capacity: int = DEFAULT_CAPACITY

    tracked = Ordering(("gateway", "slot"), HEARTBEAT_ORDER)

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        new_records = extract_new_records(batch_df, entry, "beat_id")
        heartbeats_df = entry.with_stored(
            "beats",
            new_records.rows.selectExpr(*HEARTBEAT_COLUMNS, "int(NULL) AS slot"),
        )
        decisions_df = admit_heartbeats(
            heartbeats_df.withColumnRenamed("slot", "held_slot"),
            timeline_ordering(batch_df, new_records.size),
            self.capacity,
            self.sweep,
            before=previous_row("parent"),
        )
        entry.cache(decisions_df)
        entry.append(
            "log", extract_registry_events(decisions_df.filter("held_slot IS NULL"))
        )

        admitted_df = decisions_df.filter("slot IS NOT NULL").select(
            *HEARTBEAT_COLUMNS, "slot"
        )
        latest_period = advance_mark(
            entry, "heard", self._period_of(new_records.latest)
        )
        self._advance(admitted_df, self.tracked, latest_period, entry)

    def publish(self, ticks_df: DataFrame, entry: Entry) -> None:
        slots_df = ticks_df.select(
            "gateway", "tick", "slot", "node", "parent", "missed", "alive"
        )
        entry.split(
            slots_df,
            expr("if(alive, 'live', 'missing')"),
            dict.fromkeys(("live", "missing"), slots_df.columns),
        )

    def slots(self) -> DataFrame:
        """Return one row per occupied slot for every tick published so far."""
        snapshot = self.journal.snapshot()
        return snapshot.read("live").unionByName(snapshot.read("missing"))


@dataclass(kw_only=True)
class WallClockMonitor(HeartbeatJob):
    """Check liveness every ``period`` of processing time, so ``alerts`` still fire if the whole feed stops.

    ``missed`` is the number of full periods elapsed on ``clock`` since this job last read a heartbeat from
    the node. An alert fires whenever that count has increased and is at least ``max_missed``, so rapid
    batches and restarts raise no spurious alerts, and the count stays accurate after a stall.
    """

    period: timedelta = LivenessSweep().period
    max_missed: int = LivenessSweep().max_missed
    clock: Callable[[], float] = time.time

    def source(self) -> DataFrame:
        # Spark only runs a micro-batch when a source has new rows; the rate source always does.
        rate_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return (
            super()
            .source()
            .unionByName(rate_df.select("value"), allowMissingColumns=True)
        )

    def start(self, **trigger) -> StreamingQuery:
        return super().start(
            **(trigger or {"processingTime": to_interval_string(self.period)})
        )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        sweep_no = entry.marks["sweep_no"] = entry.marks.get("sweep_no", 0) + 1
        previous_sweep_ts = entry.marks.get("swept_at")
        sweep_ts = advance_mark(entry, "swept_at", round(self.clock() * 1e6))
        heartbeats_df = batch_df.filter("node IS NOT NULL").selectExpr(
            *NODE_KEY, "ts AS last_seen", f"{sweep_ts}L AS heard_at"
        )
        nodes = entry.with_stored("nodes", heartbeats_df).groupBy(*NODE_KEY)
        nodes = entry.cache(
            nodes.agg(
                F.max("last_seen").alias("last_seen"),
                F.max("heard_at").alias("heard_at"),
            )
        )
        entry.carry("nodes", nodes)
        missed_expr, previous_missed_expr = (
            f"({ts_micros}L - heard_at) div {to_micros(self.period)}"
            for ts_micros in (sweep_ts, previous_sweep_ts or 0)
        )
        alerts_df = nodes.filter(
            f"{missed_expr} >= greatest({self.max_missed}, {previous_missed_expr} + 1)"
        )
        alerts_df = alerts_df.selectExpr(
            *NODE_KEY,
            f"{sweep_no}L AS sweep_no",
            f"{missed_expr} AS missed",
            "last_seen",
        )
        entry.append(
            "alerts", alerts_df.withColumn("swept_at", timestamp_micros(lit(sweep_ts)))
        )
