"""Streaming jobs that maintain the heartbeat, node registry and parent history tables."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tickloom.analytics import nodes
from tickloom.functions.clock import (
    ALLOWED_LATENESS,
    HOUR,
    floor_time,
    exceeds_duration,
)
from tickloom.operators.liveness import (
    HEARTBEAT_COLUMNS,
    HEARTBEAT_ORDER,
    NODE_KEY,
    NODE_ORDERING,
)
from tickloom.operators.ranking import last_row
from tickloom.sinks.hourly import HourlyPartitionedTable
from tickloom.sinks.journal import Entry
from tickloom.sources.tables import SCHEMAS, read_stream, read_table
from tickloom.streaming.job import RowStreamJob
from tickloom.streaming.progress import (
    extract_new_records,
    advance_mark,
    make_entry_filter_since,
)

REQUIRED_COLUMNS = ("beat_id", "gateway", "node", "ts", "landed_at")

_SPELLS_SCHEMA = (
    "gateway string, node string, spell_no bigint, parent string, "
    "valid_from timestamp, valid_to timestamp, beats bigint"
)


@dataclass(kw_only=True)
class HeartbeatJob(RowStreamJob):
    """Base job that streams heartbeat files from the ``heartbeats`` directory."""

    heartbeats: str

    def source(self) -> DataFrame:
        return read_stream(self.spark, self.heartbeats, "heartbeats")


@dataclass(kw_only=True)
class HeartbeatIngest(HeartbeatJob):
    """Deduplicate heartbeats into a table partitioned by event hour, regardless of how late they arrive.

    A batch that is missing a required column fails before any of its rows are written.
    """

    lateness: timedelta = ALLOWED_LATENESS

    arrival = "landed_at"

    @cached_property
    def table(self) -> HourlyPartitionedTable:
        return HourlyPartitionedTable(
            self.spark,
            f"{self.output}/heartbeats",
            SCHEMAS["heartbeats"],
            key="beat_id",
        )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        self.table.insert_new(batch_df, REQUIRED_COLUMNS)

    def summary(self) -> DataFrame:
        """Summarize the stored heartbeats by gateway and hour."""
        return (
            self.table.read()
            .groupBy("gateway", floor_time("ts", HOUR).alias("hour_start"))
            .agg(
                F.expr("count(*) AS beats"),
                F.expr("count(DISTINCT node) AS nodes"),
                F.expr("count_if(parent IS NULL) AS without_parent"),
                count_if(exceeds_duration("ts", "landed_at", self.lateness)).alias(
                    "late_beats"
                ),
            )
        )


@dataclass(kw_only=True)
class RegistryUpsert(HeartbeatJob):
    """Upsert unordered heartbeats into a copy of the stored ``registry``, keeping the latest report per node."""

    registry: str

    def begin(self, entry: Entry) -> None:
        # Registry rows have a null beat_id, so a heartbeat with the same timestamp takes precedence.
        registry_df = read_table(
            self.spark, self.registry, "node_registry"
        ).withColumnRenamed("last_seen", "ts")
        _upsert_node_reports(
            registry_df.selectExpr("*", "bigint(NULL) AS beat_id", "true AS listed"),
            entry,
        )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        _upsert_node_reports(batch_df.withColumn("listed", lit(False)), entry)

    def nodes(self) -> DataFrame:
        """Return the current registry with each node's ``outcome``: inserted, updated or kept."""
        outcome_expr = "CASE WHEN NOT listed THEN 'inserted' WHEN beat_id IS NULL THEN 'kept' ELSE 'updated' END"
        return self.read("nodes").selectExpr(
            *NODE_KEY, "parent", "ts AS last_seen", f"{outcome_expr} AS outcome"
        )


def _upsert_node_reports(reports_df: DataFrame, entry: Entry) -> None:
    report_cols = (*HEARTBEAT_ORDER, "parent")
    merge_exprs = {
        name: f"max(struct({', '.join(report_cols)})).{name}" for name in report_cols
    } | {"listed": "bool_or(listed)"}
    latest_df = reports_df.groupBy(*NODE_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in merge_exprs.items())
    )
    entry.upsert("nodes", latest_df, key=NODE_KEY, aggregates=merge_exprs)


@dataclass(kw_only=True)
class ParentChangeFeed(HeartbeatJob):
    """Append registrations and parent updates to ``changes``. Heartbeats must arrive in event-time order."""

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        new_records = extract_new_records(batch_df, entry, "beat_id")
        heartbeats_df = entry.with_stored(
            "last_beats", new_records.rows.select(*HEARTBEAT_COLUMNS)
        )
        classified_df = nodes.detect_parent_changes(
            heartbeats_df, NODE_ORDERING.balanced_on(batch_df, new_records.size)
        )
        entry.append(
            "changes",
            classified_df.filter(new_records.condition).filter("kind != 'unchanged'"),
        )
        entry.carry("last_beats", last_row(heartbeats_df, HEARTBEAT_ORDER, NODE_KEY))


@dataclass(kw_only=True)
class ParentHistory(HeartbeatJob):
    """Maintain ``spells``, the validity intervals (SCD Type 2) of each node's parent, from unordered heartbeats.

    A late heartbeat can split an interval, so the heartbeats are stored too. For each node in a batch,
    the stored heartbeats are replayed from that node's earliest new timestamp, and only the intervals
    that extend to or past it are rewritten. ``open_spells`` holds each node's current interval.
    """

    arrival = "landed_at"

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        incoming_df = batch_df.select(*HEARTBEAT_COLUMNS)
        min_ts, max_ts = batch_df.selectExpr(
            "unix_micros(min(ts))", "unix_micros(max(ts))"
        ).first()
        advance_mark(entry, "latest_ts", max_ts)
        affected_nodes_df = entry.cache(
            batch_df.groupBy(*NODE_KEY).agg(F.min("ts").alias("since"))
        )
        entry_filter = make_entry_filter_since(min_ts)
        stored_df = entry.before.read("beats", incoming_df.schema, entry_filter).join(
            affected_nodes_df, list(NODE_KEY)
        )
        replayed_df = entry.cache(
            stored_df.filter("ts >= since").select(*HEARTBEAT_COLUMNS)
        )
        entry.append(
            "beats", incoming_df.distinct().join(replayed_df, "beat_id", "left_anti")
        )

        closed_df = entry.before.read(
            "spells", _SPELLS_SCHEMA, entry_filter, replayed_df.select(*NODE_KEY)
        ).filter("valid_to IS NOT NULL")
        open_df = entry.before.read(
            "open_spells", _SPELLS_SCHEMA, matching=affected_nodes_df.select(*NODE_KEY)
        )
        affected_intervals_df = (
            closed_df.unionByName(open_df)
            .join(affected_nodes_df, list(NODE_KEY))
            .filter("valid_to IS NULL OR valid_to >= since")
        )
        rebuilt_df = entry.cache(
            nodes.build_parent_intervals(
                incoming_df.unionByName(replayed_df),
                _get_initial_spells(affected_intervals_df, replayed_df),
            )
        )
        # A new heartbeat never reduces a node's interval count, so no deletes are needed.
        entry.upsert(
            "spells", rebuilt_df, key=(*NODE_KEY, "spell_no"), ever_growing=True
        )
        entry.upsert("open_spells", rebuilt_df.filter("valid_to IS NULL"), key=NODE_KEY)


def _get_initial_spells(
    affected_intervals_df: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    """Return each node's interval that was open at ``since``, with ``beats`` excluding replayed heartbeats."""
    prior_interval = F.expr(
        "if(valid_from < since, struct(valid_from, spell_no, parent), NULL)"
    )
    return (
        affected_intervals_df.select(*NODE_KEY, "beats", prior_interval.alias("head"))
        .unionByName(
            replayed_df.selectExpr(*NODE_KEY, "-1L AS beats"), allowMissingColumns=True
        )
        .groupBy(*NODE_KEY)
        .agg(F.max("head").alias("head"), F.sum("beats").alias("beats"))
        .filter("head IS NOT NULL")
        .select(*NODE_KEY, "head.*", "beats")
    )
