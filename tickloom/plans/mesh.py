"""Queries over ``heartbeats`` and ``node_registry``."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import nodes, topology
from tickloom.jobs.nodes import score_death_risk
from tickloom.session import new_scratch_path
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import load, table_path
from tickloom.streaming.registry import (
    HeartbeatIngest,
    ParentChangeFeed,
    ParentHistory,
    RegistryUpsert,
)
from tickloom.streaming.sweeps import (
    GatewayMonitor,
    MissingNodeMonitor,
    TopologyPublisher,
    WallClockMonitor,
)


def _load_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "heartbeats")


def _run_with_replay[Job](
    job: type[Job],
    spark: SparkSession,
    folder: str,
    by: str,
    parts: int = 2,
    **settings,
) -> Job:
    with TableReplayer(spark, folder, "heartbeats", by=by, parts=parts) as replayer:
        return job(
            spark,
            heartbeats=replayer.inbox("heartbeats"),
            output=new_scratch_path(spark),
            **settings,
        ).consume(replayer)


def latest_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's most recently reported parent."""
    return nodes.get_latest_parent(_load_heartbeats(spark, folder))


def parent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each heartbeat as a registration, a parent update or no change."""
    return nodes.detect_parent_changes(_load_heartbeats(spark, folder))


def node_liveness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's liveness status at every one-minute sweep."""
    return nodes.compute_liveness(_load_heartbeats(spark, folder))


def missing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes that have missed three or more heartbeat periods at each sweep."""
    return nodes.find_missing_nodes(_load_heartbeats(spark, folder))


def live_topology(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live node-to-parent edges at each sweep."""
    return nodes.build_live_topology(_load_heartbeats(spark, folder))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's outages, with the times it was declared dead and recovered."""
    return nodes.find_outage_episodes(_load_heartbeats(spark, folder))


def node_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return uptime, outage and parent change metrics for each node."""
    return nodes.compute_availability(_load_heartbeats(spark, folder))


def approx_heartbeat_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the gaps between heartbeats for each gateway."""
    return nodes.compute_gap_quantiles(_load_heartbeats(spark, folder))


def admit_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the admission decision for each heartbeat, using a ten-slot registry per gateway."""
    return nodes.compute_admissions(_load_heartbeats(spark, folder))


def gateway_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registrations, replacements, rejections and parent updates of each gateway's ten-slot registry."""
    return nodes.build_registry_log(_load_heartbeats(spark, folder))


def gateway_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report rejections and evictions for registry capacities of 10, 20 and 50 slots."""
    return nodes.build_capacity_report(_load_heartbeats(spark, folder))


def orphaned_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live nodes without a live parent at each sweep."""
    return topology.find_orphaned_nodes(_load_heartbeats(spark, folder))


def route_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's latest route to its gateway."""
    return topology.compute_route_depths(_load_heartbeats(spark, folder))


def relay_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of nodes that route through each node."""
    return topology.compute_relay_load(_load_heartbeats(spark, folder))


def routing_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routing loops among live nodes at each sweep."""
    return topology.find_routing_loops(_load_heartbeats(spark, folder))


def reachability_by_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of nodes in each mesh that can reach their gateway at each minute."""
    return topology.compute_reachability(_load_heartbeats(spark, folder))


def node_death_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a reporting node is declared dead within five minutes, on held-out ticks."""
    return score_death_risk(
        spark,
        heartbeats=table_path(folder, "heartbeats"),
        output=new_scratch_path(spark),
    ).read("risks")


def heartbeat_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the deduplicated hourly table per gateway after all uploads are ingested."""
    return _run_with_replay(HeartbeatIngest, spark, folder, "landed_at").summary()


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node registry after upserting the full heartbeat stream."""
    return _run_with_replay(
        RegistryUpsert,
        spark,
        folder,
        "landed_at",
        registry=table_path(folder, "node_registry"),
    ).nodes()


def parent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's parent history with validity intervals (SCD Type 2), built from three incremental loads."""
    return _run_with_replay(ParentHistory, spark, folder, "landed_at", parts=3).read(
        "spells"
    )


def stream_parent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed of registrations and parent updates, written across a restart."""
    return _run_with_replay(ParentChangeFeed, spark, folder, "ts").read("changes")


def stream_missing_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead nodes at each sweep of the out-of-order stream, with ten minutes of allowed lateness."""
    return _run_with_replay(MissingNodeMonitor, spark, folder, "landed_at").read(
        "missing"
    )


def stream_live_topology(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots of live edges that the streaming job publishes after each sweep."""
    return _run_with_replay(TopologyPublisher, spark, folder, "ts").read("edges")


def gateway_node_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occupied slots of each gateway's registry at every sweep of the stream."""
    return _run_with_replay(GatewayMonitor, spark, folder, "ts").slots()


def wall_clock_missing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first alerts raised after all heartbeats stop. Uses a one-second period to avoid waiting minutes."""
    period = timedelta(seconds=1)
    with TableReplayer(
        spark, folder, "heartbeats", by="landed_at", parts=1
    ) as replayer:
        monitor = WallClockMonitor(
            spark,
            heartbeats=replayer.inbox("heartbeats"),
            output=new_scratch_path(spark),
            period=period,
        )
        for _ in replayer:
            monitor.drain()
        timeout_at = (
            monitor.journal.snapshot().marks["swept_at"] / 1e6
            + monitor.max_missed * period.total_seconds()
        )
        time.sleep(max(timeout_at - time.time(), 0))
        monitor.drain()
    return monitor.read("alerts").drop("swept_at")
