"""Mesh topology per gateway, derived from the parents that nodes report in their heartbeats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tickloom.analytics.nodes import build_live_topology
from tickloom.functions.clock import exceeds_duration, period_no, period_start
from tickloom.operators import routing
from tickloom.operators.liveness import (
    HEARTBEAT_COLUMNS,
    HEARTBEAT_ORDER,
    NODE_KEY,
    LivenessSweep,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import last_row
from tickloom.operators.running import as_of_join
from tickloom.operators.ticks import closing_tick, explode_range
from tickloom.session import materialize

_MESH_KEYS = ("gateway",)
_MESH_TICK_KEYS = ("gateway", "tick")
_PER_PARENT = Ordering(("gateway", "parent"), ("ts", "is_report", "node"), copies=True)


def _get_latest_edges(heartbeats: DataFrame) -> DataFrame:
    return materialize(
        last_row(
            heartbeats.select(*HEARTBEAT_COLUMNS), HEARTBEAT_ORDER, NODE_KEY
        ).select(*NODE_KEY, "parent")
    )


def compute_route_depths(heartbeats: DataFrame) -> DataFrame:
    """Return each node's route to its gateway in the latest topology, or the reason it is unreachable."""
    edges = _get_latest_edges(heartbeats)
    return routing.routes(
        edges, _MESH_KEYS, routing.find_large_gateways(edges), with_route=True
    )


def compute_relay_load(heartbeats: DataFrame) -> DataFrame:
    """Count each node's direct ``children`` and total ``descendants`` in the latest topology."""
    edges = _get_latest_edges(heartbeats)
    child_counts = (
        edges.filter("parent != node")
        .groupBy("gateway", col("parent").alias("node"))
        .count()
    )
    return (
        routing.descendants(edges, _MESH_KEYS, routing.find_large_gateways(edges))
        .join(child_counts, list(NODE_KEY), "left")
        .selectExpr(*NODE_KEY, "zeroifnull(count) AS children", "descendants")
    )


def find_routing_loops(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Find the cycles among each gateway's live nodes at every tick."""
    return routing.loops(
        build_live_topology(heartbeats, sweep),
        _MESH_TICK_KEYS,
        routing.find_large_gateways(heartbeats),
    )


def compute_reachability(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Per gateway and tick, count the live nodes and those that can reach the gateway through live nodes."""
    counts = (
        routing.routes(
            build_live_topology(heartbeats, sweep),
            _MESH_TICK_KEYS,
            routing.find_large_gateways(heartbeats),
        )
        .groupBy(*_MESH_TICK_KEYS)
        .agg(
            count("*").alias("live"),
            count("hops").alias("connected"),
            F.max("hops").alias("max_hops"),
        )
    )
    gateways = heartbeats.groupBy("gateway").agg(
        (period_no(F.min("ts"), sweep.period) + 1).alias("first_tick")
    )
    gateway_ticks = explode_range(
        gateways,
        "tick_no",
        col("first_tick"),
        lit(closing_tick(heartbeats, sweep.period)),
    )
    return (
        gateway_ticks.select(
            "gateway", period_start("tick_no", sweep.period).alias("tick")
        )
        .join(counts, list(_MESH_TICK_KEYS), "left")
        .selectExpr(
            *_MESH_TICK_KEYS,
            "zeroifnull(live) AS live_nodes",
            "zeroifnull(connected) AS connected_nodes",
            "max_hops",
        )
    )


def find_orphaned_nodes(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """At every tick, find the live nodes whose parent is null, dead or has never sent a heartbeat."""
    # As-of join each node to its parent's latest heartbeat strictly before the tick.
    parent_heartbeats = heartbeats.selectExpr(
        "gateway", "node AS parent", "ts", "true AS is_report"
    )
    edges = build_live_topology(heartbeats, sweep).selectExpr(
        "gateway", "parent", "tick AS ts", "false AS is_report", "node"
    )
    approx_edges = heartbeats.withColumn("is_report", lit(False))
    ordering = _PER_PARENT.balanced_on(
        approx_edges.unionByName(parent_heartbeats, allowMissingColumns=True)
    )
    reason = "CASE WHEN parent IS NULL THEN 'no_parent' WHEN heard IS NULL THEN 'unknown_parent' ELSE 'dead_parent' END"
    return (
        as_of_join(
            edges.filter("NOT parent <=> gateway"), parent_heartbeats, ordering, "heard"
        )
        .filter(
            isnull("heard")
            | exceeds_duration("heard.ts", "ts", sweep.max_missed * sweep.period)
        )
        .selectExpr("gateway", "ts AS tick", "node", "parent", f"{reason} AS reason")
    )
