"""Graph traversal over parent links: routes to the gateway, cycle detection and descendant counts.

A *mesh* is the set of ``(node, parent)`` rows with the same values in the ``scope`` columns, such
as the gateway or the gateway and a tick. Meshes known to be small are traversed within one task,
after a single shuffle. Meshes of large gateways are traversed by pointer doubling with self-joins,
so there is no limit on the size or depth of a mesh.
"""

from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)

from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.ordering import min_slice_rows
from tickloom.operators.routing import by_joins, in_task
from tickloom.session import materialize


def find_large_gateways(nodes: DataFrame) -> DataFrame:
    """Return the gateways with too many nodes for one task, given any table with ``gateway`` and ``node``."""
    node_counts = nodes.groupBy("gateway").agg(
        approx_count_distinct("node", rsd=0.2).alias("nodes")
    )
    return node_counts.filter(col("nodes") > min_slice_rows(nodes.sparkSession)).select(
        "gateway"
    )


def routes(
    edges: DataFrame, scope: Sequence[str], large: DataFrame, with_route: bool = False
) -> DataFrame:
    """Return each node's ``status``: ``rooted`` at the gateway, leading into a ``loop``, or ``broken``.

    Rooted nodes also get ``hops`` and, if ``with_route`` is set, the ``route`` from their parent to the gateway.
    """
    return _traverse_meshes(
        edges, scope, large, lambda backend, df: backend.routes(df, scope, with_route)
    )


def loops(edges: DataFrame, scope: Sequence[str], large: DataFrame) -> DataFrame:
    """Return each cycle's lowest address as ``first_node``, its ``members`` starting there, and ``loop_size``."""
    members = _traverse_meshes(
        edges, scope, large, lambda backend, df: backend.loop_members(df, scope)
    )
    sorted_members = sort_array(collect_list(struct("to_first", "node")), asc=False)[
        "node"
    ]
    return members.groupBy(*scope, "first_node").agg(
        sorted_members.alias("members"), expr("int(count(*)) AS loop_size")
    )


def descendants(edges: DataFrame, scope: Sequence[str], large: DataFrame) -> DataFrame:
    """Count, for each node, the other nodes whose path reaches it. Paths end at the gateway's address."""
    truncated_edges = edges.withColumn("parent", expr("nullif(parent, gateway)"))
    descendant_counts = _traverse_meshes(
        truncated_edges,
        scope,
        large,
        lambda backend, df: backend.descendants(df, scope),
    )
    if edges.filter("node = gateway").isEmpty():
        return descendant_counts
    # A gateway that also reports as a node has all other rooted nodes as descendants.
    rooted_counts = (
        routes(edges, scope, large)
        .filter("status = 'rooted' AND node != gateway")
        .groupBy(*scope)
        .count()
    )
    joined_df = descendant_counts.join(
        rooted_counts.withColumn("node", col("gateway")), [*scope, "node"], "left"
    )
    return joined_df.selectExpr(
        *scope, "node", "coalesce(count, descendants) AS descendants"
    )


def _traverse_meshes(
    edges: DataFrame,
    scope: Sequence[str],
    large: DataFrame,
    traverse: Callable[[ModuleType, DataFrame], DataFrame],
) -> DataFrame:
    edges = edges.select(*scope, "node", "parent")
    if large.isEmpty():
        return traverse(in_task, edges)
    edges = materialize(edges)
    large = broadcast_if_small(materialize(large))
    small_mesh_results = traverse(in_task, edges.join(large, "gateway", "left_anti"))
    return small_mesh_results.unionByName(
        traverse(by_joins, materialize(edges.join(large, "gateway", "left_semi")))
    )
