"""Distributed traversal of meshes of any size, using pointer doubling with self-joins.

Each node stores the address of an ancestor in ``ahead``. Joining to that ancestor's row doubles
the distance covered, so a mesh of depth ``d`` takes about ``log2(d)`` joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tickloom.operators.joins import salted_lookup
from tickloom.session import materialize_measuring, release


def routes(edges: DataFrame, scope: Sequence[str], with_route: bool) -> DataFrame:
    """Return each node's ``status`` and, for rooted nodes, ``hops`` and optionally ``route``."""
    walks = edges.selectExpr(
        *scope,
        "node",
        "parent AS ahead",
        "CASE WHEN parent = gateway THEN 'rooted' WHEN parent IS NULL THEN 'broken' END AS status",
        "1L AS hops",
        *(["array(parent) AS route"] if with_route else []),
    )
    finished = walks.filter("status IS NOT NULL")
    active = walks.filter("status IS NULL")
    while True:
        next_walks = _join_next_node(
            active, finished.unionByName(active), scope, "left"
        ).selectExpr(
            *scope,
            "node",
            "far.ahead",
            "if(far IS NULL, 'broken', far.status) AS status",
            "hops + far.hops AS hops",
            *(["concat(route, far.route) AS route"] if with_route else []),
        )
        next_walks, metrics = materialize_measuring(
            next_walks, walks=count("*"), ended=count("status")
        )
        finished = finished.unionByName(next_walks.filter("status IS NOT NULL"))
        active = next_walks.filter("status IS NULL")
        # Finite walks exist at every length up to the maximum, so if none finishes in an iteration, none will later.
        if metrics["ended"] in (0, metrics["walks"]):
            break
    return finished.unionByName(active).selectExpr(
        *scope,
        "node",
        "coalesce(status, 'loop') AS status",
        "if(status = 'rooted', int(hops), NULL) AS hops",
        *(["if(status = 'rooted', route, NULL) AS route"] if with_route else []),
    )


def loop_members(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the nodes on cycles, with the cycle's ``first_node`` and the hop count ``to_first`` (at least 1).

    Each iteration prunes nodes whose walk terminates or that no walk reaches. Once nothing is
    pruned and no walk finds a lower address, only complete cycles remain.
    """
    walks = edges.selectExpr(
        *scope,
        "node",
        "parent AS ahead",
        "struct(parent AS first_node, 1L AS to_first) AS least",
    )
    stride, prev_count = 1, None
    while True:
        reached_nodes = (
            walks.selectExpr(*scope, "ahead AS node").distinct().hint("merge")
        )
        candidate_sql = (
            f"struct(far.least.first_node, far.least.to_first + {stride} AS to_first)"
        )
        next_walks = _join_next_node(
            walks.join(reached_nodes, [*scope, "node"], "left_semi"),
            walks,
            scope,
            "inner",
        ).selectExpr(
            *scope,
            "node",
            "far.ahead",
            f"least(least, {candidate_sql}) AS least",
            f"{candidate_sql} < least AS improved",
        )
        next_walks, metrics = materialize_measuring(
            next_walks, walks=count("*"), improved=count_if("improved")
        )
        release(walks)
        walks = next_walks
        if metrics["walks"] in (0, prev_count) and not metrics["improved"]:
            return walks.select(*scope, "node", "least.*")
        stride, prev_count = 2 * stride, metrics["walks"]


def descendants(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count each node's ``descendants``.

    Breaking every cycle at its first node turns the mesh into a forest. Each iteration then doubles
    the depth included in the subtree sizes. All members of a cycle get the size of its first node's tree.
    """
    node_key = [*scope, "node"]
    members = loop_members(edges, scope)
    trees = edges.join(members.hint("merge"), node_key, "left").selectExpr(
        *node_key, "if(node = first_node, NULL, parent) AS ahead", "1L AS size"
    )
    while True:
        by_ancestor = trees.filter("ahead IS NOT NULL").groupBy(
            *scope, col("ahead").alias("node")
        )
        next_trees = (
            _join_next_node(trees, trees, scope, "left")
            .join(
                by_ancestor.agg(F.sum("size").alias("below")).hint("merge"),
                node_key,
                "left",
            )
            .selectExpr(*node_key, "far.ahead", "size + zeroifnull(below) AS size")
        )
        next_trees, metrics = materialize_measuring(next_trees, going=count("ahead"))
        release(trees)
        trees = next_trees
        if not metrics["going"]:
            break
    cycle_roots = _join_next_node(
        members.selectExpr(*node_key, "first_node AS ahead"), trees, scope, "inner"
    ).select(*node_key, "far")
    joined_df = trees.join(cycle_roots.hint("merge"), node_key, "left")
    return joined_df.selectExpr(
        *node_key, "coalesce(far.size, size) - 1 AS descendants"
    )


def _join_next_node(
    walks: DataFrame, nodes: DataFrame, scope: Sequence[str], how: str
) -> DataFrame:
    """Add the ``nodes`` row matching ``ahead`` as the struct ``far``; salted because walks converge on few nodes."""
    value_cols = [name for name in nodes.columns if name not in (*scope, "node")]
    lookup_df = nodes.select(
        *scope, col("node").alias("ahead"), struct(*value_cols).alias("far")
    )
    return salted_lookup(walks, lookup_df, [*scope, "ahead"], salt_by="node", how=how)
