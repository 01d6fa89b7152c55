"""Tests that in-task and join-based traversals of parent links match a sequential reference traversal."""

import random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.inputs import create_df
from tests.support.models import walk_ancestors
from tickloom.operators import routing
from tickloom.operators.routing import by_joins

SCOPE_COLUMNS = ("gateway",)


def generate_random_mesh(gateway: str, size: int) -> dict:
    rng = random.Random(size)
    return {
        f"n{i}": rng.choice(
            [gateway, None, "stranger", *(f"n{j}" for j in range(size))]
        )
        for i in range(size)
    }


MESHES = {
    "chain": {f"n{i}": f"n{i - 1}" if i else "chain" for i in range(70)},
    "cut chain": {f"n{i}": f"n{i - 1}" for i in range(33)},
    "ring with a tail": {
        f"n{i}": f"n{(i + 1) % 37}" if i < 37 else f"n{i - 1}" for i in range(60)
    },
    "ring of 16": {f"n{i}": f"n{(i + 5) % 16}" for i in range(16)},
    "star": {"hub": "star", **{f"n{i}": "hub" for i in range(50)}},
    "tiny": {"own parent": "own parent", "é": "z", "z": "é"},
    **{
        f"random {size}": generate_random_mesh(f"random {size}", size)
        for size in (1, 3, 20, 45)
    },
}


@pytest.fixture
def meshes(either_spark):
    rows = [
        (gateway, node, parent)
        for gateway, parents in MESHES.items()
        for node, parent in parents.items()
    ]
    edges_df = create_df(
        either_spark, "gateway string, node string, parent string", rows
    )
    return edges_df, SCOPE_COLUMNS, routing.find_large_gateways(edges_df)


def iter_ancestor_paths():
    return (
        (gateway, node, list(walk_ancestors(parents, node)))
        for gateway, parents in MESHES.items()
        for node in parents
    )


def test_routes(meshes):
    expected = [
        (
            (gateway, node, "rooted", len(path), path)
            if path[-1] == gateway
            else (
                gateway,
                node,
                "loop" if path[-1] in MESHES[gateway] else "broken",
                None,
                None,
            )
        )
        for gateway, node, path in iter_ancestor_paths()
    ]
    assert_same_rows(routing.routes(*meshes, with_route=True), expected)


def test_loops(meshes):
    expected = [
        (gateway, node, [node, *path[:-1]], len(path))
        for gateway, node, path in iter_ancestor_paths()
        if path[-1] == node and node == min(path)
    ]
    assert_same_rows(routing.loops(*meshes), expected)


def test_descendants(meshes):
    paths = list(iter_ancestor_paths())
    expected = [
        (
            gateway,
            node,
            sum(
                other_gateway == gateway and other_node != node and node in path
                for other_gateway, other_node, path in paths
            ),
        )
        for gateway, node, _ in paths
    ]
    assert_same_rows(routing.descendants(*meshes), expected)


def test_large_mesh_with_only_single_hop_routes(slicing_spark):
    edges_df = slicing_spark.range(40).selectExpr(
        "'g' AS gateway", "string(id) AS node", "'g' AS parent"
    )
    mesh = edges_df, SCOPE_COLUMNS, routing.find_large_gateways(edges_df)
    assert routing.routes(*mesh).filter("hops = 1").count() == 40
    assert routing.descendants(*mesh).filter("descendants = 0").count() == 40
    assert routing.loops(*mesh).isEmpty()


def test_traversal_stops_at_gateway_that_is_also_a_node(spark):
    rows = [
        ("g", "g", "a"),
        ("g", "a", "g"),
        ("g", "b", "g"),
        ("g", "c", "b"),
        ("g", "d", None),
    ]
    edges_df = create_df(spark, "gateway string, node string, parent string", rows)
    counts_df = routing.descendants(
        edges_df, SCOPE_COLUMNS, routing.find_large_gateways(edges_df)
    ).drop("gateway")
    assert_same_rows(counts_df, [("g", 3), ("a", 1), ("b", 1), ("c", 0), ("d", 0)])


@pytest.mark.parametrize("follow", [routing.loops, routing.routes, routing.descendants])
def test_large_mesh_is_not_broadcast_even_if_highly_compressible(
    follow, slicing_spark, monkeypatch, capsys
):
    original_materialize = by_joins.materialize_measuring
    monkeypatch.setattr(
        by_joins,
        "materialize_measuring",
        lambda df, **metrics: df.explain() or original_materialize(df, **metrics),
    )
    edges_df = slicing_spark.range(40).selectExpr(
        "'g' AS gateway", "string(id) AS node", "string(id ^ 1) AS parent"
    )
    follow(edges_df, SCOPE_COLUMNS, routing.find_large_gateways(edges_df))
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "HashJoin" not in plans
