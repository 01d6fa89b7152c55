"""In-memory traversal of small meshes, using vectorized pointer doubling on batches of many meshes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.operators.grouped import map_groups, extend_schema

_ADDRESSES_PER_BATCH = 1_000_000


def routes(edges: DataFrame, scope: Sequence[str], with_route: bool) -> DataFrame:
    """Return each node's ``status`` and, for rooted nodes, ``hops`` and optionally ``route``."""
    node_key = [*scope, "node"]

    def compute_routes(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        parent_is_gateway = (
            pc.equal(rows["parent"], rows["gateway"]).fill_null(False).to_numpy()
        )
        parent_idx = np.where(parent_is_gateway, -1, _parent_indices(rows, bounds))
        end_idx, depth = _follow_parents(parent_idx, bounds)
        is_rooted = parent_is_gateway[end_idx]
        status = pa.array(["broken", "rooted", "loop"]).take(
            is_rooted + 2 * (parent_idx[end_idx] >= 0)
        )
        hops = pa.array(depth + 1, pa.int32(), mask=~is_rooted)
        result = (
            rows.select(node_key)
            .append_column("status", status)
            .append_column("hops", hops)
        )
        yield from (
            _with_routes(result, rows["parent"], parent_idx, (depth + 1) * is_rooted)
            if with_route
            else [result]
        )

    extra_fields = "status string, hops int" + (
        ", route array<string>" if with_route else ""
    )
    return map_groups(
        edges, scope, (), compute_routes, extend_schema(edges, node_key, extra_fields)
    )


def loop_members(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the nodes on cycles, with the cycle's ``first_node`` and the hop count ``to_first`` (at least 1)."""
    node_key = [*scope, "node"]

    def find_cycle_members(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        parent_idx = _parent_indices(rows, bounds)
        member_idx, first_node_idx, acyclic_parent_idx = _break_cycles(
            parent_idx, bounds
        )
        _, depth = _follow_parents(acyclic_parent_idx, bounds)
        result = (
            rows.select(node_key)
            .take(member_idx)
            .append_column("first_node", rows["node"].take(first_node_idx))
        )
        yield result.append_column(
            "to_first", pa.array(depth[parent_idx[member_idx]] + 1)
        )

    return map_groups(
        edges,
        scope,
        ["node"],
        find_cycle_members,
        extend_schema(edges, node_key, "first_node string, to_first bigint"),
    )


def descendants(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count each node's ``descendants``."""
    node_key = [*scope, "node"]

    def count_descendants(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        member_idx, first_node_idx, ancestor_idx = _break_cycles(
            _parent_indices(rows, bounds), bounds
        )
        subtree_size = np.ones(len(rows), dtype=np.int64)
        while (has_ancestor := ancestor_idx >= 0).any():
            np.add.at(
                subtree_size, ancestor_idx[has_ancestor], subtree_size[has_ancestor]
            )
            ancestor_idx = np.where(has_ancestor, ancestor_idx[ancestor_idx], -1)
        subtree_size[member_idx] = subtree_size[first_node_idx]
        yield rows.select(node_key).append_column(
            "descendants", pa.array(subtree_size - 1)
        )

    return map_groups(
        edges,
        scope,
        (),
        count_descendants,
        extend_schema(edges, node_key, "descendants bigint"),
    )


def _parent_indices(rows: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each node's parent, or -1 if the parent is not in the same mesh."""
    addresses = rows["node"].unique()
    mesh_offsets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (
        len(addresses) + 1
    )
    node_codes, parent_codes = (
        mesh_offsets
        + pc.index_in(rows[name], addresses).fill_null(len(addresses)).to_numpy()
        for name in ("node", "parent")
    )
    sort_order = np.argsort(node_codes)
    candidate_idx = sort_order[
        np.searchsorted(node_codes, parent_codes, sorter=sort_order).clip(
            max=len(node_codes) - 1
        )
    ]
    return np.where(node_codes[candidate_idx] == parent_codes, candidate_idx, -1)


def _doubling_steps(bounds: np.ndarray) -> range:
    return range(int(np.diff(bounds).max()).bit_length())


def _follow_parents(
    parent_idx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each walk's final row index and length. A walk that enters a cycle stops somewhere on it."""
    end_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    depth = (parent_idx >= 0).astype(np.int64)
    for _ in _doubling_steps(bounds):
        end_idx, depth = end_idx[end_idx], depth + depth[end_idx]
    return end_idx, depth


def _break_cycles(
    parent_idx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Break each cycle by removing the parent link of its lowest-indexed row.

    Return the row indices of the cycle members, the lowest index in each member's cycle, and the
    updated parent indices.
    """
    min_idx = np.arange(len(parent_idx))
    ancestor_idx = np.where(parent_idx < 0, min_idx, parent_idx)
    for _ in _doubling_steps(bounds):
        min_idx = np.minimum(min_idx, min_idx[ancestor_idx])
        ancestor_idx = ancestor_idx[ancestor_idx]
    member_idx = np.unique(ancestor_idx[parent_idx[ancestor_idx] >= 0])
    acyclic_parent_idx = parent_idx.copy()
    acyclic_parent_idx[min_idx[member_idx]] = -1
    return member_idx, min_idx[member_idx], acyclic_parent_idx


def _with_routes(
    table: pa.Table, parents: pa.ChunkedArray, parent_idx: np.ndarray, hops: np.ndarray
) -> Iterator[pa.Table]:
    """Append the ``route`` column, yielding batches with a bounded number of addresses."""
    batch_starts = np.unique(
        np.cumsum(hops) // _ADDRESSES_PER_BATCH, return_index=True
    )[1]
    for start, end in pairwise([*batch_starts, len(hops)]):
        lengths = hops[start:end]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        path_idx = np.empty(offsets[-1], dtype=np.int64)
        current_idx = start + np.flatnonzero(lengths)
        write_pos = offsets[:-1][lengths > 0]
        while len(current_idx):
            path_idx[write_pos] = current_idx
            has_parent = parent_idx[current_idx] >= 0
            current_idx = parent_idx[current_idx][has_parent]
            write_pos = write_pos[has_parent] + 1
        route = pa.ListArray.from_arrays(
            offsets,
            parents.take(path_idx).combine_chunks(),
            mask=pa.array(lengths == 0),
        )
        yield table[start:end].append_column("route", route)
