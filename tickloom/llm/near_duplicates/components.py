"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each pair of steps, the edges in each partition are contracted locally, which resolves most small
components immediately. Minima are pre-aggregated and joined back, so no task has to collect a node's
full adjacency list.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tickloom.llm.scratch import store, materialize_for_join
from tickloom.session import release

_MAX_EDGES_PER_BATCH = 1_000_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``low < high``, map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges_df = previous_df = edges_df.select("low", "high")
    while True:
        contracted_df, _ = store(
            edges_df.mapInArrow(_contract_partition, "low bigint, high bigint")
        )
        release(previous_df)
        if _is_star_forest(contracted_df):
            return contracted_df.select(
                col("high").alias("node"), col("low").alias("root")
            )
        previous_df, _ = store(_large_star(contracted_df))
        release(contracted_df)
        edges_df = _small_star(previous_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = materialize_for_join(
        edges_df.groupBy(col("high").alias("low")).agg(F.min("low").alias("smallest"))
    )
    return (
        edges_df.join(min_neighbour_df, "low", "left")
        .select(coalesce("smallest", "low").alias("low"), "high")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbour_df = materialize_for_join(
        edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges_df.join(min_neighbour_df, "high")
        .select(col("smallest").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    neighbour_range_df = adjacency_df.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
    )
    return neighbour_range_df.filter("least < node AND least < most").count() == 0


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with the same connectivity, in chunks of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= _MAX_EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"low": nodes[root[is_leaf]], "high": nodes[is_leaf]})
