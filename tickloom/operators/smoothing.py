"""Iterative moving-average smoothing for series of any length.

A *step* simultaneously replaces every value with the mean of itself and its neighbours: three
values in the interior of a series, two at an endpoint. A value propagates one position per step,
so each series is partitioned into tiles that overlap by one point per step. Each tile then runs all
its steps without further shuffles, and the results for the points it owns are bitwise identical to
smoothing the unpartitioned series.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from tickloom.functions.numbers import floor_div, range_aggregates
from tickloom.operators.grouped import map_groups, extend_schema
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import (
    next_row,
    previous_row,
    row_index,
    with_running_columns,
)
from tickloom.session import materialize

STEPS_PER_ROUND = 1000
ALLOWED_SPREAD = 0.001

_MIN_TILE_SIZE = 1024
_TILE_TO_OVERLAP_RATIO = 8
_ROUNDS_PER_SHUFFLE = 8
_STEPS_PER_SHUFFLE = 8000
_SMALL_PASS_VALUES = 4_000_000
_CACHE_BLOCK_CELLS = 16_384


class ConvergenceResult(NamedTuple):
    """The result of :func:`smooth_until`."""

    points: DataFrame
    """The key columns, order columns and final ``smoothed`` value of each point."""
    rounds: DataFrame
    """The key columns, ``round_no``, ``low``, ``high``, ``spread`` and ``converged`` for each completed round."""


def smooth_once(df: DataFrame, value_col: str, ordering: Ordering) -> DataFrame:
    """Add a ``smoothed`` column with the value after one smoothing step."""
    neighbours_df = with_running_columns(
        df, ordering, _left=previous_row(value_col), _right=next_row(value_col)
    )
    # Divide by 4 first: the scaling is exact and keeps the sum from overflowing.
    total = (
        zeroifnull(col("_left")[value_col]) / 4
        + col(value_col) / 4
        + zeroifnull(col("_right")[value_col]) / 4
    )
    count = expr("1 + int(_left IS NOT NULL) + int(_right IS NOT NULL)")
    return neighbours_df.withColumn("smoothed", total / count * 4).drop(
        "_left", "_right"
    )


def smooth(df: DataFrame, value_col: str, ordering: Ordering, steps: int) -> DataFrame:
    """Add a ``smoothed`` column with the result of ``steps`` smoothing steps.

    Values in ``value_col`` must be finite. Gaps in the order columns do not affect the result.
    """
    indexed_df = with_running_columns(df, ordering, _index=row_index())
    return smooth_dense(indexed_df, value_col, ordering.by, "_index", steps).drop(
        "_index"
    )


def smooth_dense(
    df: DataFrame, value_col: str, by: Sequence[str], index_col: str, steps: int
) -> DataFrame:
    """Like :func:`smooth`, for rows that already have a contiguous index in ``index_col``."""
    smoothed_df = _with_round_values(df, value_col, by, index_col, steps, rounds=1)
    return smoothed_df.withColumn("smoothed", col("_after")[0]).drop("_after")


def smooth_until(
    df: DataFrame,
    value_col: str,
    ordering: Ordering,
    max_rounds: int,
    steps_per_round: int = STEPS_PER_ROUND,
    allowed_spread: float = ALLOWED_SPREAD,
) -> ConvergenceResult:
    """Smooth each series until its spread is strictly below ``allowed_spread``, for at most ``max_rounds``.

    Several rounds are batched into one shuffle, and the batch grows once few points remain.
    Converged series are excluded from later batches. ``ordering`` must have a key, even a constant one.
    """
    if max_rounds < 1 or steps_per_round < 1:
        raise ValueError("Smoothing needs at least one round of at least one step")
    by = ordering.by
    ordering = ordering.balanced_on(df)
    id_cols = (*by, *ordering.order)
    active_df = with_running_columns(
        df.select(*id_cols, col(value_col).alias("smoothed")),
        ordering,
        _index=row_index(),
    )
    base_rounds = max(
        1, min(_ROUNDS_PER_SHUFFLE, _STEPS_PER_SHUFFLE // steps_per_round)
    )
    finished_dfs = []
    stats_dfs = []
    last_round = 0
    batch_rounds = base_rounds
    while batch_rounds:
        first_round = last_round + 1
        last_round = min(last_round + batch_rounds, max_rounds)
        smoothed_df = materialize(
            _with_round_values(
                active_df,
                "smoothed",
                by,
                "_index",
                steps_per_round,
                last_round - first_round + 1,
            )
        )
        stats_df = materialize(
            _ranges_until_convergence(smoothed_df, by, first_round, allowed_spread)
        )
        stats_dfs.append(stats_df.drop("_points"))
        status_df = stats_df.filter(f"converged OR round_no = {last_round}").select(
            *by, "round_no", "converged", "_points"
        )
        latest_df = ordering.attach(smoothed_df, status_df).withColumn(
            "smoothed", expr(f"_after[round_no - {first_round}]")
        )
        remaining_points = (
            0
            if last_round == max_rounds
            else status_df.filter("NOT converged").agg(F.sum("_points")).first()[0]
        )
        finished_dfs.append(
            latest_df.filter("converged") if remaining_points else latest_df
        )
        active_df = latest_df.filter("NOT converged").select(
            *id_cols, "smoothed", "_index"
        )
        batch_rounds = (
            max(
                base_rounds, min(2 * last_round, _SMALL_PASS_VALUES // remaining_points)
            )
            if remaining_points
            else 0
        )
    result_df = reduce(DataFrame.unionByName, finished_dfs).select(*id_cols, "smoothed")
    return ConvergenceResult(result_df, reduce(DataFrame.unionByName, stats_dfs))


def _ranges_until_convergence(
    smoothed_df: DataFrame, by: Sequence[str], first_round: int, allowed_spread: float
) -> DataFrame:
    """Return each series' value range per round, from ``first_round`` through its first converged round."""
    first_converged = F.min(when(col("converged"), col("round_no"))).over(
        Window.partitionBy(*by)
    )
    return (
        smoothed_df.select(*by, posexplode("_after").alias("_round", "_value"))
        .groupBy(*by, expr(f"_round + {first_round} AS round_no"))
        .agg(F.count("*").alias("_points"), *range_aggregates("_value"))
        .withColumn("converged", col("spread") < allowed_spread)
        .withColumn("_stop", first_converged)
        .filter("_stop IS NULL OR round_no <= _stop")
        .drop("_stop")
    )


def _with_round_values(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    index_col: str,
    steps: int,
    rounds: int,
) -> DataFrame:
    """Add ``_after``, an array of the point's value after each of ``rounds`` rounds of ``steps`` steps."""
    if steps < 0:
        raise ValueError("The number of steps cannot be negative")
    overlap = steps * rounds
    tile_size = max(_MIN_TILE_SIZE, _TILE_TO_OVERLAP_RATIO * overlap)
    columns = df.columns
    tile_ids = sequence(
        floor_div(col(index_col) - overlap, tile_size),
        floor_div(col(index_col) + overlap, tile_size),
    )

    def smooth_tiles(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        values = table[value_col].to_numpy()
        block_starts = np.unique(bounds[:-1] // _CACHE_BLOCK_CELLS, return_index=True)[
            1
        ]
        for start_tile, end_tile in pairwise([*block_starts, len(bounds) - 1]):
            start, end = bounds[start_tile], bounds[end_tile]
            round_values = average_neighbours(
                values[start:end],
                bounds[start_tile : end_tile + 1] - start,
                steps,
                rounds,
            )
            block = table[start:end]
            is_owned = (
                block[index_col].to_numpy() // tile_size == block["_tile"].to_numpy()
            )
            value_lists = pa.FixedSizeListArray.from_arrays(
                round_values[is_owned].ravel(), rounds
            ).cast(pa.list_(pa.float64()))
            yield block.select(columns).filter(is_owned).append_column(
                "_after", value_lists
            )

    tiled_df = df.withColumn("_tile", explode(tile_ids))
    return map_groups(
        tiled_df,
        (*by, "_tile"),
        (index_col,),
        smooth_tiles,
        extend_schema(df, columns, "_after array<double>"),
    )


def average_neighbours(
    values: np.ndarray, bounds: np.ndarray, steps: int, rounds: int
) -> np.ndarray:
    """Smooth all segments ``values[bounds[i]:bounds[i + 1]]`` at once and return one column per round.

    The segments share one buffer, separated by zero padding that stays zero because its divisor is
    infinity. Values are scaled by 1/4, which is exact, so that the sum of three cannot overflow.
    """
    lengths = np.diff(bounds)
    positions = np.arange(len(values)) + np.repeat(np.arange(len(lengths)), lengths) + 1
    padded, mask = np.zeros((2, positions[-1] + 2))
    padded[positions], mask[positions] = values / 4, 1
    divisor = np.where(mask[1:-1], mask[:-2] + mask[1:-1] + mask[2:], np.inf)
    left = padded[:-2]
    centre = padded[1:-1]
    right = padded[2:]
    total = np.empty_like(centre)
    round_values = np.empty((len(values), rounds))
    for round_idx in range(rounds):
        for _ in range(steps):
            np.add(left, centre, out=total)
            np.add(total, right, out=total)
            np.divide(total, divisor, out=centre)
        round_values[:, round_idx] = padded[positions] * 4
    return round_values
