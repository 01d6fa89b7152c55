"""Estimate the limit and convergence time of repeated neighbour averaging without simulating it.

A smoothing step is linear. On ``n`` points its eigenvectors are the cosine modes ``cos(a * j + p)``
with ``tan(p) = tan(a / 2) / 3`` and ``a * (n - 1) + 2 * p`` a multiple of pi, and the eigenvalues
are ``(1 + 2 * cos(a)) / 3``. A few hundred of the slowest-decaying modes therefore describe a series
at all late rounds. Their coefficients are sums over the points, which Spark aggregates per tile.

A long series can converge before its faster modes have decayed, for instance a constant with one
spike. Values have then diffused only a short distance, so the analysis is repeated on shorter
overlapping segments, which resolve earlier rounds, until the result lies in the resolved range.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, max_by, min_by

from tickloom.operators.grouped import map_groups, extend_schema
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import row_index, with_running_columns
from tickloom.operators.smoothing import ALLOWED_SPREAD, STEPS_PER_ROUND
from tickloom.session import materialize, materialize_measuring

_TILE_SIZE = 4096
_ROUND_GROWTH = 1.03
# A mode is ignored once it has decayed this many powers of e below the allowed spread.
_DECAY_MARGIN = 7
# With this many modes per power of e, each iteration resolves rounds about thirty times earlier.
_MODES_PER_DECAY = 14

_SEGMENT_COLUMNS = (
    "_start",
    "_length",
    "_core_from",
    "_core_to",
    "_modes",
    "_earliest",
    "rounds",
)


def settling_outlook(
    points: DataFrame,
    value_col: str,
    ordering: Ordering,
    steps_per_round: int = STEPS_PER_ROUND,
    allowed_spread: float = ALLOWED_SPREAD,
) -> DataFrame:
    """Return each series' limit, ``settles_at``, and the ``rounds`` it takes to converge, to within about 3%."""
    by = ordering.by
    ordering = ordering.balanced_on(points)
    points = points.select(*by, *ordering.order, col(value_col).alias("_value"))
    indexed_df = materialize(with_running_columns(points, ordering, _index=row_index()))
    pending_df = _initial_bounds(indexed_df, by, steps_per_round, allowed_spread)
    is_unresolved = expr("rounds = _earliest AND rounds > 1")
    resolved_dfs = []
    while True:
        plan_df = _plan_segments(pending_df, steps_per_round)
        segments = _assign_segments(
            ordering.attach(indexed_df, plan_df.filter("rounds > 1"))
        )
        convergence_df = (
            _ranges_over_time(_cosine_coefficients(segments, by), by, steps_per_round)
            .groupBy(*by, "_round")
            .agg(expr("max(_high) - min(_low) AS _spread"))
            .filter(col("_spread") < allowed_spread)
            .groupBy(*by)
            .agg(F.min("_round").alias("_flat_from"))
        )
        refined_df = join_null_safe(plan_df, convergence_df, by, "left").withColumn(
            "rounds", least("rounds", "_flat_from")
        )
        refined_df, metrics = materialize_measuring(
            refined_df, unresolved=count_if(is_unresolved)
        )
        resolved_dfs.append(refined_df.filter(~is_unresolved))
        if not metrics["unresolved"]:
            return reduce(DataFrame.unionByName, resolved_dfs).select(
                *by, "settles_at", "rounds"
            )
        pending_df = refined_df.filter(is_unresolved).select(*pending_df.columns)


def _initial_bounds(
    points: DataFrame, by: Sequence[str], steps: int, allowed_spread: float
) -> DataFrame:
    """Compute each series' limit and an upper bound on ``rounds``, by which even its slowest mode has decayed."""
    endpoint_sum = min_by("_value", "_index") + max_by("_value", "_index")
    return (
        points.groupBy(*by)
        .agg(
            count("*").alias("_points"),
            ((3 * F.sum("_value") - endpoint_sum) / (3 * count("*") - 2)).alias(
                "settles_at"
            ),
            (expr("max(_value) - min(_value)") / allowed_spread).alias("_excess"),
        )
        .withColumn("_decay", expr(f"ln(greatest(_excess, 1)) + {_DECAY_MARGIN}"))
        .withColumn(
            "rounds",
            expr(
                f"if(_excess < 1, 1, ceil(3 * _decay * pow(_points / pi(), 2) / {steps}))"
            ),
        )
    )


def _plan_segments(series: DataFrame, steps: int) -> DataFrame:
    """Compute the diffusion distance within ``rounds`` and the ``_earliest`` round that the modes resolve."""
    modes_after_one_round = f"if({steps} < 2 * _decay, _widest, _widest * sqrt(3 * _decay / {steps}) / pi())"
    return (
        series.withColumn(
            "_reach", expr(f"ceil(sqrt(4 * _decay * rounds * {steps} / 3))")
        )
        .withColumn("_widest", expr("least(_points, 4 * _reach)"))
        .withColumn(
            "_modes",
            expr(
                f"1 + ceil(least({_MODES_PER_DECAY} * _decay, {modes_after_one_round}))"
            ),
        )
        .withColumn(
            "_earliest",
            expr(
                f"if(_modes >= _widest, 1, ceil(3 * _decay * pow(_widest / pi() / _modes, 2) / {steps}))"
            ),
        )
    )


def _assign_segments(points: DataFrame) -> DataFrame:
    """Assign points to overlapping segments: a core of ``2 * _reach`` points, padded by ``_reach`` on each side."""
    first_segment = "greatest(_index - _reach, 0) div (2 * _reach)"
    last_segment = "least(_index + _reach, _points - 1) div (2 * _reach)"
    return (
        points.selectExpr(
            "*", f"explode(sequence({first_segment}, {last_segment})) AS _core"
        )
        .selectExpr("*", "greatest((2 * _core - 1) * _reach, 0) AS _start")
        .selectExpr(
            "*",
            "least((2 * _core + 3) * _reach, _points) - _start AS _length",
            "2 * _core * _reach - _start AS _core_from",
            "least((2 * _core + 2) * _reach, _points) - 1 - _start AS _core_to",
            "_index - _start AS _offset",
            f"_index div {_TILE_SIZE} AS _tile",
            "_value - settles_at AS _residue",
        )
    )


def _cosine_coefficients(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the coefficient of each mode in each segment by summing per-tile partial results."""
    segment_key = [*by, *_SEGMENT_COLUMNS]

    def project_onto_modes(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        offsets, residuals, lengths, mode_counts = (
            rows[c].to_numpy() for c in ("_offset", "_residue", "_length", "_modes")
        )
        partial_sums = []
        for start, end in pairwise(bounds):
            length = lengths[start]
            tile_offsets = offsets[start:end]
            angle, phase, norm = cosine_modes(length, mode_counts[start])
            weighted_residuals = residuals[start:end] * (
                3 - (tile_offsets == 0) - (tile_offsets == length - 1)
            )
            partial_sums.append(
                weighted_residuals
                @ np.cos(np.outer(tile_offsets, angle) + phase)
                / norm
            )
        mode_indices = [np.arange(len(tile_sums)) for tile_sums in partial_sums]
        yield _flatten_groups(
            rows.select(segment_key), bounds, _mode=mode_indices, _weight=partial_sums
        )

    input_df = segments.select(*segment_key, "_tile", "_offset", "_residue")
    schema = extend_schema(input_df, segment_key, "_mode bigint, _weight double")
    partial_df = map_groups(
        input_df, (*by, "_start", "_tile"), (), project_onto_modes, schema
    )
    return partial_df.groupBy(*segment_key, "_mode").agg(
        F.sum("_weight").alias("_weight")
    )


def _ranges_over_time(
    coefficients: DataFrame, by: Sequence[str], steps: int
) -> DataFrame:
    """Compute the min and max value in each tile of each segment's core at geometrically spaced rounds."""

    def compute_tile_ranges(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        weights = rows["_weight"].to_numpy()
        tiles = rows.select([*_SEGMENT_COLUMNS, "_first"]).take(bounds[:-1]).to_pylist()
        tile_rounds, min_values, max_values = [], [], []
        for tile, (start, end) in zip(tiles, pairwise(bounds)):
            angle, phase, _ = cosine_modes(tile["_length"], tile["_modes"])
            offsets = np.arange(
                tile["_first"], min(tile["_first"] + _TILE_SIZE, tile["_core_to"] + 1)
            )
            rounds = _geometric_rounds(tile["_earliest"], tile["rounds"])
            decayed_weights = weights[start:end] * _decay_factors(
                angle, rounds * float(steps)
            )
            values = decayed_weights @ np.cos(np.outer(offsets, angle) + phase).T
            tile_rounds.append(rounds)
            min_values.append(values.min(axis=1))
            max_values.append(values.max(axis=1))
        yield _flatten_groups(
            rows.select(by),
            bounds,
            _round=tile_rounds,
            _low=min_values,
            _high=max_values,
        )

    schema = extend_schema(coefficients, by, "_round bigint, _low double, _high double")
    tiled_df = coefficients.withColumn(
        "_first", expr(f"explode(sequence(_core_from, _core_to, {_TILE_SIZE}))")
    )
    return map_groups(
        tiled_df, (*by, "_start", "_first"), ("_mode",), compute_tile_ranges, schema
    )


def cosine_modes(
    length: int, num_modes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the angle, phase and weighted squared norm of the slowest-decaying modes on ``length`` >= 2 points."""
    pi_multiples = np.pi * np.arange(min(num_modes, length))
    angle = pi_multiples / length
    for _ in range(6):
        phase = np.arctan(np.tan(angle / 2) / 3)
        derivative = length - 1 + 3 / (5 + 4 * np.cos(angle))
        angle -= (angle * (length - 1) + 2 * phase - pi_multiples) / derivative
    norm = 1.5 * derivative
    norm[0] *= 2
    return angle, phase, norm


def _decay_factors(angle: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the decay factor of each mode (columns) after each number of steps (rows)."""
    decay_rate = 4 / 3 * np.sin(angle / 2) ** 2
    is_slow = decay_rate < 0.5
    # Use log1p: for the slowest modes of a long series, 1 - decay_rate rounds to 1 in double precision.
    precise_factors = np.exp(np.outer(steps, np.log1p(-decay_rate * is_slow)))
    return (
        precise_factors
        if is_slow.all()
        else np.where(is_slow, precise_factors, (1 - decay_rate) ** steps[:, None])
    )


def _geometric_rounds(first: int, last: int) -> np.ndarray:
    rounds = [min(first, last)]
    while rounds[-1] < last:
        rounds.append(min(last, max(rounds[-1] + 1, int(rounds[-1] * _ROUND_GROWTH))))
    return np.array(rounds)


def _flatten_groups(
    keys: pa.Table, bounds: np.ndarray, **columns: list[np.ndarray]
) -> pa.Table:
    """Explode each column's per-group arrays into rows, repeating the group's keys on each row."""
    sizes = [len(array) for array in next(iter(columns.values()))]
    result = keys.take(np.repeat(bounds[:-1], sizes))
    for name, arrays in columns.items():
        result = result.append_column(name, pa.array(np.concatenate(arrays)))
    return result
