"""Batch jobs over stored series."""

from pyspark.sql import SparkSession

from tickloom.analytics import series
from tickloom.operators.smoothing import ALLOWED_SPREAD, STEPS_PER_ROUND
from tickloom.sinks.journal import Journal, Snapshot
from tickloom.sources.tables import read_table


def smooth_until_converged(
    spark: SparkSession,
    *,
    points: str,
    output: str,
    steps_per_round: int = STEPS_PER_ROUND,
    allowed_spread: float = ALLOWED_SPREAD,
    max_rounds: int = series.MAX_ROUNDS,
) -> Snapshot:
    """Smooth each series until it converges, for at most ``max_rounds`` rounds.

    Publishes ``rounds`` (the value range after each round), ``points`` (the final values),
    ``unconverged`` (series that did not converge) and ``set_aside`` (rows without a finite value).
    """
    points_df = read_table(spark, points, "series_points")
    result = series.converge(points_df, max_rounds, steps_per_round, allowed_spread)
    return Journal(spark, output).publish(
        rounds=result.rounds,
        points=result.points,
        unconverged=result.rounds.filter(f"round_no = {max_rounds} AND NOT converged"),
        set_aside=series.get_invalid_rows(points_df),
    )
