"""Smoothing and convergence analysis of one-dimensional temperature profiles.

``df`` has the ``series_points`` schema. Its *points* are the distinct rows with a finite
``kelvin``. Points are neighbours if they are adjacent in ``pos`` order, regardless of gaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.numbers import finite_or_null, is_finite, range_aggregates
from tickloom.operators import settling, smoothing
from tickloom.operators.ordering import Ordering
from tickloom.operators.smoothing import (
    ALLOWED_SPREAD,
    STEPS_PER_ROUND,
    ConvergenceResult,
)

MAX_ROUNDS = 5
SERIES_ORDERING = Ordering(("series_id",), ("pos",), copies=True)


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a finite ``kelvin``."""
    return df.filter(is_finite("kelvin"))


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``kelvin`` is null, NaN or infinite."""
    return df.filter(finite_or_null("kelvin").isNull()).distinct()


def compute_spread(df: DataFrame, allowed_spread: float = ALLOWED_SPREAD) -> DataFrame:
    """Compute the range of each series; ``flat`` flags a spread below ``allowed_spread``."""
    return (
        df.select("series_id", "pos", finite_or_null("kelvin").alias("kelvin"))
        .distinct()
        .groupBy("series_id")
        .agg(
            expr("count(kelvin) AS points"),
            expr("count_if(kelvin IS NULL) AS skipped"),
            *range_aggregates("kelvin")
        )
        .withColumn("flat", col("spread") < allowed_spread)
    )


def converge(
    df: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    steps_per_round: int = STEPS_PER_ROUND,
    allowed_spread: float = ALLOWED_SPREAD,
) -> ConvergenceResult:
    """Smooth each series until its spread is below ``allowed_spread``, for at most ``max_rounds``."""
    return smoothing.smooth_until(
        get_valid_rows(df),
        "kelvin",
        SERIES_ORDERING,
        max_rounds,
        steps_per_round,
        allowed_spread,
    )


def smooth_points(df: DataFrame, steps: int) -> DataFrame:
    """Return each point with its ``smoothed`` value after ``steps`` smoothing steps."""
    if steps == 1:
        return smoothing.smooth_once(get_valid_rows(df), "kelvin", SERIES_ORDERING)
    return smoothing.smooth(get_valid_rows(df), "kelvin", SERIES_ORDERING, steps)


def find_outliers(df: DataFrame, steps: int = 10, threshold: float = 3.0) -> DataFrame:
    """Return the points that deviate from their smoothed value by strictly more than ``threshold``."""
    return smooth_points(df, steps).filter(expr("abs(kelvin - smoothed)") > threshold)


def estimate_convergence(
    df: DataFrame,
    steps_per_round: int = STEPS_PER_ROUND,
    allowed_spread: float = ALLOWED_SPREAD,
) -> DataFrame:
    """Return each series' steady-state value and the estimated number of smoothing rounds to converge."""
    return settling.settling_outlook(
        get_valid_rows(df), "kelvin", SERIES_ORDERING, steps_per_round, allowed_spread
    )
