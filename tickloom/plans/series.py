"""Queries over ``series_points``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import jobs
from tickloom.analytics import series
from tickloom.operators.smoothing import STEPS_PER_ROUND
from tickloom.session import new_scratch_path
from tickloom.sources.tables import load, table_path


def series_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range of each series and flag those that have already converged."""
    return series.compute_spread(load(spark, folder, "series_points"))


def smooth_once(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each series with one step of a centered three-point moving average."""
    return series.smooth_points(load(spark, folder, "series_points"), steps=1).drop(
        "kelvin"
    )


def smooth_round(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each series with 1,000 steps of a centered three-point moving average."""
    return series.smooth_points(
        load(spark, folder, "series_points"), STEPS_PER_ROUND
    ).drop("kelvin")


def smoothing_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find points that differ by more than 3 kelvin from their value after ten smoothing steps."""
    return series.find_outliers(load(spark, folder, "series_points"))


def smoothing_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the value each series converges to and how long that would take without a step limit."""
    return series.estimate_convergence(load(spark, folder, "series_points"))


def smooth_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range of each series after every 1,000 steps, until it converges or reaches 5,000 steps."""
    points_path = table_path(folder, "series_points")
    return jobs.smooth_until_converged(
        spark, points=points_path, output=new_scratch_path(spark)
    ).read("rounds")


def converged_series_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's smoothed value once its series converges or reaches 5,000 steps."""
    return series.converge(load(spark, folder, "series_points")).points
