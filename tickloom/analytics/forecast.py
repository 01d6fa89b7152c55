"""One-minute-ahead forecasting of visits per page.

The forecast is a weighted average of the previous minute's count, which reacts immediately to level
shifts, and a rolling mean and two rolling medians, which smooth out noise and spikes. A grid search
picks the weights with the lowest training MAE. The naive last-value forecast is one of the candidates.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lit

from tickloom.functions.clock import period_no

_LOOKBACK_MINUTES = 7
_PREDICTORS = {
    "previous": "past[0]",
    "mean_of_4": "(past[0] + past[1] + past[2] + past[3]) / 4",
    "median_of_3": "sort_array(slice(past, 1, 3))[1]",
    "median_of_7": "sort_array(past)[3]",
}
_WEIGHTED_SUM_SQL = " + ".join(f"weights.{name} * {name}" for name in _PREDICTORS)
_WEIGHT_STEPS = 8


def build_minute_features(
    visits: DataFrame, pages: Sequence[int], required_minutes: range
) -> DataFrame:
    """Count ``visits`` per page and ``minute`` index, and add predictors computed from the preceding minutes.

    Minutes with no current or lagged visits don't affect the fit, so they are omitted unless they
    are in ``required_minutes``.
    """
    visit_counts = (
        visits.filter(col("page").isin(pages))
        .groupBy("page", period_no("ts").alias("minute"))
        .count()
    )
    minutes = visits.sparkSession.range(
        required_minutes.start, required_minutes.stop
    ).selectExpr("id AS minute", "0L AS count")
    zero_counts = minutes.withColumn(
        "page", explode(lit(list(pages)).cast("array<bigint>"))
    )
    current_count, *lagged_counts = (
        expr(f"sum(if(ago = {lag}, count, 0))") for lag in range(_LOOKBACK_MINUTES + 1)
    )
    return (
        visit_counts.filter("minute IS NOT NULL")
        .unionByName(zero_counts)
        .selectExpr("*", f"explode(sequence(0, {_LOOKBACK_MINUTES})) AS ago")
        .groupBy("page", expr("minute + ago AS minute"))
        .agg(current_count.alias("visits"), array(*lagged_counts).alias("past"))
        .selectExpr(
            "page",
            "minute",
            "visits",
            *(f"{formula} AS {name}" for name, formula in _PREDICTORS.items()),
        )
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Grid-search the predictor ``weights`` and return them as one row, or no rows if the input is empty."""
    weight_grid = product(range(_WEIGHT_STEPS + 1), repeat=len(_PREDICTORS))
    candidates_sql = ", ".join(
        _build_weights_sql(steps)
        for steps in weight_grid
        if sum(steps) == _WEIGHT_STEPS
    )
    return (
        training_df.selectExpr("*", f"explode(array({candidates_sql})) AS weights")
        .groupBy("weights")
        .agg(expr(f"avg(abs({_WEIGHTED_SUM_SQL} - visits)) AS training_error"))
        .orderBy("training_error", desc("weights"))
        .limit(1)
    )


def _build_weights_sql(steps: Sequence[int]) -> str:
    return f"struct({', '.join(f'{step / _WEIGHT_STEPS}D AS {name}' for name, step in zip(_PREDICTORS, steps))})"


def predict(model: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add a ``forecast`` column, falling back to the previous minute's count if the model is empty."""
    weighted_df = features_df.withColumn("weights", model.select("weights").scalar())
    return weighted_df.selectExpr(
        *features_df.columns, f"coalesce({_WEIGHTED_SUM_SQL}, previous) AS forecast"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the naive previous-minute baseline."""
    return forecasts.selectExpr(
        "avg(abs(forecast - visits)) AS error",
        "avg(abs(previous - visits)) AS naive_error",
    )
