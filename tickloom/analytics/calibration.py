"""Per-site calibration and threshold learning from historical sensor averages and reference temperatures."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tickloom.analytics.coherence import FEED_ORDER, PER_SITE, pair_polls_with_readings
from tickloom.analytics.sensors import THRESHOLD_TOPIC
from tickloom.functions.clock import MINUTE, floor_time
from tickloom.functions.numbers import quantile_aggregates
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import row_index, with_running_columns
from tickloom.session import materialize

_MIN_PAIRS_TO_FIT = 3
_MIN_SPAN_TO_FIT = 0.001
_ROUNDING_TOLERANCE = 1e-9
# An unexplained variance fraction below this is just floating-point error from subtracting two large sums.
_EXACT_FIT_TOLERANCE = 1e-12


def compute_deviation_quantiles(
    feed: DataFrame, period: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute approximate per-period quantiles of the difference between average and reference temperature."""
    grouped = pair_polls_with_readings(feed).groupBy(
        floor_time("ts", period).alias("period_start")
    )
    return grouped.agg(count("*").alias("checks"), *quantile_aggregates("difference"))


def fit_calibration(feed: DataFrame) -> DataFrame:
    """Fit a per-site linear regression of reference temperature on sensor average, and report its ``rmse``.

    The coefficients and ``rmse`` are null for sites with too few pairs or a near-constant average.
    """
    moments = (
        pair_polls_with_readings(feed)
        .groupBy("site")
        .agg(
            expr("count(*) AS pairs"),
            expr("max(average) - min(average) AS span"),
            *(
                expr(f"regr_{name}(observed, average) AS {name}")
                for name in ("avgx", "avgy", "sxx", "sxy", "syy")
            ),
        )
    )
    slope = expr(
        f"if(pairs >= {_MIN_PAIRS_TO_FIT} AND span >= {_MIN_SPAN_TO_FIT}, try_divide(sxy, sxx), NULL)"
    )
    residual_sum_of_squares = expr(
        f"if(syy - slope * sxy < {_EXACT_FIT_TOLERANCE} * syy, 0, syy - slope * sxy)"
    )
    return (
        moments.withColumn("slope", slope)
        .withColumn("unexplained", residual_sum_of_squares)
        .selectExpr(
            "site",
            "pairs",
            "slope",
            "avgy - slope * avgx AS intercept",
            "sqrt(unexplained / pairs) AS rmse",
        )
    )


def apply_calibration(averages: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column from ``site`` and ``average``, falling back to the average for unfitted sites."""
    joined = averages.join(
        broadcast_if_small(lines.select("site", "slope", "intercept")), "site", "left"
    )
    return joined.selectExpr(
        *averages.columns,
        "coalesce(intercept + slope * average, average) AS calibrated",
    )


def learn_thresholds(
    feed: DataFrame, percentile: int = 95, min_training_rows: int = 10
) -> DataFrame:
    """Learn each site's threshold from the earlier half of its differences and test it on the rest.

    ``k`` is the nearest-rank ``percentile`` of the training differences. Ranking the rows avoids
    collecting a site's differences in one place. ``last_poll_at`` is the time of the last poll used.
    """
    time_ordering = PER_SITE.balanced_on(feed)
    pairs = time_ordering.reusable(
        pair_polls_with_readings(feed, time_ordering).select(
            "site", *FEED_ORDER, "difference"
        )
    )
    pairs = materialize(
        with_running_columns(pairs, time_ordering.without_copies(), turn=row_index())
    )
    training_sizes = (
        pairs.groupBy("site")
        .agg(expr("count(*) div 2 AS trained"))
        .filter(col("trained") >= min_training_rows)
    )
    training_df = time_ordering.attach(pairs, training_sizes).filter("turn < trained")
    difference_ordering = Ordering(("site",), ("difference", "event_id")).balanced_on(
        pairs
    )
    thresholds = (
        with_running_columns(training_df, difference_ordering, smaller=row_index())
        .filter(f"smaller = (trained * {percentile} - 1) div 100")
        .selectExpr("site", "trained", "difference AS k")
    )
    return (
        time_ordering.attach(pairs, thresholds)
        .filter("turn >= trained")
        .groupBy("site", "trained", "k")
        .agg(
            expr("count(*) AS tested"),
            expr(f"count_if(difference - k > {_ROUNDING_TOLERANCE}) AS alarms"),
            expr("max(ts) AS last_poll_at"),
        )
        .select("site", "trained", "tested", "k", "alarms", "last_poll_at")
    )


def build_threshold_messages(
    thresholds: DataFrame, topic: str = THRESHOLD_TOPIC
) -> DataFrame:
    """Convert learned thresholds to monitor messages, timestamped one microsecond after the last poll used."""
    issued_at = timestamp_micros(
        thresholds.select(unix_micros(F.max("last_poll_at")) + 1).scalar()
    )
    return thresholds.withColumn("ts", issued_at).select(
        xxhash64("site", "ts").alias("msg_id"),
        "site",
        lit(topic).alias("topic"),
        "ts",
        col("k").cast("string").alias("payload"),
        col("ts").alias("landed_at"),
    )
