"""Validation of sensor readings against a reference temperature.

At each poll of the reference source, the moving average of the site's readings is compared with the
polled temperature using the threshold in effect at that time. Messages and polls are unioned into
one *feed*, so that a single ordered pass computes the moving average and both as-of lookups.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnan,
    isnull,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.analytics.sensors import (
    MOVING_AVERAGE_LENGTH,
    SENSOR_TOPIC,
    THRESHOLD_TOPIC,
    with_reading,
)
from tickloom.functions.clock import (
    MINUTE,
    exceeds_duration,
    to_micros,
    period_start,
    seconds_between,
)
from tickloom.functions.documents import get_json_string
from tickloom.functions.numbers import (
    array_mean,
    array_tail,
    finite_or_null,
    floor_div,
    is_finite,
    json_number,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import last_row
from tickloom.operators.running import (
    as_of_join,
    latest,
    running_sum,
    with_running_columns,
    last_n_values,
)
from tickloom.operators.ticks import closing_tick, forward_fill

# Subscribers depend on these exact strings.
INCOHERENT_VERDICT = "Temperature data is not coherent!"
COHERENT_VERDICT = "Temperature data is coherent!"

MESSAGE_SIDE, POLL_SIDE = range(2)
FEED_ORDER = ("ts", "side", "event_id")
PER_SITE = Ordering(("site",), FEED_ORDER, copies=True)
ALL_SITES = Ordering((), FEED_ORDER, copies=True)

_IS_POLL = f"side = {POLL_SIDE}"


def merge_feeds(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Union batch or streaming messages and polls into one feed. Messages sort first on timestamp ties."""
    messages = messages.selectExpr(
        "site",
        "ts",
        f"{MESSAGE_SIDE} AS side",
        "msg_id AS event_id",
        "topic",
        "payload",
    )
    polls = polls.withColumn("observed", finite_or_null("payload.tempk"))
    polls = polls.selectExpr(
        "site", "ts", f"{POLL_SIDE} AS side", "poll_id AS event_id", "observed"
    )
    return messages.unionByName(polls, allowMissingColumns=True)


def parse_feed_events(
    feed: DataFrame,
    sensor_topic: str = SENSOR_TOPIC,
    threshold_topic: str | None = THRESHOLD_TOPIC,
    **extra_fields: Column,
) -> DataFrame:
    """Parse the feed's polls, readings and thresholds into ``observed``, ``reading`` and ``threshold`` columns."""
    topic = col("topic")
    filtered_feed = feed.filter(
        expr(_IS_POLL) | topic.isin(sensor_topic, threshold_topic)
    )
    threshold = when(topic == threshold_topic, json_number("payload"))
    return (
        with_reading(
            filtered_feed, when(topic == sensor_topic, col("payload")), **extra_fields
        )
        .select(
            "site",
            *FEED_ORDER,
            "observed",
            "reading",
            threshold.alias("threshold"),
            *extra_fields,
        )
        .filter(f"{_IS_POLL} OR reading IS NOT NULL OR threshold IS NOT NULL")
    )


def flag_deviation(
    df: DataFrame,
    measured_col: str,
    reference_col: str,
    threshold: str,
    verdicts: tuple[str, str] = (INCOHERENT_VERDICT, COHERENT_VERDICT),
) -> DataFrame:
    """Add the absolute ``difference``, an ``alarm`` flag if it is strictly above the threshold, and the ``verdict``.

    A null or NaN difference does not trigger an alarm.
    """
    exceeds_threshold = (col("difference") > col(threshold)) & ~isnan("difference")
    return (
        df.withColumn("difference", F.abs(col(measured_col) - col(reference_col)))
        .withColumn("alarm", exceeds_threshold.eqNullSafe(True))
        .withColumn("verdict", when(col("alarm"), verdicts[0]).otherwise(verdicts[1]))
    )


def check_events(
    events: DataFrame, ordering: Ordering, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """Return a verdict for each poll. The average and threshold default to 0 until known, and never expire."""
    enriched_events = with_running_columns(
        events,
        ordering,
        recent=last_n_values("reading", length),
        in_force=latest("threshold"),
    )
    return _compute_verdicts(
        enriched_events.filter(_IS_POLL).withColumn(
            "average", zeroifnull(array_mean("recent"))
        ),
        "in_force",
    )


def recheck_with_global_threshold(
    checks: DataFrame, events: DataFrame, ordering: Ordering = ALL_SITES
) -> DataFrame:
    """Re-evaluate each check using the latest threshold across all sites instead of its own site's."""
    polls = _checks_to_events(checks, "average", "observed")
    thresholds = events.filter("threshold IS NOT NULL").select(*FEED_ORDER, "threshold")
    return _compute_verdicts(
        as_of_join(polls, thresholds, ordering, "in_force"), "in_force.threshold"
    )


def _compute_verdicts(polls: DataFrame, threshold: str) -> DataFrame:
    threshold_expr = f"zeroifnull({threshold}) AS k"
    checks = polls.selectExpr(
        "event_id AS poll_id", "site", "ts", "average", "observed", threshold_expr
    )
    return flag_deviation(checks, "average", "observed", "k")


def _checks_to_events(checks: DataFrame, *extra_cols: str) -> DataFrame:
    return checks.selectExpr(
        "site", "ts", f"{POLL_SIDE} AS side", "poll_id AS event_id", *extra_cols
    )


def check_polls(
    feed: DataFrame, ordering: Ordering = PER_SITE, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """Return a verdict for each poll in a batch feed. Pass ``ALL_SITES`` to treat all sites as one."""
    return check_events(parse_feed_events(feed), ordering.balanced_on(feed), length)


def find_alarm_episodes(feed: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive alarms. Polls without a temperature neither extend nor end a run."""
    ordering = PER_SITE.balanced_on(feed)
    checks = _checks_to_events(
        check_polls(feed, ordering).filter("observed IS NOT NULL"),
        "alarm",
        "difference",
    )
    # Gaps and islands: a run of alarms and the check that clears it share the same count of preceding passed checks.
    return (
        with_running_columns(
            ordering.reusable(checks),
            ordering.without_copies(),
            passed=running_sum(expr("int(NOT alarm)")),
        )
        .groupBy("site", expr("passed - int(NOT alarm)"))
        .agg(
            expr("min(struct(ts, event_id)) AS first"),
            expr("max(ts) FILTER (WHERE NOT alarm) AS cleared_at"),
            expr("count_if(alarm) AS alarms"),
            expr("max(difference) FILTER (WHERE alarm) AS peak"),
        )
        .filter("alarms > 0")
        .selectExpr(
            "first.event_id AS first_poll_id",
            "site",
            "first.ts AS started_at",
            "cleared_at",
            "alarms",
            "peak",
        )
    )


def pair_polls_with_readings(
    feed: DataFrame, ordering: Ordering = PER_SITE, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """Return polls that have both a temperature and ``recent`` readings, adding ``average`` and ``difference``."""
    return (
        with_running_columns(
            parse_feed_events(feed, threshold_topic=None),
            ordering.balanced_on(feed),
            recent=last_n_values("reading", length),
        )
        .filter("observed IS NOT NULL AND size(recent) > 0")
        .select(
            "site",
            *FEED_ORDER,
            "observed",
            "recent",
            array_mean("recent").alias("average"),
        )
        .withColumn("difference", expr("abs(average - observed)"))
    )


def backtest_thresholds(
    feed: DataFrame,
    window_lengths: Sequence[int] = (1, 5, 10, 20),
    thresholds: Sequence[float] = (1, 2, 3, 5),
) -> DataFrame:
    """Count the alarms per site that each window length and threshold would have raised, in a single pass."""
    difference_cols = {
        f"gap_{n}": F.abs(array_mean(array_tail("recent", n)) - col("observed"))
        for n in window_lengths
    }
    settings_sql = ", ".join(
        f"struct({n} AS window_length, {k} AS k, count(*) AS checks, count_if(gap_{n} > {k}) AS alarms)"
        for n in window_lengths
        for k in thresholds
    )
    pairs = pair_polls_with_readings(feed, length=max(window_lengths)).withColumns(
        difference_cols
    )
    return (
        pairs.groupBy("site")
        .agg(expr(f"array({settings_sql}) AS settings"))
        .select("site", inline("settings"))
    )


def find_stale_averages(feed: DataFrame, max_age: timedelta = 3 * MINUTE) -> DataFrame:
    """Return polls whose site had no reading in the preceding ``max_age``."""
    events = parse_feed_events(feed, threshold_topic=None)
    age = seconds_between("last_reading_at", "ts")
    return (
        with_running_columns(
            events,
            PER_SITE.balanced_on(feed),
            last_reading_at=latest(expr("if(reading IS NULL, NULL, ts)")),
        )
        .filter(_IS_POLL)
        .filter(
            isnull("last_reading_at")
            | exceeds_duration("last_reading_at", "ts", max_age)
        )
        .select(
            col("event_id").alias("poll_id"),
            "site",
            "ts",
            "last_reading_at",
            age.alias("age_seconds"),
        )
    )


def compute_sensor_deviation(feed: DataFrame) -> DataFrame:
    """Compute per-sensor error statistics using the reference temperature and threshold as of each reading."""
    # Readings are the left side of this as-of lookup, so they must sort last on timestamp ties.
    feed = feed.withColumn(
        "side", when(col("topic") == SENSOR_TOPIC, POLL_SIDE + 1).otherwise(col("side"))
    )
    events = parse_feed_events(feed, sensor=get_json_string("sensor"))
    return (
        with_running_columns(
            events,
            PER_SITE.balanced_on(feed),
            trusted=latest("observed"),
            in_force=latest("threshold"),
        )
        .selectExpr(
            "site", "sensor", "reading - trusted AS error", "zeroifnull(in_force) AS k"
        )
        .filter("error IS NOT NULL")
        .groupBy("site", "sensor")
        .agg(
            expr("count(*) AS readings"),
            expr("avg(abs(error)) AS mean_abs_error"),
            expr("max(abs(error)) AS max_abs_error"),
            expr("count_if(error > greatest(k, 0)) AS too_warm"),
            expr("count_if(-error > greatest(k, 0)) AS too_cold"),
        )
    )


def join_threshold_asof(feed: DataFrame) -> DataFrame:
    """As-of join each poll to its site's threshold ``k``. ``set_by`` is the ID of the message that set it."""
    filtered_feed = feed.filter(expr(_IS_POLL) | (col("topic") == THRESHOLD_TOPIC))
    events = filtered_feed.select(
        "site", *FEED_ORDER, json_number("payload").alias("k")
    )
    polls = events.filter(_IS_POLL).drop("k")
    thresholds = events.filter("k IS NOT NULL")
    return as_of_join(
        polls, thresholds, PER_SITE.balanced_on(filtered_feed), "in_force"
    ).selectExpr(
        "event_id AS poll_id",
        "site",
        "ts",
        "zeroifnull(in_force.k) AS k",
        "in_force.event_id AS set_by",
    )


def resample_polls(polls: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Forward-fill each site's latest reference temperature at or before every tick, through the closing tick."""
    first_tick = floor_div(unix_micros("ts") - 1, to_micros(period)) + 1
    observations = polls.filter(is_finite("payload.tempk")).select(
        "site",
        "ts",
        "poll_id",
        col("payload.tempk").alias("observed"),
        first_tick.alias("first_tick"),
    )
    latest_per_tick = last_row(observations, ("ts", "poll_id"), ("site", "first_tick"))
    ticks = forward_fill(
        latest_per_tick,
        ["site"],
        "first_tick",
        "tick_no",
        through=closing_tick(polls, period),
    )
    return ticks.select(
        "site",
        period_start("tick_no", period).alias("tick"),
        "observed",
        expr("ts AS observed_at"),
    )
