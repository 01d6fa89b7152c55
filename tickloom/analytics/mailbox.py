"""Throttling of messages delivered to worker mailboxes.

``messages`` and ``limits`` follow the ``mailbox_messages`` and ``mailbox_limits`` schemas. A
message's ``outcome`` is ``passed``, ``released`` or, if it has not been released yet, ``held``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.clock import MINUTE, period_no, period_start
from tickloom.operators.gate import (
    COUNTED,
    EXEMPT,
    PASS,
    RELEASE,
    SETTING,
    ThrottleState,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import last_row
from tickloom.operators.running import (
    next_row,
    row_index,
    running_sum,
    with_running_columns,
    next_non_null,
)
from tickloom.operators.throttle import limits_setting, apply_throttle
from tickloom.operators.ticks import explode_range
from tickloom.session import materialize

ARRIVAL_ORDERING = Ordering(("recipient",), ("ts", "mail_id"))
EVENT_ORDERING = Ordering(("recipient",), ("ts", "side", "event_id"))
LIMITS_SIDE, MESSAGE_SIDE = range(2)

_DECISION_COLUMNS = ("mail_id", "recipient", "outcome", "released_by")


def _assign_cycles(messages: DataFrame, throttle: ThrottleState) -> DataFrame:
    """Assign each message to a pass/hold cycle based on its position in the mailbox.

    Position alone determines the outcome when there are no exemptions or limit changes.
    ``held_before`` counts the messages held ahead of this one, and is negative if it passes.
    """
    pass_count = max(throttle.pass_limit, 0)
    cycle_length = pass_count + max(throttle.hold_limit, 2)
    return with_running_columns(
        messages.select("mail_id", "recipient", "ts"),
        ARRIVAL_ORDERING,
        place=row_index(),
    ).selectExpr(
        "*",
        f"place div {cycle_length} AS cycle",
        f"place % {cycle_length} - {pass_count} AS held_before",
        f"place % {cycle_length} = {cycle_length - 1} AS releases",
    )


def _with_releases(messages: DataFrame, throttle: ThrottleState) -> DataFrame:
    cycle_window = "OVER (PARTITION BY recipient, cycle)"
    outcome_expr = "CASE WHEN held_before < 0 THEN 'passed' WHEN releaser IS NULL THEN 'held' ELSE 'released' END"
    return (
        _assign_cycles(messages, throttle)
        .selectExpr(
            "*",
            f"max(if(releases, mail_id, NULL)) {cycle_window} AS releaser",
            f"max(if(releases, ts, NULL)) {cycle_window} AS released_at",
        )
        .selectExpr(
            "*",
            f"{outcome_expr} AS outcome",
            "if(held_before < 0, NULL, releaser) AS released_by",
        )
    )


def throttle_with_fixed_limits(
    messages: DataFrame, throttle: ThrottleState = ThrottleState()
) -> DataFrame:
    """Return each message's outcome when all recipients share the same limits and nothing is exempt."""
    return _with_releases(messages, throttle).select(*_DECISION_COLUMNS)


def compute_throttle_delays(
    messages: DataFrame, throttle: ThrottleState = ThrottleState()
) -> DataFrame:
    """Compute per-recipient outcome counts and delays, in seconds, under :func:`throttle_with_fixed_limits`."""
    wait_micros_expr = (
        "if(outcome = 'released', unix_micros(released_at) - unix_micros(ts), NULL)"
    )
    return (
        _with_releases(messages, throttle)
        .groupBy("recipient")
        .agg(
            expr("count_if(outcome = 'passed') AS passed"),
            expr("count_if(outcome = 'released') AS released"),
            expr("count_if(outcome = 'held') AS still_held"),
            expr(f"avg({wait_micros_expr}) / 1e6 AS mean_wait"),
            expr(f"max({wait_micros_expr}) / 1e6 AS max_wait"),
            expr("min(ts) FILTER (WHERE outcome = 'held') AS held_since"),
        )
    )


def compute_throttle_backlog(
    messages: DataFrame,
    throttle: ThrottleState = ThrottleState(),
    period: timedelta = MINUTE,
) -> DataFrame:
    """Count ``held`` messages and throttled (``resting``) recipients per tick under :func:`throttle_with_fixed_limits`."""
    deltas = (
        _assign_cycles(messages, throttle)
        .groupBy((period_no("ts", period) + 1).alias("from_tick"))
        .agg(
            expr(
                "sum(if(releases, -held_before, int(held_before >= 0))) AS held_change"
            ),
            expr("sum(int(held_before = 0) - int(releases)) AS resting_change"),
        )
    )
    running_totals = with_running_columns(
        materialize(deltas),
        Ordering((), ("from_tick",)),
        held=running_sum("held_change"),
        resting=running_sum("resting_change"),
        following=next_row("from_tick"),
    )
    ticks = explode_range(
        running_totals,
        "tick_no",
        col("from_tick"),
        expr("coalesce(following.from_tick - 1, from_tick)"),
    )
    return ticks.select(
        period_start("tick_no", period).alias("tick"), "held", "resting"
    )


def throttle_with_exemptions(
    messages: DataFrame,
    limits: DataFrame,
    default_throttle: ThrottleState = ThrottleState(),
) -> DataFrame:
    """Return each message's outcome as if its recipient's latest limits had applied from the start."""
    messages = messages_to_events(messages).select(
        *EVENT_ORDERING.by, *EVENT_ORDERING.order, "kind"
    )
    latest_limits = last_row(limits, ("ts", "config_id"), ("recipient",))
    initial_limit_events = limits_to_events(latest_limits).withColumn("ts", lit(None))
    events = messages.unionByName(initial_limit_events, allowMissingColumns=True)
    ordering = EVENT_ORDERING.balanced_on(messages)
    return resolve_outcomes(
        ordering.reusable(apply_throttle(events, ordering, default_throttle)), ordering
    ).select(*_DECISION_COLUMNS)


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert messages to throttle events. Self-sent and previously held (``stashed``) messages are exempt."""
    return messages.withColumnRenamed("mail_id", "event_id").selectExpr(
        "*",
        f"{MESSAGE_SIDE} AS side",
        f"if(stashed OR launcher <=> recipient, {EXEMPT}, {COUNTED}) AS kind",
    )


def limits_to_events(limits: DataFrame) -> DataFrame:
    """Convert limits to throttle events, which sort before messages with the same timestamp."""
    settings = limits.withColumn("setting", limits_setting("pass_limit", "hold_limit"))
    return settings.selectExpr(
        "recipient",
        "ts",
        f"{LIMITS_SIDE} AS side",
        "config_id AS event_id",
        f"{SETTING} AS kind",
        "setting",
    )


def resolve_outcomes(decisions: DataFrame, ordering: Ordering) -> DataFrame:
    """Filter throttle decisions to messages and add their ``outcome`` and ``released_by`` columns."""
    messages = decisions.filter(f"kind != {SETTING}").drop("setting", "gate")
    with_releaser = with_running_columns(
        messages,
        ordering,
        releaser=next_non_null(expr(f"if(action = {RELEASE}, event_id, NULL)")),
    )
    return with_releaser.selectExpr(
        "*",
        "event_id AS mail_id",
        f"CASE WHEN action = {PASS} THEN 'passed' WHEN releaser IS NULL THEN 'held' ELSE 'released' END AS outcome",
        f"if(action = {PASS}, NULL, releaser) AS released_by",
    )
