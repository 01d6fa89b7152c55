"""Streaming job that throttles mailbox messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.analytics.mailbox import (
    ARRIVAL_ORDERING,
    EVENT_ORDERING,
    limits_to_events,
    messages_to_events,
    resolve_outcomes,
)
from tickloom.operators.gate import SETTING, ThrottleState
from tickloom.operators.ranking import last_row
from tickloom.operators.throttle import apply_throttle
from tickloom.sinks.journal import Entry
from tickloom.sources.tables import read_stream
from tickloom.streaming.merged import MergedFeedJob

_MESSAGE_COLUMNS = ("mail_id", "recipient", "ts", "launcher", "sender", "direction")


@dataclass(kw_only=True)
class MailboxThrottle(MergedFeedJob):
    """Pass, hold and release each recipient's messages according to its configured limits.

    Messages and limits must arrive in event-time order, within ``max_skew`` of each other. Passed and released
    messages are appended to ``delivered``; reading its files in name order preserves per-recipient arrival order.
    Held messages are buffered in ``held`` and flagged as ``stashed`` on release.
    """

    messages: str
    limits: str
    pass_limit: int = ThrottleState().pass_limit
    hold_limit: int = ThrottleState().hold_limit

    def source(self) -> DataFrame:
        messages = messages_to_events(
            read_stream(self.spark, self.messages, "mailbox_messages")
        )
        limits = limits_to_events(
            read_stream(self.spark, self.limits, "mailbox_limits")
        )
        return messages.unionByName(limits, allowMissingColumns=True)

    def advance(self, rows: DataFrame, entry: Entry) -> None:
        events = rows.withColumn("arrived", lit(True))
        batch_keys = rows.select(*EVENT_ORDERING.by).distinct()
        for table in sorted(entry.before.tables.keys() & {"gates", "held"}):
            events = events.unionByName(
                entry.before.read(table, matching=batch_keys), allowMissingColumns=True
            )
        ordering = EVENT_ORDERING.balanced_on(entry.cache(events))
        decisions = entry.cache(
            apply_throttle(
                events, ordering, ThrottleState(self.pass_limit, self.hold_limit)
            )
        )
        messages = entry.cache(resolve_outcomes(decisions, ordering))
        delivered = messages.filter("outcome != 'held'").selectExpr(
            *_MESSAGE_COLUMNS,
            "stashed OR outcome = 'released' AS stashed",
            "outcome",
            "released_by"
        )
        sort_cols = (*ARRIVAL_ORDERING.by, *ARRIVAL_ORDERING.order)
        entry.append(
            "delivered",
            delivered.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        )
        newly_held = messages.filter("outcome = 'held' AND arrived").select(
            *rows.drop("setting").columns
        )
        released = messages.filter("outcome != 'held' AND arrived IS NULL")
        entry.upsert(
            "held", newly_held, key=(*EVENT_ORDERING.by, "event_id"), deleted=released
        )
        entry.upsert(
            "gates", _build_gate_restore_events(decisions), key=EVENT_ORDERING.by
        )


def _build_gate_restore_events(decisions: DataFrame) -> DataFrame:
    """Build a setting event per recipient that restores the throttle state from just before its held messages.

    The event has no timestamp, so it sorts first in the next batch. Replaying the held messages then
    rebuilds the held count.
    """
    states = decisions.filter("gate IS NOT NULL").select(
        *EVENT_ORDERING.by, *EVENT_ORDERING.order, "gate"
    )
    restored_state = col("gate").withField("held", lit(0).cast("bigint"))
    return last_row(states, EVENT_ORDERING.order, EVENT_ORDERING.by).select(
        *EVENT_ORDERING.by, lit(SETTING).alias("kind"), restored_state.alias("setting")
    )
