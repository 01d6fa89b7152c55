"""Periodic heartbeat checks: which nodes are alive at each tick, and how many ticks each has missed."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from tickloom.functions.clock import MINUTE, period_no, period_start
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import next_row, with_running_columns
from tickloom.operators.ticks import explode_range

NODE_KEY = ("gateway", "node")
HEARTBEAT_ORDER = ("ts", "beat_id")
HEARTBEAT_COLUMNS = (*NODE_KEY, *HEARTBEAT_ORDER, "parent")
NODE_ORDERING = Ordering(NODE_KEY, HEARTBEAT_ORDER, copies=True)


@dataclass(frozen=True)
class LivenessSweep:
    """A liveness check, run every ``period``, that marks a node dead after ``max_missed`` missed ticks.

    The missed count is 0 at the first tick strictly after a heartbeat and increases by one at each
    later tick. Any heartbeat marks the node alive again.
    """

    period: timedelta = MINUTE
    max_missed: int = 3

    def __post_init__(self):
        if self.period <= timedelta(0) or self.max_missed < 1:
            raise ValueError(
                "A sweep needs a positive period and must allow at least one miss"
            )

    def spans(
        self, heartbeats: DataFrame, ordering: Ordering = NODE_ORDERING
    ) -> DataFrame:
        """Return the last heartbeat per key and ``period``; earlier ones do not affect the sweep.

        Each row is valid for the ticks after ``period`` up to and including ``next_period``, the
        period of the key's next heartbeat at ``next_ts``.
        """
        period_cols = {
            "period": period_no("ts", self.period),
            "next_period": period_no("_next.ts", self.period),
        }
        return (
            with_running_columns(heartbeats, ordering, _next=next_row("ts"))
            .withColumns({**period_cols, "next_ts": col("_next.ts")})
            .filter("NOT next_period <=> period")
            .drop("_next")
        )

    def ticks(
        self,
        spans: DataFrame,
        through: int,
        after: int | None = None,
        alive: bool | None = None,
    ) -> DataFrame:
        """Explode each span into one row per ``tick`` it covers, adding ``missed`` and ``alive``.

        Only tick numbers in ``(after, through]`` are generated. If ``alive`` is set, only ticks
        with that liveness state are generated.
        """
        first_tick = self.death() if alive is False else col("period") + 1
        last_tick = least(
            "next_period", lit(through), *([self.death() - 1] if alive else [])
        )
        ticks = explode_range(
            spans,
            "_tick",
            first_tick if after is None else greatest(first_tick, lit(after + 1)),
            last_tick,
        )
        return ticks.withColumns(
            {
                "tick": period_start("_tick", self.period),
                "missed": expr("_tick - period - 1"),
                "alive": col("_tick") < self.death(),
            }
        ).drop("_tick")

    def death(self) -> Column:
        """Return the tick number at which a node whose last heartbeat was in ``period`` is marked dead."""
        return expr(f"period + {self.max_missed + 1}")
