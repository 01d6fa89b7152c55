"""Base class for jobs that merge two inputs into one stream, ordered by event time and then ``side`` (0 or 1)."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import to_micros
from tickloom.sinks.journal import Entry
from tickloom.streaming.job import RowStreamJob

_POSITION_EXPR = "struct(unix_micros(ts) AS micros, side)"
_INITIAL_POSITION = [-(2**62), 0]


@dataclass(kw_only=True)
class MergedFeedJob(RowStreamJob):
    """Pass each merged row to :meth:`advance` once. Rows with the same timestamp and side may arrive in any order.

    Rows are buffered until the slower input catches up, for at most ``max_skew`` of event time. Late rows,
    which arrive behind the watermark, are quarantined in the ``out_of_order`` table.
    """

    max_skew: timedelta = timedelta(0)

    @abstractmethod
    def advance(self, rows: DataFrame, entry: Entry) -> None:
        """Process the next rows of the merged stream, which include ``ts``, ``side`` and ``event_id``."""

    def process(self, rows: DataFrame, entry: Entry) -> None:
        prev_watermark, max_seen = entry.marks.get(
            "done", _INITIAL_POSITION
        ), entry.marks.get("heard", [_INITIAL_POSITION] * 2)
        max_exprs = (
            f"max({_POSITION_EXPR}) FILTER (WHERE side = {side})" for side in range(2)
        )
        is_late = _position_predicate("<", prev_watermark)
        is_tied = _position_predicate("=", prev_watermark)
        has_late, has_ties, *batch_maxes = rows.selectExpr(
            f"any({is_late})", f"any({is_tied})", *max_exprs
        ).first()
        max_seen = entry.marks["heard"] = [
            max(prev, list(curr or ())) for prev, curr in zip(max_seen, batch_maxes)
        ]
        latest_micros, latest_side = max(max_seen)
        watermark = entry.marks["done"] = max(
            min(max_seen), [latest_micros - to_micros(self.max_skew), latest_side]
        )

        if has_late:
            entry.append("out_of_order", rows.filter(is_late))
        new_df = rows.filter(_position_predicate(">", prev_watermark))
        if has_ties:
            new_df = new_df.unionByName(
                rows.filter(is_tied).join(
                    entry.before.read("last_ids"), "event_id", "left_anti"
                )
            )
        if self.max_skew:
            new_df = entry.with_stored("waiting", new_df)
            entry.carry("waiting", new_df.filter(_position_predicate(">", watermark)))
            new_df = new_df.filter(_position_predicate("<=", watermark))
        last_ids = new_df.filter(_position_predicate("=", watermark)).select("event_id")
        entry.carry(
            "last_ids",
            (
                entry.with_stored("last_ids", last_ids)
                if watermark == prev_watermark
                else last_ids
            ),
        )
        self.advance(new_df, entry)

    def end(self, entry: Entry) -> None:
        if self.max_skew:
            buffered_df = entry.before.read("waiting")
            entry.carry("waiting", buffered_df.limit(0))
            self.advance(buffered_df, entry)


def _position_predicate(operator: str, position: list[int]) -> str:
    return f"{_POSITION_EXPR} {operator} struct({position[0]}L AS micros, {position[1]} AS side)"
