"""Resample irregular events to one row per fixed-interval tick."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, zeroifnull

from tickloom.functions.clock import MINUTE, period_no

_CHUNK_SIZE = 4096


def closing_tick(df: DataFrame, period: timedelta = MINUTE, ts_col: str = "ts") -> int:
    """Return the number of the first tick after the latest timestamp, or 0 if ``df`` is empty."""
    return df.agg(zeroifnull(period_no(F.max(ts_col), period) + 1)).first()[0]


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, dropping rows with an empty range.

    Long ranges are generated in chunks, so no row ever holds a large array.
    """
    return (
        df.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")})
        .filter("_first <= _last")
        .selectExpr("*", f"explode(sequence(_first, _last, {_CHUNK_SIZE})) AS _chunk")
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least(_chunk + {_CHUNK_SIZE - 1}, _last))) AS `{output_col}`",
        )
        .drop("_first", "_last", "_chunk")
    )


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    output_col: str,
    through: int | None = None,
) -> DataFrame:
    """Forward-fill each row until its key's next row, writing the period number to ``output_col``.

    ``df`` must have at most one row per key and ``period_col``, so each window partition is bounded by
    the time span rather than the event volume. If ``through`` is given, each key's last row is filled
    up to and including that period.
    """
    next_period = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    return explode_range(
        df,
        output_col,
        col(period_col),
        coalesce(next_period - 1, lit(through), col(period_col)),
    )
