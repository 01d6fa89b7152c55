"""Time arithmetic on integer epoch microseconds, independent of the session time zone.

Time is bucketed into fixed-length periods numbered from the epoch. *Tick* ``n`` is the start of
period ``n``, so the first tick strictly after a timestamp in period ``n`` is ``n + 1``.
"""

from collections.abc import Iterable
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.columns import as_column
from tickloom.functions.numbers import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ALLOWED_LATENESS = timedelta(minutes=10)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def period_no(ts: Column | str, period: timedelta = MINUTE) -> Column:
    """Return the index of the period that contains ``ts``."""
    return floor_div(unix_micros(ts), to_micros(period))


def period_start(period_index: Column | str, period: timedelta = MINUTE) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return timestamp_micros(as_column(period_index) * to_micros(period))


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return period_start(period_no(ts, period), period)


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return date_from_unix_date(period_no(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the hour of day of ``ts`` in UTC."""
    return pmod(period_no(ts, HOUR), lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def exceeds_duration(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Check whether ``end`` is strictly more than ``duration`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > to_micros(duration)


def build_time_range_filter(
    ts: str, ranges: Iterable[tuple[int, int]], max_ranges: int = 32
) -> Column:
    """Build a pushdown-friendly filter matching all timestamps in the inclusive epoch-microsecond ``ranges``.

    Adjacent ranges are merged to stay within ``max_ranges``, so the filter may also match the gaps between them.
    """
    ranges = sorted(ranges)
    merged_ranges = [
        (chunk[0][0], max(end for _, end in chunk))
        for chunk in batched(ranges, len(ranges) // max_ranges + 1)
    ]
    predicates = (
        f"`{ts}` BETWEEN timestamp_micros({start}L) AND timestamp_micros({end}L)"
        for start, end in merged_ranges
    )
    return expr(" OR ".join(predicates) or "false")
