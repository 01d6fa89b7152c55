"""Deduplicate rows across batches using high-water marks instead of storing every id."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickloom.sinks.journal import Entry


class NewRecords(NamedTuple):
    """The new records in a batch, with batch statistics."""

    rows: DataFrame
    """The rows not seen in any earlier batch."""
    condition: Column
    """A predicate that is true for the new rows and false for rows from earlier batches."""
    size: int
    """The total number of rows in the batch."""
    latest: int | None
    """The maximum event time seen so far, in microseconds."""


def extract_new_records(df: DataFrame, entry: Entry, id_col: str) -> NewRecords:
    """Extract the new records from a batch of an input that arrives in ``(ts, id_col)`` order.

    The high-water mark is enough to detect duplicates in later batches. Rows below it violate the
    ordering and are quarantined in the ``out_of_order`` table rather than silently dropped.
    """
    position = f"struct(unix_micros(ts) AS micros, {id_col} AS id)"
    high_water_mark = entry.marks.get("frontier", [])
    prev_max = (
        "struct({}L AS micros, {}L AS id)".format(*high_water_mark)
        if high_water_mark
        else "NULL"
    )
    count, has_late, batch_max = df.selectExpr(
        "count(*)", f"any({position} < {prev_max})", f"max({position})"
    ).first()
    high_water_mark = entry.marks["frontier"] = max(
        high_water_mark, list(batch_max or ())
    )
    if has_late:
        entry.append("out_of_order", df.filter(f"{position} < {prev_max}"))
    is_new = expr(f"({position} <= {prev_max}) IS NOT TRUE")
    return NewRecords(
        df.filter(is_new),
        is_new,
        count,
        high_water_mark[0] if high_water_mark else None,
    )


def advance_mark(entry: Entry, mark: str, value: int | None) -> int | None:
    """Advance a high-water mark to ``value``, never decreasing it, and return its new value."""
    entry.marks[mark] = max(
        (v for v in (entry.marks.get(mark), value) if v is not None), default=None
    )
    return entry.marks[mark]


def make_entry_filter_since(start_micros: int | None) -> Callable[[dict], bool]:
    """Build a predicate on marks that selects entries which may contain rows at or after ``start_micros``.

    It selects no entries if ``start_micros`` is None. The job must advance the ``latest_ts`` mark on every batch.
    """
    return (
        lambda marks: None not in (start_micros, marks["latest_ts"])
        and marks["latest_ts"] >= start_micros
    )
