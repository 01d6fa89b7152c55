"""Window functions that give exact results when skewed keys are split into slices.

:func:`with_running_columns` evaluates each function within every slice, aggregates each slice of a
split key to one summary row, uses the summaries to compute each slice's carry-over from the other
slices, and merges that into the slice's rows. Without split keys the plan is a plain window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.columns import as_column
from tickloom.functions.numbers import array_tail
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ordering import SLICE_COLUMN, Ordering


class WindowFrames:
    """Window specs that share the same partition and order columns."""

    def __init__(self, by: tuple[str, ...], order: tuple[str, ...]):
        self.group = Window.partitionBy(*by)
        self.order = order

    @cached_property
    def ordered(self) -> WindowSpec:
        return self.group.orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def before(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    def onwards(self, skip: int = 0) -> WindowSpec:
        """Return a frame of all rows at least ``skip`` rows ahead, with the nearest row last.

        The sort is reversed because Spark takes quadratic time on unbounded following frames.
        """
        return self.group.orderBy(*map(desc, self.order)).rowsBetween(
            Window.unboundedPreceding, -skip
        )

    def last_present(self, value: Column, count: int) -> Column:
        """Return the last ``count`` non-null values up to the current row, or null if there are none."""
        non_null_window = self.group.orderBy(value.isNull(), *self.order).rowsBetween(
            1 - count, 0
        )
        trailing_values = when(
            value.isNotNull(), collect_list(value).over(non_null_window)
        )
        return last(trailing_values, ignorenulls=True).over(self.so_far)


@dataclass(frozen=True)
class RunningFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowFrames], Column]
    """Compute the local value from the rows of one slice."""
    summary: Callable[[Column, Column], Column]
    """Aggregate a slice, given the ``within`` value and the row's position."""
    inherit: Callable[[Column, WindowFrames], Column]
    """Compute a slice's carry-over from the summaries of the key's other slices."""
    merge: Callable[[Column, Column], Column]
    """Combine the ``within`` value with the carry-over, which may be null."""


def with_running_columns(
    df: DataFrame, ordering: Ordering, **columns: RunningFunction
) -> DataFrame:
    """Add the named running columns to ``df``, which must be deterministic across evaluations."""
    if conflicting_names := columns.keys() & set(df.columns):
        raise ValueError(
            f"The input already has columns named {sorted(conflicting_names)}"
        )
    ordering = ordering.balanced_on(df)
    row_frames = WindowFrames(ordering.group, ordering.order)
    local_cols = {name: func.within(row_frames) for name, func in columns.items()}
    local_df = ordering.arrange(df).withColumns(local_cols)
    if not ordering.splits_keys:
        return local_df

    slice_frames = WindowFrames(ordering.by, (SLICE_COLUMN,))
    position = struct(*ordering.order)
    summary_cols = [
        func.summary(col(name), position).alias(name) for name, func in columns.items()
    ]
    if ordering.copies:
        # Filter out unsplit keys only after the aggregation, so that both branches share one scan and one shuffle.
        is_split = bool_or(ordering.is_split()).alias("_split")
        summary_df = (
            local_df.groupBy(*ordering.group)
            .agg(*summary_cols, is_split)
            .filter("_split")
        )
    else:
        # Without deduplication, most summaries are plain aggregates that do not shuffle the input rows.
        split_df = (
            ordering.with_slice(df).withColumns(local_cols).filter(ordering.is_split())
        )
        summary_df = split_df.groupBy(*ordering.group).agg(*summary_cols)
    carry_df = summary_df.select(
        *ordering.group,
        *(
            func.inherit(col(name), slice_frames).alias(f"_inherited_{name}")
            for name, func in columns.items()
        ),
    )
    merged_cols = {
        name: func.merge(col(name), col(f"_inherited_{name}"))
        for name, func in columns.items()
    }
    # Safe to broadcast: there is one carry-over row per slice, and the ordering caps the number of slices.
    joined_df = join_null_safe(local_df, broadcast(carry_df), ordering.group, "left")
    return joined_df.withColumns(merged_cols).select(*df.columns, *columns)


def as_of_join(
    probes: DataFrame, updates: DataFrame, ordering: Ordering, output_col: str
) -> DataFrame:
    """Add to each probe row the latest preceding update for its key, as a struct, or null if there is none.

    Both tables must have the ordering's columns; an order column that differs between the tables
    breaks ties on equal timestamps.
    """
    update_struct = struct(*updates.drop(*ordering.by).columns)
    union_df = probes.unionByName(
        updates.withColumn("_update", update_struct), allowMissingColumns=True
    )
    filled_df = with_running_columns(
        union_df.select(*probes.columns, "_update"),
        ordering,
        **{output_col: latest("_update")},
    )
    return filled_df.filter("_update IS NULL").drop("_update")


def row_index() -> RunningFunction:
    """Compute the zero-based row index within each key."""
    return RunningFunction(
        within=lambda row_frames: row_number().over(row_frames.ordered).cast("bigint")
        - 1,
        summary=lambda local, position: F.count("*"),
        inherit=lambda counts, slice_frames: F.sum(counts).over(slice_frames.before),
        merge=lambda local, carry: local + zeroifnull(carry),
    )


def running_sum(value: Column | str) -> RunningFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return RunningFunction(
        within=lambda row_frames: F.sum(value).over(row_frames.so_far),
        summary=lambda local, position: F.sum(value),
        inherit=lambda sums, slice_frames: F.sum(sums).over(slice_frames.before),
        merge=lambda local, carry: local + zeroifnull(carry),
    )


def running_max(value: Column | str) -> RunningFunction:
    """Compute the cumulative maximum, including the current row."""
    return RunningFunction(
        within=lambda row_frames: F.max(value).over(row_frames.so_far),
        summary=lambda local, position: F.max(value),
        inherit=lambda max_values, slice_frames: F.max(max_values).over(
            slice_frames.before
        ),
        merge=greatest,
    )


def latest(value: Column | str) -> RunningFunction:
    """Forward-fill with the last non-null value at or before the current row."""
    return RunningFunction(
        within=lambda row_frames: last(value, ignorenulls=True).over(row_frames.so_far),
        summary=lambda local, position: max_by(value, when(isnotnull(value), position)),
        inherit=lambda last_values, slice_frames: last(
            last_values, ignorenulls=True
        ).over(slice_frames.before),
        merge=coalesce,
    )


def next_non_null(value: Column | str) -> RunningFunction:
    """Backward-fill with the first non-null value at or after the current row."""
    return RunningFunction(
        within=lambda row_frames: last(value, ignorenulls=True).over(
            row_frames.onwards()
        ),
        summary=lambda local, position: min_by(value, when(isnotnull(value), position)),
        inherit=lambda first_values, slice_frames: last(
            first_values, ignorenulls=True
        ).over(slice_frames.onwards(skip=1)),
        merge=coalesce,
    )


def previous_row(*col_names: str) -> RunningFunction:
    """Get the given columns of the previous row as a struct, or null for a key's first row."""
    row_struct = struct(*col_names)
    return RunningFunction(
        within=lambda row_frames: lag(row_struct).over(row_frames.ordered),
        summary=lambda local, position: max_by(row_struct, position),
        inherit=lambda last_values, slice_frames: lag(last_values).over(
            slice_frames.ordered
        ),
        merge=coalesce,
    )


def next_row(*col_names: str) -> RunningFunction:
    """Get the given columns of the next row as a struct, or null for a key's last row."""
    row_struct = struct(*col_names)
    return RunningFunction(
        within=lambda row_frames: lead(row_struct).over(row_frames.ordered),
        summary=lambda local, position: min_by(row_struct, position),
        inherit=lambda first_values, slice_frames: lead(first_values).over(
            slice_frames.ordered
        ),
        merge=coalesce,
    )


def last_n_values(value: Column | str, count: int) -> RunningFunction:
    """Collect up to ``count`` most recent non-null values at or before the current row, oldest first."""
    if count < 1:
        raise ValueError("A trailing window holds at least one value")

    def compute_carry(tails: Column, slice_frames: WindowFrames) -> Column:
        recent_tails = slice_frames.last_present(when(size(tails) > 0, tails), count)
        return lag(array_tail(flatten(recent_tails), count)).over(slice_frames.ordered)

    return RunningFunction(
        within=lambda row_frames: coalesce(
            row_frames.last_present(as_column(value), count), array()
        ),
        summary=max_by,
        inherit=compute_carry,
        merge=lambda local, carry: coalesce(
            array_tail(concat(carry, local), count), local
        ),
    )
