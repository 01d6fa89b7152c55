"""Web traffic analytics: rank pages by historical accesses and compare live visits against them.

``accesses`` has ``user_id``, ``page`` and ``ts``; ``visits`` has ``visit_id``, ``page``, ``ts`` and
``landed_at``. Duplicate rows count as separate events. Rankings break ties by ascending page, nulls
last. A null page is ranked like any other but never matches another page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.clock import to_interval_string, utc_date
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import top_rows
from tickloom.operators.running import row_index, running_max, with_running_columns
from tickloom.session import materialize

TOP_PAGES = 5
WINDOW = timedelta(seconds=10)
SLIDE = timedelta(seconds=4)
LATENESS_BOUNDS = (0, 10, 60, 600, 1800)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class TopPages:
    """The most accessed pages as ``(page, accesses)`` pairs, collected once for downstream queries.

    As literals, they can be pushed down to file scans as filters and stay fixed while a stream runs.
    """

    ranked: Sequence[Sequence]

    @classmethod
    def of(cls, accesses: DataFrame, count: int = TOP_PAGES) -> "TopPages":
        top_pages = (
            count_accesses(accesses)
            .orderBy(*get_ranking_order("accesses"))
            .limit(count)
        )
        return cls([tuple(row) for row in top_pages.collect()])

    @property
    def pages(self) -> list:
        return [page for page, _ in self.ranked if page is not None]

    def includes(self) -> Column:
        """Return a predicate that checks whether the row's ``page`` is a top page."""
        return col("page").isin(self.pages)

    def accesses(self) -> Column:
        """Look up the historical access count of the row's ``page``; null unless it is a top page."""
        cases = [
            when(col("page") == page, count)
            for page, count in self.ranked
            if page is not None
        ]
        return coalesce(*cases, lit(None)).cast("bigint")


def get_ranking_order(count_col: str) -> list[Column]:
    """Return the sort order for ranking pages: ``count_col`` descending, then page ascending."""
    return [desc(count_col), asc_nulls_last("page")]


def count_accesses(accesses: DataFrame) -> DataFrame:
    """Count the ``accesses`` per ``page``."""
    return accesses.groupBy("page").agg(F.count("*").alias("accesses"))


def top_pages(accesses: DataFrame, count: int = TOP_PAGES) -> DataFrame:
    """Return the most accessed pages, with their rank in ``place``."""
    return top_rows(
        count_accesses(accesses), count, get_ranking_order("accesses")
    ).select("place", "page", "accesses")


def count_user_accesses(accesses: DataFrame, top_pages: TopPages) -> DataFrame:
    """Count accesses per user and top page; null user IDs are grouped as a single user."""
    return (
        accesses.filter(top_pages.includes())
        .groupBy("user_id", "page")
        .agg(F.count("*").alias("accesses"))
    )


def count_sliding_visits(
    visits: DataFrame, window: timedelta = WINDOW, slide: timedelta = SLIDE
) -> DataFrame:
    """Count visits per page in epoch-aligned, half-open sliding windows, for batch or streaming input."""
    return (
        visits.filter("page IS NOT NULL")
        .groupBy(
            "page",
            F.window("ts", to_interval_string(window), to_interval_string(slide)),
        )
        .count()
        .selectExpr(
            "page",
            "window.start AS window_start",
            "window.end AS window_end",
            "count AS visits",
        )
    )


def compare_with_history(
    visits: DataFrame,
    top_pages: TopPages,
    window: timedelta = WINDOW,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Return sliding-window counts for the top pages, with ``difference`` as historical accesses minus visits."""
    return (
        count_sliding_visits(visits.filter(top_pages.includes()), window, slide)
        .select(
            "page",
            "window_start",
            "window_end",
            top_pages.accesses().alias("accesses"),
            "visits",
        )
        .withColumn("difference", expr("accesses - visits"))
    )


def compute_window_updates(
    visits: DataFrame,
    batch_start: Column,
    window: timedelta = WINDOW,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """For each batch, return the cumulative visit counts of the sliding windows it updates."""
    window_start = F.window(
        "ts", to_interval_string(window), to_interval_string(slide)
    )["start"]
    batch_counts = visits.groupBy(
        batch_start.alias("batch_start"), "page", window_start.alias("window_start")
    ).count()
    running_total = "sum(count) OVER (PARTITION BY page, window_start ORDER BY batch_start) AS visits"
    return batch_counts.selectExpr("batch_start", "page", "window_start", running_total)


def get_window_top_pages(
    visits: DataFrame, top_pages: TopPages, count: int = TOP_PAGES
) -> DataFrame:
    """Return the most visited pages per window; ``newcomer`` flags those outside the historical top pages."""
    window_top_pages = top_rows(
        count_sliding_visits(visits),
        count,
        get_ranking_order("visits"),
        by=["window_start"],
    )
    return window_top_pages.select(
        "window_start",
        "place",
        "page",
        "visits",
        (~top_pages.includes()).alias("newcomer"),
    )


def get_daily_top_pages(accesses: DataFrame, count: int = TOP_PAGES) -> DataFrame:
    """Return the top pages per UTC day, with their distinct ``users`` and ``previous_place``.

    ``previous_place`` is the page's rank among all pages on the previous day.
    """
    counts = (
        accesses.filter("ts IS NOT NULL")
        .groupBy(utc_date("ts").alias("access_date"), "page")
        .agg(F.count("*").alias("accesses"), count_distinct("user_id").alias("users"))
    )
    with_sort_keys = materialize(counts).selectExpr(
        "*", "-accesses AS fewer", "page IS NULL AS unknown"
    )
    ranked = with_running_columns(
        with_sort_keys,
        Ordering(("access_date",), ("fewer", "unknown", "page")),
        ahead=row_index(),
    )
    previous_ranks = ranked.selectExpr(
        "date_add(access_date, 1) AS access_date", "page", "ahead + 1 AS previous_place"
    )
    daily_top_pages = top_rows(
        with_sort_keys, count, get_ranking_order("accesses"), by=["access_date"]
    )
    joined = join_null_safe(
        daily_top_pages, previous_ranks, ("access_date", "page"), "left"
    )
    return joined.select(
        "access_date", "place", "page", "accesses", "users", "previous_place"
    )


def compute_page_share_shift(accesses: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each page's share of historical and live traffic, with ``lift`` as the live-to-historical ratio."""
    accesses = accesses.filter("page IS NOT NULL")
    visits = visits.filter("page IS NOT NULL")
    combined = accesses.selectExpr("page", "false AS live").unionByName(
        visits.selectExpr("page", "true AS live")
    )
    return (
        combined.groupBy("page")
        .agg(expr("count_if(NOT live) AS accesses"), expr("count_if(live) AS visits"))
        .withColumn(
            "history_share",
            try_divide("accesses", accesses.select(F.count("*")).scalar()),
        )
        .withColumn(
            "live_share", try_divide("visits", visits.select(F.count("*")).scalar())
        )
        .withColumn("lift", try_divide("live_share", "history_share"))
    )


def count_late_visits(
    visits: DataFrame, bounds: Sequence[int] = LATENESS_BOUNDS
) -> DataFrame:
    """For each bound in seconds, count the visits that lagged the max ``ts`` seen on arrival by more than that."""
    event_times = visits.filter("ts IS NOT NULL").select(
        "landed_at", "visit_id", unix_micros("ts").alias("micros")
    )
    with_max_ts = with_running_columns(
        event_times,
        Ordering((), ("landed_at", "visit_id")),
        newest=running_max("micros"),
    )
    bound_structs = ", ".join(
        f"struct({bound} AS bound_seconds, count(*) AS visits, "
        f"count_if(newest - micros > {bound * 1_000_000}) AS late_visits)"
        for bound in bounds
    )
    return with_max_ts.selectExpr(f"array({bound_structs}) AS bounds").select(
        inline("bounds")
    )


def build_daily_user_sketches(accesses: DataFrame) -> DataFrame:
    """Return the access count and a HyperLogLog sketch of users per page and UTC date (null if ``ts`` is null)."""
    return (
        accesses.filter("page IS NOT NULL AND user_id IS NOT NULL")
        .groupBy("page", utc_date("ts").alias("access_date"))
        .agg(
            F.count("*").alias("accesses"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("audience"),
        )
    )


def estimate_page_users(daily_sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into total accesses and estimated distinct ``users`` per page."""
    users = hll_sketch_estimate(hll_union_agg("audience"))
    return daily_sketches.groupBy("page").agg(
        F.sum("accesses").alias("accesses"), users.alias("users")
    )
