"""Streaming jobs that process live page visits."""

import math
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.analytics import traffic
from tickloom.analytics.traffic import SLIDE, TOP_PAGES, WINDOW, TopPages
from tickloom.functions.clock import ALLOWED_LATENESS, to_interval_string
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ranking import top_rows
from tickloom.sinks.journal import Entry
from tickloom.sources.access_csv import read_history
from tickloom.sources.generated import (
    DEFAULT_NUM_PAGES,
    DEFAULT_VISITS_PER_SECOND,
    generate_visit_stream,
)
from tickloom.sources.tables import read_stream, read_table
from tickloom.streaming.job import StreamJob
from tickloom.streaming.progress import advance_mark


@dataclass(kw_only=True)
class _TopPageJob(StreamJob):
    """Base job that computes the top pages from ``history`` on first start and persists them across restarts."""

    history: str
    top_count: int = TOP_PAGES
    window: timedelta = WINDOW
    slide: timedelta = SLIDE

    def accesses(self) -> DataFrame:
        return read_table(self.spark, self.history, "access_log")

    def top(self) -> TopPages:
        return TopPages(self.journal.snapshot().marks["top_pages"])

    def begin(self, entry: Entry) -> None:
        entry.marks["top_pages"] = TopPages.of(self.accesses(), self.top_count).ranked


@dataclass(kw_only=True)
class _WindowUpserter(_TopPageJob):
    """Base job that upserts each batch's updated windows into the ``windows`` table."""

    output_mode = "update"

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        entry.upsert(
            "windows", batch_df, key=("page", "window_start"), ever_growing=True
        )

    def windows(self) -> DataFrame:
        """Return each top page's current ``visits`` per window and the ``difference`` from its historical count."""
        return self.read("windows")


@dataclass(kw_only=True)
class TrafficMonitor(_WindowUpserter):
    """Count live visits to the historical top pages in sliding windows, without dropping late data."""

    visits: str
    max_files: int | None = None

    def source(self) -> DataFrame:
        visits_df = read_stream(self.spark, self.visits, "page_visits", self.max_files)
        return traffic.compare_with_history(
            visits_df, self.top(), self.window, self.slide
        )


@dataclass(kw_only=True)
class TrafficReports(TrafficMonitor):
    """Rank the pages in a CSV access history, count their accesses per user, and compare them with live traffic."""

    infer_types: bool = False

    def accesses(self) -> DataFrame:
        return read_history(self.spark, self.history, self.infer_types)

    def begin(self, entry: Entry) -> None:
        super().begin(entry)
        top_pages = TopPages(entry.marks["top_pages"])
        accesses_df = self.accesses()
        ranked_table = pa.table(
            {
                "page": [page for page, _ in top_pages.ranked],
                "accesses": [count for _, count in top_pages.ranked],
            }
        )
        schema = traffic.count_accesses(accesses_df).schema
        entry.replace(
            "top_pages",
            self.spark.createDataFrame(ranked_table, schema).orderBy(
                traffic.get_ranking_order("accesses")
            ),
        )
        entry.replace(
            "user_counts",
            traffic.count_user_accesses(accesses_df, top_pages).orderBy(
                "user_id", "page"
            ),
        )

    def reports(self) -> DataFrame:
        """Return the union of the ``top``, ``user``, ``window`` and ``difference`` reports."""
        top_pages_df = self.read("top_pages").selectExpr(
            "'top' AS report", "page", "accesses AS amount"
        )
        user_counts_df = self.read("user_counts").selectExpr(
            "'user' AS report", "page", "user_id", "accesses AS amount"
        )
        window_metrics_df = self.windows().selectExpr(
            "page",
            "window_start",
            "stack(2, 'window', visits, 'difference', difference) AS (report, amount)",
        )
        reports_df = top_pages_df.unionByName(
            user_counts_df, allowMissingColumns=True
        ).unionByName(window_metrics_df, allowMissingColumns=True)
        return reports_df.select("report", "page", "user_id", "window_start", "amount")


@dataclass(kw_only=True)
class TrafficLoadTest(_WindowUpserter):
    """Run the traffic comparison on an unbounded synthetic stream of visits to random pages."""

    per_second: int = DEFAULT_VISITS_PER_SECOND
    pages: int = DEFAULT_NUM_PAGES
    seed: int = 0

    def source(self) -> DataFrame:
        visits_df = generate_visit_stream(
            self.spark, self.per_second, self.pages, self.seed
        )
        return traffic.compare_with_history(
            visits_df, self.top(), self.window, self.slide
        )


@dataclass(kw_only=True)
class FinalWindows(_TopPageJob):
    """Append each top page's final window count once the watermark passes the window, then evict its state.

    After every batch, the ``dropped`` table reports per page how many (visit, window) pairs have been received
    (``offered``), and how many of those in windows up to the last emitted one were dropped as late.
    """

    visits: str
    lateness: timedelta = ALLOWED_LATENESS

    def source(self) -> DataFrame:
        visits_df = read_stream(self.spark, self.visits, "page_visits").filter(
            "ts IS NOT NULL"
        )
        visits_df = visits_df.filter(self.top().includes())
        counts_df = traffic.count_sliding_visits(
            visits_df.withWatermark("ts", to_interval_string(self.lateness)),
            self.window,
            self.slide,
        )
        # Spark does not expose which late rows it drops, so the batch also includes one row per (visit, window) pair.
        window_end = F.window(
            "ts", to_interval_string(self.window), to_interval_string(self.slide)
        )["end"]
        return counts_df.unionByName(
            visits_df.select("page", window_end.alias("window_end")),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        windows = batch_df.groupBy("page", "window_end")
        agg_exprs = (
            F.max("window_start").alias("window_start"),
            F.max("visits").alias("visits"),
        )
        windows = entry.cache(
            windows.agg(*agg_exprs, count_if(isnull("visits")).alias("offered"))
        )
        emitted_df = windows.filter("visits IS NOT NULL").select(
            "page", "window_start", "window_end", "visits"
        )
        entry.append("windows", emitted_df)
        last_emitted_end = advance_mark(
            entry,
            "emitted",
            emitted_df.selectExpr("unix_micros(max(window_end))").first()[0],
        )
        _update_ledger(
            windows, unix_micros("window_end") <= lit(last_emitted_end), entry
        )

    def end(self, entry: Entry) -> None:
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        open_windows_df = state_df.selectExpr(
            "key.page",
            "key.window.start AS window_start",
            "key.window.end AS window_end",
            "value.count AS visits",
        )
        entry.append("windows", entry.cache(open_windows_df))
        _update_ledger(open_windows_df, lit(True), entry)


def _update_ledger(windows_df: DataFrame, is_closed: Column, entry: Entry) -> None:
    """Update the ``ledger`` of received and counted visits, compacting each page's closed windows into one row."""
    window_end = when(is_closed, None).otherwise(col("window_end")).alias("window_end")
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in ("offered", "visits"))
    ledger_df = entry.cache(
        entry.with_stored("ledger", windows_df)
        .groupBy("page", window_end)
        .agg(*sum_exprs)
    )
    entry.carry("ledger", ledger_df)
    dropped_count = expr("sum(if(window_end IS NULL, offered - visits, 0)) AS dropped")
    entry.replace(
        "dropped",
        ledger_df.groupBy("page").agg(F.sum("offered").alias("offered"), dropped_count),
    )


@dataclass(kw_only=True)
class RunningTopPages(StreamJob):
    """Maintain the ``top`` table of the top N pages by historical accesses plus all live visits.

    Totals never decrease, so only the previous top N and the pages visited in the batch need to be ranked.
    """

    history: str
    visits: str
    top_count: int = TOP_PAGES
    max_files: int | None = None

    output_mode = "update"

    def source(self) -> DataFrame:
        visits_df = read_stream(self.spark, self.visits, "page_visits", self.max_files)
        return visits_df.groupBy("page").agg(F.count("*").alias("visits"))

    def begin(self, entry: Entry) -> None:
        counts_df = entry.cache(
            traffic.count_accesses(read_table(self.spark, self.history, "access_log"))
        )
        entry.replace("history", counts_df)
        entry.replace("top", self._leaders(counts_df.selectExpr("*", "0L AS visits")))

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        visited_pages_df = join_null_safe(
            batch_df, entry.before.read("history"), ("page",), "left"
        )
        grouped_by_page = entry.with_stored("top", visited_pages_df).groupBy("page")
        candidates_df = grouped_by_page.agg(
            expr("zeroifnull(max(accesses)) AS accesses"), expr("max(visits) AS visits")
        )
        entry.replace("top", self._leaders(candidates_df))

    def _leaders(self, pages_df: DataFrame) -> DataFrame:
        totals_df = pages_df.withColumn("total", expr("accesses + visits"))
        top_pages_df = top_rows(
            totals_df, self.top_count, traffic.get_ranking_order("total")
        )
        return top_pages_df.select("place", "page", "accesses", "visits", "total")


@dataclass(kw_only=True)
class PopularPages(StreamJob):
    """Find the pages with at least ``share`` of all visits (heavy hitters) using a fixed-size frequent-items sketch.

    Count error is at most ``tolerance`` times the total visits, and no page below ``share - tolerance`` is reported.
    """

    visits: str
    share: float = 0.01
    tolerance: float = 0.002
    max_files: int | None = None

    def __post_init__(self):
        if not 0 < self.tolerance < self.share:
            raise ValueError(
                "The tolerance must be positive and smaller than the share"
            )

    def source(self) -> DataFrame:
        visits_df = read_stream(self.spark, self.visits, "page_visits", self.max_files)
        return visits_df.select("page").filter("page IS NOT NULL")

    def process(self, batch_df: DataFrame, entry: Entry) -> None:
        # The sketch's error is at most 3.5 / max_items_tracked of the total count; keep it within half the tolerance.
        max_items_tracked = math.ceil(7 / self.tolerance)
        sketch_df = batch_df.selectExpr(
            f"approx_top_k_accumulate(page, {max_items_tracked}) AS sketch",
            "count(*) AS total",
        )
        merge_exprs = [
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(total) AS total",
        ]
        entry.replace(
            "summary", entry.with_stored("summary", sketch_df).selectExpr(*merge_exprs)
        )

    def popular(self) -> DataFrame:
        """Return the popular pages and their estimated ``visits``."""
        min_share = self.share - self.tolerance / 2
        max_candidates = int(2 / min_share)
        top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
        estimates_df = self.read("summary").selectExpr("total", top_k_expr)
        return estimates_df.filter(f"count >= {min_share} * total").selectExpr(
            "item AS page", "count AS visits"
        )
