"""Queries over ``access_log``, ``access_lines`` and ``page_visits``."""

import time

from pyspark.sql import DataFrame, SparkSession

from tickloom import jobs
from tickloom.analytics import traffic
from tickloom.analytics.traffic import TopPages
from tickloom.session import new_scratch_path
from tickloom.sources.access_csv import write_history
from tickloom.sources.generated import random_page
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import load, table_path
from tickloom.streaming.traffic import (
    FinalWindows,
    PopularPages,
    RunningTopPages,
    TrafficLoadTest,
    TrafficMonitor,
    TrafficReports,
)

_LOAD_TEST_SECONDS = 2


def _history_path(folder: str) -> str:
    return table_path(folder, "access_log")


def _batch_job_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    return {
        "history": _history_path(folder),
        "visits": table_path(folder, "page_visits"),
        "output": new_scratch_path(spark),
    }


def _run_with_replay[Job](
    job: type[Job], spark: SparkSession, folder: str, **settings
) -> Job:
    with TableReplayer(spark, folder, "page_visits", by="landed_at") as replayer:
        return job(
            spark,
            visits=replayer.inbox("page_visits"),
            output=new_scratch_path(spark),
            **settings,
        ).consume(replayer)


def access_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count historical accesses per page."""
    return traffic.count_accesses(load(spark, folder, "access_log"))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most accessed pages."""
    return traffic.top_pages(load(spark, folder, "access_log"))


def user_top_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count accesses per user for each of the top five pages."""
    return jobs.report_users(
        spark, history=_history_path(folder), output=new_scratch_path(spark)
    ).read("user_counts")


def daily_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top five pages with their distinct user counts and previous-day ranks."""
    return traffic.get_daily_top_pages(load(spark, folder, "access_log"))


def approx_page_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per page using only the stored daily sketches."""
    outputs = jobs.summarize_audiences(
        spark, history=_history_path(folder), output=new_scratch_path(spark)
    )
    return traffic.estimate_page_users(outputs.read("audiences"))


def access_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion status of each raw line, with parsed fields for the lines that were loaded."""
    outputs = jobs.ingest_files(
        spark, lines=table_path(folder, "access_lines"), output=new_scratch_path(spark)
    )
    excluded_df = outputs.read("quarantine").unionByName(
        outputs.read("skipped"), allowMissingColumns=True
    )
    lines_df = outputs.read("accesses").unionByName(
        excluded_df, allowMissingColumns=True
    )
    return lines_df.select("line_id", "status", "user_id", "page", "ts")


def access_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly arrived files into the stored per-page counts and return the result."""
    lines_path = table_path(folder, "access_lines")
    outputs = jobs.merge_counts(
        spark,
        history=_history_path(folder),
        lines=lines_path,
        output=new_scratch_path(spark),
    )
    return outputs.read("counts")


def all_page_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per page in 10-second windows that slide every 4 seconds."""
    return traffic.count_sliding_visits(load(spark, folder, "page_visits"))


def window_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most visited pages per window, flagging those outside the historical top five."""
    return traffic.get_window_top_pages(
        load(spark, folder, "page_visits"),
        TopPages.of(load(spark, folder, "access_log")),
    )


def page_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each page's share of live traffic with its share of historical traffic."""
    return traffic.compute_page_share_shift(
        load(spark, folder, "access_log"), load(spark, folder, "page_visits")
    )


def visit_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the visits that could be dropped as late under each candidate watermark delay."""
    return traffic.count_late_visits(load(spark, folder, "page_visits"))


def random_page_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Generate load test input by assigning each visit a deterministic random page, keeping its timestamp."""
    return load(spark, folder, "page_visits").select(
        "visit_id", "ts", random_page("visit_id").alias("page")
    )


def history_difference_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the comparison of live and historical top-page counts from stored visits."""
    return jobs.backfill_differences(spark, **_batch_job_paths(spark, folder)).read(
        "differences"
    )


def window_update_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the window counts updated by each ten-minute batch of visits, batched by arrival time."""
    return jobs.log_window_updates(spark, **_batch_job_paths(spark, folder)).read(
        "updates"
    )


def page_visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each top page's forecast and actual visits for the last 30 minutes, which are held out from training."""
    return jobs.forecast_visits(spark, **_batch_job_paths(spark, folder)).read(
        "forecasts"
    )


def web_traffic_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the traffic job on CSV history and streamed visits, and return all four reports."""
    history_path = new_scratch_path(spark)
    write_history(load(spark, folder, "access_log"), history_path)
    return _run_with_replay(
        TrafficReports, spark, folder, history=history_path
    ).reports()


def stream_top_page_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return sliding window counts for the top pages at the end of the visit stream."""
    return (
        _run_with_replay(TrafficMonitor, spark, folder, history=_history_path(folder))
        .windows()
        .drop("accesses", "difference")
    )


def stream_history_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each top page's historical count minus its live visits, per window, at the end of the stream."""
    return (
        _run_with_replay(TrafficMonitor, spark, folder, history=_history_path(folder))
        .windows()
        .drop("accesses", "visits")
    )


def stream_windows_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return sliding window counts for the top pages, each emitted once with 10 minutes of allowed lateness."""
    return _run_with_replay(
        FinalWindows, spark, folder, history=_history_path(folder)
    ).read("windows")


def stream_running_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five pages by combined historical accesses and streamed visits."""
    return _run_with_replay(
        RunningTopPages, spark, folder, history=_history_path(folder)
    ).read("top")


def approx_popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (pages with at least 1% of streamed visits) in constant memory."""
    return _run_with_replay(PopularPages, spark, folder).popular()


def rate_visit_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traffic comparison after a short load test at 100 generated visits per second."""
    job = TrafficLoadTest(
        spark, history=_history_path(folder), output=new_scratch_path(spark)
    )
    # The first run starts the rate source's clock; the second processes the rows generated since then.
    job.drain()
    time.sleep(_LOAD_TEST_SECONDS)
    job.drain()
    return job.windows()
