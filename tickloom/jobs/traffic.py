"""Batch jobs over the access history and stored visits."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickloom.analytics import forecast, traffic
from tickloom.analytics.traffic import TOP_PAGES, TopPages
from tickloom.functions.clock import MINUTE, floor_time, period_start, utc_date
from tickloom.operators.ticks import closing_tick
from tickloom.session import materialize
from tickloom.sinks.journal import Journal, Snapshot
from tickloom.sources.tables import read_table


def report_users(
    spark: SparkSession, *, history: str, output: str, top_count: int = TOP_PAGES
) -> Snapshot:
    """Publish ``user_counts``, each user's access counts for the top pages, sorted by user and page."""
    accesses_df = read_table(spark, history, "access_log")
    counts_df = traffic.count_user_accesses(
        accesses_df, TopPages.of(accesses_df, top_count)
    )
    return Journal(spark, output).publish(
        user_counts=counts_df.orderBy("user_id", "page")
    )


def backfill_differences(
    spark: SparkSession,
    *,
    history: str,
    visits: str,
    output: str,
    top_count: int = TOP_PAGES
) -> Snapshot:
    """Write ``differences`` partitioned by the UTC date of the window start, overwriting only affected partitions."""
    top_pages = TopPages.of(read_table(spark, history, "access_log"), top_count)
    differences_df = traffic.compare_with_history(
        read_table(spark, visits, "page_visits"), top_pages
    )
    journal = Journal(spark, output)
    with journal.entry() as entry:
        dated_df = differences_df.withColumn("window_date", utc_date("window_start"))
        entry.replace_partitions("differences", dated_df, "window_date")
    return journal.snapshot()


def log_window_updates(
    spark: SparkSession,
    *,
    history: str,
    visits: str,
    output: str,
    batch: timedelta = 10 * MINUTE
) -> Snapshot:
    """Upsert into ``updates`` the window counts changed by each ``batch`` of visits, grouped by arrival time.

    All batches are computed in a single pass. A rerun writes only rows that are new or whose count has
    changed, which completes any batch that was still open when it was first logged.
    """
    top_pages = TopPages.of(read_table(spark, history, "access_log"))
    top_page_visits_df = read_table(spark, visits, "page_visits").filter(
        top_pages.includes()
    )
    updates_df = traffic.compute_window_updates(
        top_page_visits_df, floor_time("landed_at", batch)
    )
    journal = Journal(spark, output)
    with journal.entry() as entry:
        changed_df = updates_df.subtract(
            entry.before.read("updates", updates_df.schema)
        ).sortWithinPartitions("batch_start")
        entry.upsert(
            "updates",
            changed_df,
            key=("batch_start", "page", "window_start"),
            ever_growing=True,
        )
    return journal.snapshot()


def summarize_audiences(spark: SparkSession, *, history: str, output: str) -> Snapshot:
    """Publish ``audiences``: a bounded-size sketch per page and date, for estimating distinct users over any period."""
    return Journal(spark, output).publish(
        audiences=traffic.build_daily_user_sketches(
            read_table(spark, history, "access_log")
        )
    )


def forecast_visits(
    spark: SparkSession,
    *,
    history: str,
    visits: str,
    output: str,
    test_minutes: int = 30
) -> Snapshot:
    """Publish a ``model`` trained before the last ``test_minutes``, with holdout ``forecasts`` and ``quality`` metrics."""
    top_pages = TopPages.of(read_table(spark, history, "access_log"))
    visits_df = read_table(spark, visits, "page_visits")
    end_minute = closing_tick(visits_df)
    holdout_range = range(end_minute - test_minutes, end_minute)
    pages = [] if visits_df.filter("ts IS NOT NULL").isEmpty() else top_pages.pages
    features_df = materialize(
        forecast.build_minute_features(visits_df, pages, holdout_range)
    )
    minute = col("minute")

    journal = Journal(spark, output)
    model_df = journal.publish(
        model=forecast.fit(features_df.filter(minute < holdout_range.start))
    ).read("model")
    predictions_df = forecast.predict(
        model_df,
        features_df.filter(
            (minute >= holdout_range.start) & (minute < holdout_range.stop)
        ),
    )
    forecasts_df = predictions_df.select(
        "page", period_start("minute").alias("minute_start"), "visits", "forecast"
    )
    return journal.publish(
        forecasts=forecasts_df, quality=forecast.evaluate_forecasts(predictions_df)
    )
