"""Tests that check sketches, watermarked windows and random generators against exact results."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.inputs import Inbox, at, read_table_rows
from tests.support.models import to_epoch_minute, tick_time
from tickloom.plans import mesh, sensors, sensors_sql, traffic, traffic_sql
from tickloom.sources.generated import random_page
from tickloom.sources.tables import load
from tickloom.streaming import PopularPages


def assert_quantiles(estimates, values: list[float], tolerance: float) -> None:
    values = sorted(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        low_rank = bisect.bisect_left(values, estimate - tolerance)
        high_rank = bisect.bisect_right(values, estimate + tolerance)
        assert low_rank < high_rank
        assert low_rank <= (quantile + 0.01) * len(values) and high_rank >= (
            quantile - 0.01
        ) * len(values)


def assert_frequent_page_counts(estimates: dict, pages: list) -> None:
    counts = Counter(page for page in pages if page is not None)
    total = counts.total()
    assert {
        page for page, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    assert all(counts[page] >= 0.008 * total for page in estimates)
    assert all(
        abs(visits - counts[page]) <= 0.002 * total
        for page, visits in estimates.items()
    )


def test_approx_popular_pages(setting):
    pages = [page for _, _, page, _ in read_table_rows(setting[1], "page_visits")]
    assert_frequent_page_counts(
        dict(to_sorted_tuples(traffic.approx_popular_pages(*setting))), pages
    )


def test_popular_pages_sketch_size_is_bounded_as_cardinality_grows(spark, tmp_path):
    source = Inbox(tmp_path, "page_visits")
    job = PopularPages(spark, visits=source.path, output=str(tmp_path / "out"))
    batches = [
        [
            *range(b * 50_000, (b + 1) * 50_000),
            *[-1] * 520,
            *[-2] * 400,
            *[-3] * (b * 600),
        ]
        for b in range(3)
    ]
    for pages in batches:
        source.land((0, None, page, at(0)) for page in pages)
        job.drain()
        assert (
            job.read("summary").selectExpr("length(sketch.sketch)").first()[0] < 150_000
        )
    assert_frequent_page_counts(dict(to_sorted_tuples(job.popular())), sum(batches, []))


def test_approx_distinct_users_per_page(setting):
    users_by_page = defaultdict(list)
    for user, page, _ in read_table_rows(setting[1], "access_log"):
        if user is not None and page is not None:
            users_by_page[page].append(user)
    estimates = to_sorted_tuples(traffic.approx_page_users(*setting))
    assert [(page, accesses) for page, accesses, _ in estimates] == sorted(
        (p, len(u)) for p, u in users_by_page.items()
    )
    assert all(
        count == pytest.approx(len(set(users_by_page[page])), rel=0.05, abs=1)
        for page, _, count in estimates
    )


def test_approx_heartbeat_gap_quantiles(setting):
    heartbeats = sorted(
        {
            (gateway, node, ts, i)
            for i, gateway, node, _, ts, _ in read_table_rows(setting[1], "heartbeats")
        }
    )
    gaps = defaultdict(list)
    for previous, current in pairwise(heartbeats):
        if previous[:2] == current[:2]:
            gaps[current[0]].append((current[2] - previous[2]).total_seconds())
    estimates = to_sorted_tuples(mesh.approx_heartbeat_gap_quantiles(*setting))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(g, len(values), max(values)) for g, values in gaps.items()],
    )
    for gateway, _, _, *quantiles in estimates:
        assert_quantiles(quantiles, gaps[gateway], 1e-6)


def test_approx_deviation_quantiles(setting):
    differences = defaultdict(list)
    for ts, difference in to_sorted_tuples(
        run_sql(sensors_sql.PAIRED_DIFFERENCES, setting[1])
    ):
        differences[tick_time(to_epoch_minute(ts) // 10 * 10)].append(difference)
    estimates = to_sorted_tuples(sensors.approx_deviation_quantiles(*setting))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(start, len(values)) for start, values in differences.items()],
    )
    for start, _, *quantiles in estimates:
        assert_quantiles(quantiles, differences[start], 1e-9)


def test_watermarked_windows_drop_only_late_visits(setting):
    spark, tables_dir = setting
    exact_counts = {
        (page, start): n
        for page, start, _, n in to_sorted_tuples(
            run_sql(traffic_sql.TOP_PAGE_WINDOWS, tables_dir)
        )
    }
    visits = sorted(
        (v for v in read_table_rows(tables_dir, "page_visits") if v[1]),
        key=lambda v: (v[3], -v[1].timestamp()),
    )
    on_time_counts = Counter()
    for (_, ts, page, _), max_event_time in zip(
        visits, accumulate((visit[1] for visit in visits), max)
    ):
        last_start = ts.replace(second=ts.second // 4 * 4, microsecond=0)
        for start in (last_start - timedelta(seconds=offset) for offset in (0, 4, 8)):
            if (
                (page, start) in exact_counts
                and (ts - start).seconds < 10
                and max_event_time - ts < timedelta(minutes=10)
            ):
                on_time_counts[page, start] += 1
    emitted_rows = to_sorted_tuples(
        traffic.stream_windows_with_lateness(spark, tables_dir)
    )
    actual_counts = {(page, start): count for page, start, _, count in emitted_rows}
    assert (
        len(actual_counts) == len(emitted_rows)
        and on_time_counts.keys() <= actual_counts.keys()
    )
    assert all(
        max(1, on_time_counts[window]) <= count <= exact_counts[window]
        for window, count in actual_counts.items()
    )


def test_random_pages_are_uniform_and_deterministic(setting):
    generated_rows = to_sorted_tuples(traffic.random_page_ids(*setting))
    assert [row[:2] for row in generated_rows] == to_sorted_tuples(
        visit[:2] for visit in read_table_rows(setting[1], "page_visits")
    )
    counts = Counter(page for *_, page in generated_rows)
    expected_count = len(generated_rows) / 100
    assert counts.keys() <= set(range(1, 101))
    assert all(
        abs(counts[page] - expected_count) <= 6 * math.sqrt(expected_count) + 5
        for page in range(1, 101)
    )
    repartitioned_df = load(*setting, "page_visits").repartition(7)
    assert (
        to_sorted_tuples(
            repartitioned_df.select("visit_id", "ts", random_page("visit_id"))
        )
        == generated_rows
    )
    assert (
        to_sorted_tuples(
            repartitioned_df.select("visit_id", "ts", random_page("visit_id", seed=1))
        )
        != generated_rows
    )


def test_generated_visits_are_compared_with_history(setting):
    top_page_counts = {
        page: accesses
        for _, page, accesses in to_sorted_tuples(
            run_sql(traffic_sql.TOP_PAGES, setting[1])
        )
    }
    windows = traffic.rate_visit_source(*setting).collect()
    assert windows and all(
        row.difference == top_page_counts[row.page] - row.visits for row in windows
    )
