"""Tests for the ML models: which rows are scored, holdout performance, and absence of look-ahead leakage."""

import math
import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.inputs import at, read_table_rows, write_tables
from tests.support.models import to_epoch_minute, tick_time
from tickloom import jobs
from tickloom.plans import mesh, traffic, traffic_sql
from tickloom.sources.tables import table_path


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nodes that degrade before failing and noisy, bursty traffic.

    The data also includes duplicates, nulls and an outlier timestamp.
    """
    rng = random.Random(3)
    heartbeats = []
    for node in range(150):
        failure_minute = rng.randrange(15, 130)
        for minute in range(min(failure_minute, 100)):
            is_degraded = failure_minute - minute < 7
            if rng.random() > (0.3 if is_degraded else 0.02):
                parent = rng.choice([None, "a", "b"]) if is_degraded else "g"
                heartbeats.append(
                    (
                        len(heartbeats),
                        "g",
                        f"n{node}",
                        parent,
                        at(60 * minute + node % 3),
                        at(0),
                    )
                )
    visits = [
        (-1, None, 1, at(0)),
        (-2, at(5), None, at(0)),
        (-3, datetime(1971, 1, 1, tzinfo=UTC), 1, at(0)),
    ]
    for minute in range(100):
        for page in (1, 2):
            count = rng.randrange(10, 20) + 60 * (rng.random() < 0.1)
            visits += [
                (len(visits) + i, at(60 * minute + i % 60), page, at(0))
                for i in range(count)
            ]
    history = [(1, page, None) for page in (1, 2, 3, None)]
    tables = {
        "heartbeats": heartbeats + heartbeats[::7],
        "page_visits": visits,
        "access_log": history,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def expected_holdout_labels(tables_dir: str) -> dict[tuple, bool]:
    active_minutes = {
        (gateway, node, to_epoch_minute(ts))
        for _, gateway, node, _, ts, _ in read_table_rows(tables_dir, "heartbeats")
    }
    last_tick = max(minute for *_, minute in active_minutes) + 1

    def is_dead(gateway: str, node: str, tick: int) -> bool:
        return all(
            (gateway, node, tick - lag) not in active_minutes for lag in (1, 2, 3)
        )

    return {
        (gateway, node, tick_time(minute + 1)): any(
            is_dead(gateway, node, minute + 1 + lead) for lead in range(1, 6)
        )
        for gateway, node, minute in active_minutes
        if last_tick - 35 <= minute + 1 <= last_tick - 5
    }


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample", 0.7), ("planted", 0.9), ("awkward", 0)]
)
def test_death_risk_auc_on_holdout_set(spark, request, tmp_path, tables, least_area):
    """The `awkward` heartbeats are random, so that case checks the rows and reported metrics but sets no minimum AUC."""
    tables_dir = request.getfixturevalue(tables)
    snapshot = jobs.score_death_risk(
        spark, heartbeats=table_path(tables_dir, "heartbeats"), output=str(tmp_path)
    )
    labels = expected_holdout_labels(tables_dir)
    predictions = to_sorted_tuples(snapshot.read("risks"))
    assert [row[:3] for row in predictions] == sorted(labels)
    risks = np.array([row[3] for row in predictions])
    is_positive = np.array([labels[row[:3]] for row in predictions])
    auc = (
        1 + np.sign(np.subtract.outer(risks[is_positive], risks[~is_positive])).mean()
    ) / 2
    assert 0 <= risks.min() and risks.max() <= 1 and auc >= least_area
    assert_same_rows(
        snapshot.read("quality"),
        [(len(labels), is_positive.sum(), auc)],
        tolerance=1e-6,
    )


def test_death_risk_has_no_lookahead_leakage(spark, planted, tmp_path):
    original = to_sorted_tuples(mesh.node_death_risk(spark, planted))
    cutoff = min(tick for _, _, tick, _ in original)
    heartbeats = read_table_rows(planted, "heartbeats")
    perturbed = [beat for beat in heartbeats if beat[4] < cutoff]
    perturbed += [
        (*beat[:3], None, *beat[4:])
        for beat in heartbeats
        if beat[4] >= cutoff and beat[0] % 5 == 0
    ]
    recomputed = to_sorted_tuples(
        mesh.node_death_risk(spark, write_tables(tmp_path, heartbeats=perturbed))
    )
    assert [row for row in recomputed if row[2] == cutoff] == [
        row for row in original if row[2] == cutoff
    ]


@pytest.mark.parametrize(
    ("tables", "most_error"), [("sample", 1.1), ("planted", 0.8), ("awkward", 1.1)]
)
def test_forecast_mae_against_naive_baseline(
    spark, request, tmp_path, tables, most_error
):
    tables_dir = request.getfixturevalue(tables)
    inputs = {
        "history": table_path(tables_dir, "access_log"),
        "visits": table_path(tables_dir, "page_visits"),
    }
    snapshot = jobs.forecast_visits(spark, output=str(tmp_path), **inputs)
    counts = Counter(
        (page, to_epoch_minute(ts))
        for _, ts, page, _ in read_table_rows(tables_dir, "page_visits")
        if ts
    )
    last_minute = max(minute for _, minute in counts)
    top_pages = [
        page
        for _, page, _ in to_sorted_tuples(run_sql(traffic_sql.TOP_PAGES, tables_dir))
        if page is not None
    ]
    holdout_keys = sorted(
        (page, minute)
        for page in top_pages
        for minute in range(last_minute - 29, last_minute + 1)
    )
    rows = to_sorted_tuples(snapshot.read("forecasts"))
    assert [row[:3] for row in rows] == [
        (page, tick_time(minute), counts[page, minute]) for page, minute in holdout_keys
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    mae = np.mean([abs(forecast - visits) for *_, visits, forecast in rows])
    naive_mae = np.mean(
        [
            abs(counts[page, minute] - counts[page, minute - 1])
            for page, minute in holdout_keys
        ]
    )
    assert mae <= most_error * naive_mae
    assert_same_rows(snapshot.read("quality"), [(mae, naive_mae)])


def test_forecast_has_no_lookahead_leakage(spark, planted, tmp_path):
    original = to_sorted_tuples(
        traffic.page_visit_forecast(spark, planted).drop("visits")
    )
    cutoff = min(minute_start for _, minute_start, _ in original)
    visits = read_table_rows(planted, "page_visits")
    perturbed = [
        (i, ts, None if ts and ts >= cutoff else page, landed_at)
        for i, ts, page, landed_at in visits
    ]
    tables_dir = write_tables(
        tmp_path,
        access_log=read_table_rows(planted, "access_log"),
        page_visits=perturbed,
    )
    recomputed = to_sorted_tuples(
        traffic.page_visit_forecast(spark, tables_dir).drop("visits")
    )
    assert [row for row in recomputed if row[1] == cutoff] == [
        row for row in original if row[1] == cutoff
    ]
