"""Tests that tiled smoothing and its closed-form convergence estimate match iterating over whole series."""

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.inputs import create_df, read_table_rows, write_tables
from tests.support.models import (
    iter_finite_series,
    count_rounds_to_converge,
    apply_smoothing_steps,
)
from tickloom import jobs
from tickloom.analytics import series
from tickloom.operators.settling import cosine_modes
from tickloom.plans import series as plans
from tickloom.sources.tables import table_path


def points(spark, *all_series):
    rows = [
        (i, 3 * pos - 7, float(value))
        for i, values in enumerate(all_series)
        for pos, value in enumerate(values)
    ]
    return create_df(spark, "series_points", rows)


def reference_converge(
    folder: str, steps: int, allowed_spread: float, max_rounds: int
) -> tuple[list, list]:
    rounds, final_points = [], []
    for series_id, positions, values in iter_finite_series(
        read_table_rows(folder, "series_points")
    ):
        for round_no in range(1, max_rounds + 1):
            values = apply_smoothing_steps(values, steps)
            rounds.append(
                (
                    series_id,
                    round_no,
                    values.min(),
                    values.max(),
                    np.ptp(values),
                    np.ptp(values) < allowed_spread,
                )
            )
            if rounds[-1][-1]:
                break
        final_points += [
            (series_id, pos, value) for pos, value in zip(positions, values)
        ]
    return rounds, final_points


@pytest.mark.parametrize(
    ("steps", "ends", "inner", "middle"),
    [
        (0, 50, 25, 0),
        (1, 37.5, 25, 16.666667),
        (2, 31.25, 26.388889, 22.222222),
        (6, 27.068866, 26.902221, 26.770405),
    ],
)
def test_smoothing_matches_known_values(spark, steps, ends, inner, middle):
    smoothed = [
        value
        for *_, value in to_sorted_tuples(
            series.smooth_points(points(spark, [50, 25, 0, 25, 50]), steps)
        )
    ]
    assert smoothed == pytest.approx([ends, inner, middle, inner, ends], abs=1e-6)


@pytest.mark.parametrize(
    ("length", "steps"), [(1024, 7), (1025, 7), (5000, 130), (17_000, 1000)]
)
def test_tiled_smoothing_matches_reference_exactly(spark, length, steps):
    values = np.random.default_rng(length).uniform(-50, 50, length)
    smoothed = to_sorted_tuples(series.smooth_points(points(spark, values), steps))
    assert [value for *_, value in smoothed] == apply_smoothing_steps(
        values, steps
    ).tolist()


def test_extreme_values_do_not_overflow_or_affect_other_series(spark):
    smoothed = to_sorted_tuples(
        series.smooth_points(points(spark, [1, 1], [1.5e308] * 4, [2, 2, 2]), 5)
    )
    assert [value for *_, value in smoothed] == pytest.approx(
        [1, 1, *[1.5e308] * 4, 2, 2, 2]
    )


def test_full_round_matches_reference(setting):
    _, expected = reference_converge(setting[1], 1000, 0.001, 1)
    assert_same_rows(plans.smooth_round(*setting), expected)


def test_rounds_until_convergence_match_reference(setting):
    rounds, final_points = reference_converge(setting[1], 1000, 0.001, 5)
    assert_same_rows(plans.smooth_until_converged(*setting), rounds)
    assert_same_rows(plans.converged_series_points(*setting), final_points)


def test_job_stops_each_series_independently_across_shuffles(
    either_spark, awkward, tmp_path
):
    rows = [
        *read_table_rows(awkward, "series_points"),
        *((20, pos, float(pos)) for pos in range(50)),
    ]
    folder = write_tables(tmp_path / "tables", series_points=rows)
    rounds, final_points = reference_converge(folder, 2700, 1e-5, 7)
    result = jobs.smooth_until_converged(
        either_spark,
        points=table_path(folder, "series_points"),
        output=str(tmp_path / "out"),
        steps_per_round=2700,
        allowed_spread=1e-5,
        max_rounds=7,
    )
    assert any(round_no > 2 and converged for _, round_no, *_, converged in rounds)
    assert_same_rows(result.read("rounds"), rounds)
    assert_same_rows(result.read("points"), final_points)
    assert to_sorted_tuples(result.read("unconverged").select("series_id")) == [(0,)]
    input_keys = {(series_id, pos) for series_id, pos, _ in rows}
    assert_same_rows(
        result.read("set_aside").drop("kelvin"),
        input_keys - {point[:2] for point in final_points},
    )


def test_long_v_shape_converges_in_hundreds_of_rounds_as_estimated(spark):
    values = np.abs(np.linspace(-50, 50, 1000))
    expected_rounds = count_rounds_to_converge(values)
    rounds = to_sorted_tuples(
        series.converge(points(spark, values), max_rounds=5000).rounds.select(
            "round_no", "converged"
        )
    )
    assert expected_rounds > 500 and rounds == [
        (round_no, round_no == expected_rounds)
        for round_no in range(1, expected_rounds + 1)
    ]
    assert series.estimate_convergence(
        points(spark, values)
    ).first().rounds == pytest.approx(expected_rounds, rel=0.05)


@pytest.mark.parametrize("length", [2, 3, 10, 200])
def test_cosine_modes_are_orthogonal_eigenvectors_of_smoothing_step(length):
    angle, phase, norm = cosine_modes(length, length)
    vectors = np.cos(np.outer(angle, np.arange(length)) + phase[:, None])
    weights = np.array([2, *[3] * (length - 2), 2])
    np.testing.assert_allclose(
        (vectors * weights) @ vectors.T, np.diag(norm), atol=1e-9
    )
    for vector, eigenvalue in zip(vectors, (1 + 2 * np.cos(angle)) / 3):
        np.testing.assert_allclose(
            apply_smoothing_steps(vector, 1), eigenvalue * vector, atol=1e-9
        )


def test_convergence_estimate_matches_reference(setting):
    estimates = {
        series_id: (limit, rounds)
        for series_id, limit, rounds in to_sorted_tuples(
            plans.smoothing_outlook(*setting)
        )
    }
    for series_id, _, values in iter_finite_series(
        read_table_rows(setting[1], "series_points")
    ):
        limit, rounds = estimates.pop(series_id)
        assert limit == pytest.approx(
            np.average(
                values, weights=np.convolve(np.ones(len(values)), [1, 1, 1])[1:-1]
            )
        )
        assert rounds == pytest.approx(
            count_rounds_to_converge(values), rel=0.05, abs=1
        )
    assert not estimates


def test_convergence_estimate_for_long_series_that_converge_early(spark):
    positions = np.arange(30_000)
    all_series = [
        280 + 0.5 * (positions == 11_111),
        280 + 0.3 * (positions == 0) - 0.2 * (positions == 20_000),
        280 + 5 * np.cos(np.pi * 150 * (positions + 1 / 6) / (len(positions) - 2 / 3)),
        280
        + 0.02
        * np.random.default_rng(0).standard_normal(len(positions))
        * (positions < 300),
    ]
    for (_, _, rounds), values in zip(
        to_sorted_tuples(series.estimate_convergence(points(spark, *all_series))),
        all_series,
        strict=True,
    ):
        expected_rounds = 0
        while np.ptp(values) >= 0.001:
            expected_rounds = expected_rounds + 1
            values = apply_smoothing_steps(values, 1000)
        assert rounds == pytest.approx(expected_rounds, rel=0.05, abs=1)


def test_convergence_estimate_with_few_steps_per_round(spark):
    estimate_df = series.estimate_convergence(
        points(spark, [50, 25, 0, 25, 50]), steps_per_round=2, allowed_spread=1
    )
    assert_same_rows(estimate_df, [(0, 350 / 13, 3)])


def test_single_step_does_not_overflow(spark, tmp_path):
    folder = write_tables(
        tmp_path, series_points=[(1, pos, 1.5e308) for pos in range(4)]
    )
    assert_same_rows(
        plans.smooth_once(spark, folder).select("smoothed"), [(1.5e308,)] * 4
    )
