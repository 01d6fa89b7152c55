"""Tests for the throttle state machine, which passes, holds and releases messages."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.inputs import at, create_df
from tests.support.models import replay_throttle
from tickloom.analytics import mailbox
from tickloom.operators import throttle
from tickloom.operators.gate import (
    COUNTED,
    EXEMPT,
    HOLD,
    PASS,
    RELEASE,
    SETTING,
    ThrottleState,
    EventTrace,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.throttle import STATE_TYPE, apply_throttle

ACTIONS = {"pass": PASS, "hold": HOLD, "release": RELEASE}
INT32_MAX = 2**31 - 1


def event_to_row(event) -> tuple:
    return (
        (SETTING, ThrottleState(*event)._asdict())
        if isinstance(event, tuple)
        else (COUNTED if event else EXEMPT, None)
    )


def messages(spark, count: int, exempt_ids=()):
    rows = [
        (i, "w", at(i), None, None, "forward", i in exempt_ids)
        for i in range(1, count + 1)
    ]
    return create_df(spark, "mailbox_messages", rows)


@pytest.mark.parametrize(
    ("limits", "exempt", "fates"),
    [
        ((2, 3), {4, 5}, ["passed", "passed", 5, 5, 5]),
        (
            (2, 3),
            set(),
            ["passed", "passed", 5, 5, 5, "passed", "passed", "held", "held"],
        ),
        ((2, 3), {2}, ["passed", "passed", "passed", 6, 6, 6]),
        ((2, 1), set(), ["passed", "passed", 4, 4, "passed"]),
        ((-1, 0), set(), [2, 2, "held"]),
    ],
)
def test_throttle_matches_known_outcomes(spark, limits, exempt, fates):
    expected = [
        (
            i,
            "w",
            *((outcome, None) if isinstance(outcome, str) else ("released", outcome)),
        )
        for i, outcome in enumerate(fates, 1)
    ]
    messages_df = messages(spark, len(fates), exempt)
    limits_df = create_df(spark, "mailbox_limits", [(1, "w", at(99), *limits)])
    assert_same_rows(mailbox.throttle_with_exemptions(messages_df, limits_df), expected)
    if not exempt:
        assert_same_rows(
            mailbox.throttle_with_fixed_limits(messages_df, ThrottleState(*limits)),
            expected,
        )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.one_of(
            st.booleans(),
            st.just(True),
            st.tuples(st.integers(-1, 5), st.integers(-1, 5)),
        )
    ),
    st.data(),
)
def test_event_trace_matches_sequential_replay_at_any_split_point(events, data):
    rows = [event_to_row(event) for event in events]
    trace = EventTrace(
        np.array([kind for kind, _ in rows], np.int8),
        [ThrottleState(**state) for _, state in rows if state],
    )
    split_index = data.draw(st.integers(0, len(events)))
    actions = np.full(len(events), PASS)
    trace.run(
        trace.run(ThrottleState(), 0, split_index, actions),
        split_index,
        len(events),
        actions,
    )
    assert all(
        outcome is None or ACTIONS[outcome] == action
        for outcome, action in zip(replay_throttle(events), actions)
    )


@pytest.mark.parametrize("limits", [(2, 3), (0, 0), (-1, 7), (9, 2)])
def test_long_runs_with_constant_limits_match_sequential_replay(limits):
    rng = random.Random(0)
    events = [rng.random() < 0.7 for _ in range(5000)]
    actions = np.full(len(events), PASS)
    EventTrace(np.array(events, np.int8), []).run(
        ThrottleState(*limits), 0, len(events), actions
    )
    assert actions.tolist() == [
        ACTIONS[outcome] for outcome in replay_throttle(events, *limits)
    ]


CHANGING_LIMITS = {
    "small": [(2, 3), (0, 1), (7, 2)],
    "about_as_many_states_as_rows": [(40, 55)],
    "longer_than_a_slice": [(400, 550), (1, 2)],
    "huge_pass_limit": [(INT32_MAX, 3), (1, 30)],
    "huge_hold_limit": [(3, 3), (3, 3), (3, 3), (50, INT32_MAX)],
    "many_different": [
        (pass_limit, hold_limit) for pass_limit in range(12) for hold_limit in range(12)
    ],
}


@pytest.mark.parametrize("limits", CHANGING_LIMITS.values(), ids=CHANGING_LIMITS)
def test_sliced_hot_key_matches_sequential_replay(slicing_spark, limits):
    rng = random.Random(len(limits))
    limit_change_rate = min(0.25, len(limits) / 150)
    rows, expected = [], []
    for key, count in {"busy": 9000, "also busy": 2000, "quiet": 4}.items():
        events = [
            (
                rng.choice(limits)
                if rng.random() < limit_change_rate
                else rng.random() < 0.8
            )
            for _ in range(count)
        ]
        rows += [(key, i, *event_to_row(event)) for i, event in enumerate(events)]
        expected += [
            (key, i, ACTIONS[outcome])
            for i, outcome in enumerate(replay_throttle(events))
            if outcome
        ]
    events_df = create_df(
        slicing_spark, f"key string, id bigint, kind int, setting {STATE_TYPE}", rows
    )
    ordering = Ordering(("key",), ("id",)).balanced_on(events_df)
    assert len(ordering.cuts.positions) > 30
    assert_same_rows(
        apply_throttle(events_df, ordering)
        .filter(f"kind != {SETTING}")
        .select("key", "id", "action"),
        expected,
    )


def test_slices_without_mode_change_are_skipped(spark, monkeypatch):
    recorded_legs = []
    original_walk_legs = throttle._walk_legs
    monkeypatch.setattr(
        throttle,
        "_walk_legs",
        lambda packed, legs: recorded_legs.append(legs)
        or original_walk_legs(packed, legs),
    )
    events_df = spark.range(300_000).selectExpr(
        "'busy' AS key", "id", f"{COUNTED} AS kind"
    )
    events_df = events_df.selectExpr("*", f"CAST(NULL AS {STATE_TYPE}) AS setting")
    ordering = Ordering(("key",), ("id",)).balanced_on(events_df)
    assert (
        apply_throttle(events_df, ordering, ThrottleState(1_000_000))
        .filter(f"action = {PASS}")
        .count()
        == 300_000
    )
    assert not recorded_legs
    throttled_df = (
        apply_throttle(events_df, ordering, ThrottleState(200_000))
        .filter(f"action != {PASS}")
        .select("id", "action")
    )
    assert to_sorted_tuples(throttled_df) == [
        (200_000, HOLD),
        (200_001, HOLD),
        (200_002, RELEASE),
    ]
    assert (
        sum(len(slices) for legs in recorded_legs for _, slices in legs.values())
        <= 4
        < len(ordering.cuts.positions) / 3
    )


def test_backlog_counts_only_messages_strictly_before_the_tick(spark):
    rows = [
        (i, "w", at(seconds), None, None, "forward", False)
        for i, seconds in enumerate([1, 2, 3, 60, 240])
    ]
    backlog_df = mailbox.compute_throttle_backlog(
        create_df(spark, "mailbox_messages", rows)
    )
    assert to_sorted_tuples(backlog_df) == [
        (at(60), 1, 1),
        (at(120), 2, 1),
        (at(180), 2, 1),
        (at(240), 2, 1),
        (at(300), 0, 0),
    ]
