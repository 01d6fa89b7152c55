"""Tests for node liveness checks and registry admission."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.inputs import at, create_df, read_table_rows
from tests.support.models import expected_registry_log, replay_registries
from tickloom.analytics import nodes
from tickloom.operators.liveness import LivenessSweep
from tickloom.plans import mesh
from tickloom.sources.tables import load

PARENT_REPORTS = [
    (10, "n2", "n1"),
    (20, "n3", "n1"),
    (70, "n2", "n1"),
    (130, "n2", "n3"),
    (310, "n3", "n2"),
]


def heartbeats(spark, reports):
    return create_df(
        spark,
        "heartbeats",
        [(s, "g", node, parent, at(s), at(s)) for s, node, parent in reports],
    )


def test_missed_count_starts_from_tick_after_heartbeat(spark):
    liveness = to_sorted_tuples(
        nodes.compute_liveness(heartbeats(spark, PARENT_REPORTS)).select(
            "node", "tick", "missed", "alive"
        )
    )
    assert [missed for node, _, missed, _ in liveness if node == "n2"] == [
        0,
        0,
        0,
        1,
        2,
        3,
    ]
    assert [missed for node, _, missed, _ in liveness if node == "n3"] == [
        0,
        1,
        2,
        3,
        4,
        0,
    ]
    assert all(alive == (missed < 3) for _, _, missed, alive in liveness)


def test_heartbeat_on_tick_boundary_is_processed_after_tick(spark):
    outages_df = nodes.find_outage_episodes(
        heartbeats(spark, [(20, "n", None), (240, "n", None)])
    )
    assert to_sorted_tuples(outages_df) == [("g", "n", at(240), 1, at(20), at(240))]


def test_period_and_max_missed_are_configurable(spark):
    missing_df = nodes.find_missing_nodes(
        heartbeats(spark, PARENT_REPORTS[:3]),
        LivenessSweep(timedelta(seconds=30), max_missed=1),
    )
    assert to_sorted_tuples(missing_df.select("node", "tick", "missed")) == [
        ("n2", at(60), 1),
        ("n3", at(60), 1),
        ("n3", at(90), 2),
    ]


def test_evicted_node_is_treated_as_new(spark):
    reports = [*PARENT_REPORTS, (200, "n4", "n1"), (250, "n4", "n1"), (370, "n3", "n1")]
    assert to_sorted_tuples(
        nodes.compute_admissions(heartbeats(spark, reports), capacity=2).drop("gateway")
    ) == [
        (10, "n2", "registered", 0, None),
        (20, "n3", "registered", 1, None),
        (70, "n2", "known", 0, None),
        (130, "n2", "known", 0, None),
        (200, "n4", "rejected", None, None),
        (250, "n4", "replaced", 1, "n3"),
        (310, "n3", "rejected", None, None),
        (370, "n3", "replaced", 0, "n2"),
    ]


def test_admissions_match_reference_model(setting):
    decisions, _ = replay_registries(read_table_rows(setting[1], "heartbeats"), 10)
    assert {outcome for _, _, _, outcome, _, _ in decisions} == {
        "known",
        "registered",
        "replaced",
        "rejected",
    }
    assert_same_rows(mesh.admit_nodes(*setting), decisions)


@pytest.mark.parametrize(("capacity", "max_missed"), [(1, 1), (2, 3), (4, 2)])
def test_low_capacity_registries_match_reference_model(
    spark, awkward, capacity, max_missed
):
    decisions, _ = replay_registries(
        read_table_rows(awkward, "heartbeats"), capacity, max_missed
    )
    admissions_df = nodes.compute_admissions(
        load(spark, awkward, "heartbeats"),
        capacity,
        LivenessSweep(max_missed=max_missed),
    )
    assert_same_rows(admissions_df, decisions)


def test_event_log_matches_reference_model(setting):
    events_df = mesh.gateway_event_log(*setting).select(
        "beat_id", "event", "slot", "evicted"
    )
    assert_same_rows(
        events_df, expected_registry_log(read_table_rows(setting[1], "heartbeats"), 10)
    )


def test_capacity_report_matches_reference_model_at_each_capacity(setting):
    expected = []
    for capacity in (10, 20, 50):
        by_gateway = defaultdict(list)
        for _, gateway, node, outcome, _, _ in replay_registries(
            read_table_rows(setting[1], "heartbeats"), capacity
        )[0]:
            by_gateway[gateway].append((node, outcome))
        for gateway, decisions in by_gateway.items():
            senders = {node for node, _ in decisions}
            never_admitted = senders - {
                node for node, outcome in decisions if outcome != "rejected"
            }
            counts = Counter(outcome for _, outcome in decisions)
            expected.append(
                (
                    gateway,
                    capacity,
                    len(senders),
                    counts["rejected"],
                    counts["replaced"],
                    len(never_admitted),
                )
            )
    assert_same_rows(mesh.gateway_capacity_report(*setting), expected)


def test_streaming_registries_match_reference_model(setting):
    _, expected_sweeps = replay_registries(
        read_table_rows(setting[1], "heartbeats"), 10
    )
    assert_same_rows(mesh.gateway_node_monitor(*setting), expected_sweeps)


def test_all_nodes_are_reported_missing_when_stream_is_idle(spark, awkward):
    last_seen = {
        (beat[1], beat[2]): beat[4]
        for beat in sorted(read_table_rows(awkward, "heartbeats"), key=lambda b: b[4])
    }
    expected = [(gateway, node, True, ts) for (gateway, node), ts in last_seen.items()]
    alerts_df = mesh.wall_clock_missing_alerts(spark, awkward)
    assert_same_rows(
        alerts_df.selectExpr("gateway", "node", "missed >= 3", "last_seen"), expected
    )
