"""Brute-force reference implementations that process one row or one step at a time."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby

import numpy as np


def to_epoch_minute(ts: datetime) -> int:
    return math.floor(ts.timestamp() / 60)


def tick_time(minute: int) -> datetime:
    return datetime.fromtimestamp(60 * minute, UTC)


def replay_registries(
    heartbeats: Iterable[tuple], capacity: int, max_missed: int = 3
) -> tuple[list, list]:
    """Replay heartbeats and return the decision for each one and a snapshot of the occupied slots at every tick."""
    beats_by_minute = defaultdict(list)
    for ts, beat_id, gateway, node, parent in sorted(
        {(b[4], b[0], b[1], b[2], b[3]) for b in heartbeats}
    ):
        beats_by_minute[to_epoch_minute(ts)].append((beat_id, gateway, node, parent))
    registries = defaultdict(dict)
    decisions = []
    snapshots = []
    for minute in range(min(beats_by_minute), max(beats_by_minute) + 1):
        for beat_id, gateway, node, parent in beats_by_minute[minute]:
            slots = registries[gateway]
            candidates = [
                ("known", slot, None)
                for slot, (slot_node, _, _) in slots.items()
                if slot_node == node
            ]
            candidates += [
                ("registered", slot, None)
                for slot in range(capacity)
                if slot not in slots
            ]
            candidates += [
                ("replaced", slot, slot_node)
                for slot, (slot_node, _, last_seen) in slots.items()
                if minute - last_seen > max_missed
            ]
            outcome, slot, evicted = (
                candidates[0] if candidates else ("rejected", None, None)
            )
            decisions.append((beat_id, gateway, node, outcome, slot, evicted))
            if candidates:
                slots[slot] = (node, parent, minute)
        snapshots += [
            (
                gateway,
                tick_time(minute + 1),
                slot,
                node,
                parent,
                minute - last_seen,
                minute - last_seen < max_missed,
            )
            for gateway, slots in registries.items()
            for slot, (node, parent, last_seen) in slots.items()
        ]
    return decisions, snapshots


def expected_registry_log(
    heartbeats: list[tuple], capacity: int, max_missed: int = 3
) -> list[tuple]:
    """Return the ID, event, slot and evicted node for each heartbeat that changes a registry or is rejected."""
    parent_by_beat_id = {beat[0]: beat[3] for beat in heartbeats}
    latest_parents = {}
    log = []
    for beat_id, gateway, node, outcome, slot, evicted in replay_registries(
        heartbeats, capacity, max_missed
    )[0]:
        if outcome != "known":
            log.append((beat_id, outcome, slot, evicted))
        elif latest_parents[gateway, node] != parent_by_beat_id[beat_id]:
            log.append((beat_id, "parent_updated", slot, None))
        latest_parents[gateway, node] = parent_by_beat_id[beat_id]
    return log


def replay_throttle(
    events: Iterable, pass_limit: int = 2, hold_limit: int = 3
) -> list[str | None]:
    """Return the throttle outcome for each event.

    An event is a ``(pass_limit, hold_limit)`` update, ``True`` for a counted message or ``False`` for an exempt one.
    """
    outcomes, n_counted, n_held = [], 0, 0
    for event in events:
        if isinstance(event, tuple):
            pass_limit, hold_limit = (pass_limit, hold_limit) if n_held else event
            outcomes.append(None)
            continue
        n_counted += event
        n_held += bool(n_held or event and n_counted > pass_limit)
        outcomes.append(
            "release" if n_held >= max(hold_limit, 2) else "hold" if n_held else "pass"
        )
        if outcomes[-1] == "release":
            n_counted = n_held = 0
    return outcomes


def walk_ancestors(parents: dict, node: str) -> Iterator[str | None]:
    """Yield the ancestors of ``node``, up to and including the first one that is unknown or already visited."""
    visited = set()
    while node in parents and node not in visited:
        visited.add(node)
        node = parents[node]
        yield node


def iter_finite_series(
    rows: Iterable[tuple],
) -> Iterator[tuple[int, tuple, np.ndarray]]:
    """Yield the ID, positions and values of each series, dropping duplicate, null and non-finite points."""
    points = sorted(
        {row for row in rows if row[2] is not None and math.isfinite(row[2])}
    )
    for series_id, series_points in groupby(points, key=lambda point: point[0]):
        _, positions, values = zip(*series_points)
        yield series_id, positions, np.array(values)


def apply_smoothing_steps(values: np.ndarray, steps: int) -> np.ndarray:
    window_sizes = np.convolve(np.ones(len(values)), np.ones(3))[1:-1]
    for _ in range(steps):
        padded = np.concatenate([[0], values, [0]])
        values = (padded[:-2] + padded[1:-1] + padded[2:]) / window_sizes
    return values


def count_rounds_to_converge(
    values: np.ndarray, steps: int = 1000, tolerance: float = 0.001
) -> int:
    """Count the rounds until the value range is below ``tolerance``, applying the smoothing matrix once per round."""
    adjacency = (
        np.abs(np.subtract.outer(np.arange(len(values)), np.arange(len(values)))) <= 1
    )
    round_matrix = np.linalg.matrix_power(
        adjacency / adjacency.sum(axis=1, keepdims=True), steps
    )
    rounds = 1
    values = round_matrix @ (values - values.mean())
    while np.ptp(values) >= tolerance:
        rounds, values = rounds + 1, round_matrix @ values
    return rounds
