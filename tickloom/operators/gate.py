"""State machine for a throttle that cycles through passing, holding and releasing messages.

While nothing is held, exempt messages pass without being counted. Other messages pass until
``pass_limit`` is reached, and the next one is held. From then on every message is held until there are
``max(hold_limit, 2)``, and the last one releases them all. New limits take effect immediately, unless
messages are being held.
"""

from typing import NamedTuple

import numpy as np

EXEMPT, COUNTED, SETTING = range(3)
PASS, HOLD, RELEASE = range(3)

# Below this number of cycles, a plain loop is faster than setting up the vectorized path.
_FEW_CYCLES = 16


class ThrottleState(NamedTuple):
    """The active limits, the number of messages counted in this cycle, and the number being held."""

    pass_limit: int = 2
    hold_limit: int = 3
    passed: int = 0
    held: int = 0


def enumerate_states(
    limits: list[tuple[int, int]], max_passed: int
) -> list[ThrottleState]:
    """List all states of a throttle that only uses ``limits`` and never counts beyond ``max_passed``."""
    passing = [
        ThrottleState(*pair, passed, 0)
        for pair in limits
        for passed in range(max_passed + 1)
    ]
    holding = [
        ThrottleState(*pair, max(pair[0], 0), held)
        for pair in limits
        for held in range(1, max(pair[1], 2))
    ]
    return passing + holding


class EventSummary(NamedTuple):
    """Aggregate statistics for a sequence of events, used to skip it without a replay."""

    messages: int
    counted: int
    headroom: int | None
    """The minimum pass limit among the setting events; negative if any of them restores a count."""
    last_setting: tuple[int, ...] | None

    def skip(self, state: ThrottleState) -> ThrottleState | None:
        """Return the state after these events, or None if they could cause a mode change."""
        if state.held:
            held = state.held + self.messages
            return (
                state._replace(held=held) if held < max(state.hold_limit, 2) else None
            )
        passed = state.passed + self.counted
        if passed > state.pass_limit or self.last_setting and passed > self.headroom:
            return None
        return ThrottleState(*(self.last_setting or state)[:2], passed)


class _PositionIndex:
    """Indexes the positions of one kind of event, so any number of them can be skipped in constant time."""

    def __init__(self, mask: np.ndarray):
        self._arrays = np.concatenate([[0], np.cumsum(mask)]), np.flatnonzero(
            np.append(mask, True)
        )
        self.before, self._places = map(memoryview, self._arrays)

    def find(self, start: int, skip: int) -> int:
        """Return the position of the next match from ``start`` after skipping ``skip`` matches, or the end if none."""
        return self._places[min(self.before[start] + skip, self.before[-1])]

    def find_all(self, starts: np.ndarray, skip: int) -> np.ndarray:
        """Vectorized version of :meth:`find`."""
        prefix_counts, positions = self._arrays
        return positions[np.minimum(prefix_counts[starts] + skip, prefix_counts[-1])]


class EventTrace:
    """A replayable sequence of event kinds, with the state requested by each setting event."""

    def __init__(self, kinds: np.ndarray, settings: list[ThrottleState]):
        self._settings = settings
        self._counted = _PositionIndex(kinds == COUNTED)
        self._messages = _PositionIndex(kinds != SETTING)
        self._changes = _PositionIndex(kinds == SETTING)

    def run(
        self,
        state: ThrottleState,
        start: int,
        end: int,
        actions: np.ndarray | None = None,
    ) -> ThrottleState:
        """Return the state after the events in ``[start, end)``, skipping from one mode change to the next.

        If ``actions`` is given, the positions of held and releasing messages are marked in it in place.
        """
        pass_limit, hold_limit, passed, held = state
        counted = self._counted
        messages = self._messages
        changes = self._changes
        while start < end:
            if held:
                stop = min(messages.find(start, max(hold_limit, 2) - held - 1), end)
                held += messages.before[stop] - messages.before[start]
                if stop < end:
                    passed = held = 0
                if actions is not None:
                    actions[start:stop] = HOLD
                    actions[stop : min(stop + 1, end)] = RELEASE
            else:
                segment_end = min(changes.find(start, 0), end)
                if not passed and segment_end - start > _FEW_CYCLES * (
                    max(pass_limit, 0) + max(hold_limit, 2)
                ):
                    start = self._whole_cycles(
                        pass_limit, hold_limit, start, segment_end, actions
                    )
                first_over_limit = counted.find(start, max(pass_limit - passed, 0))
                stop = min(first_over_limit, segment_end)
                passed += counted.before[stop] - counted.before[start]
                if stop == first_over_limit < end:
                    passed, held = max(pass_limit, 0), 1
                    if actions is not None:
                        actions[stop] = HOLD
                elif stop < end:
                    pass_limit, hold_limit, restored_count, held = self._settings[
                        changes.before[stop]
                    ]
                    passed = max(passed, restored_count)
            start = stop + 1
        return ThrottleState(pass_limit, hold_limit, passed, held)

    def run_all(
        self, origins_by_state: dict[ThrottleState, list[int]], start: int, end: int
    ) -> dict[ThrottleState, list[int]]:
        """Advance multiple states, tracking the origins of each. States that converge are merged and run only once."""
        stride = 16
        while start < end:
            stop, next_states = min(start + stride, end), {}
            for state, origins in origins_by_state.items():
                merged = next_states.setdefault(self.run(state, start, stop), origins)
                if merged is not origins:
                    merged += origins
            origins_by_state = next_states
            start = stop
            stride = 8 * stride
        return origins_by_state

    def _whole_cycles(
        self,
        pass_limit: int,
        hold_limit: int,
        start: int,
        end: int,
        actions: np.ndarray | None,
    ) -> int:
        """Process all complete cycles and return the position where the incomplete one begins.

        Assumes that a cycle begins at ``start`` and no setting event occurs before ``end``. Each position is
        linked to the end of the cycle that would start there, and pointer doubling follows these links in a
        logarithmic number of array operations.
        """
        positions = np.arange(start, end + 1)
        hold_starts = self._counted.find_all(positions, max(pass_limit, 0))
        releases = self._messages.find_all(hold_starts, max(hold_limit, 2) - 1)
        jump_table = np.where(releases < end, releases + 1, positions) - start
        cycle_starts = np.zeros(1, np.int64)
        while releases[cycle_starts[-1]] < end:
            cycle_starts = np.append(cycle_starts, jump_table[cycle_starts])
            jump_table = jump_table[jump_table]
        if actions is not None:
            complete_cycles = cycle_starts[releases[cycle_starts] < end]
            hold_deltas = np.zeros(end - start, np.int8)
            (
                hold_deltas[hold_starts[complete_cycles] - start],
                hold_deltas[releases[complete_cycles] - start],
            ) = (1, -1)
            actions[start:end][hold_deltas.cumsum() > 0] = HOLD
            actions[releases[complete_cycles]] = RELEASE
        return start + int(cycle_starts[-1])
