"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

Phase 1 sorts suffixes into groups that start with the same Lyndon word. Groups are processed in descending
order; each suffix finds its previous smaller suffix and extends that suffix's Lyndon prefix. Phase 2 scans
the array in ascending order and fills each group by following the same pointers.

Both phases are sequential within a text, so the work is vectorized across many short texts instead: each
loop iteration advances every text by one step using NumPy operations.
"""

import numpy as np

from tickloom.llm import ragged


def build_suffix_arrays(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's suffix positions in sorted order, as a ragged array with the same bounds.

    Symbols must be small non-negative integers, and every text must end with a unique 0 sentinel.
    """
    groups = _SuffixGroups(symbols, bounds)
    last_slot = bounds[1:] - 1
    first_slot = bounds[:-1]
    while (is_active := last_slot > first_slot).any():
        current_groups = groups.ending_at[last_slot[is_active]]
        first_slot = first_slot[is_active]
        groups.lengthen(groups.find_previous(current_groups))
        last_slot = current_groups - 1
    return _induced_sort(groups.of, groups.previous, bounds)


class _SuffixGroups:
    """Suffixes grouped by common prefix. A group's id is the first slot it will occupy in the suffix array.

    A suffix with no previous smaller suffix points to the sentinel position -1, whose group sorts below all others.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        num_suffixes = len(symbols)
        self._bits = num_suffixes.bit_length()
        group_keys = (
            ragged.segment_ids(bounds) * (int(symbols.max(initial=0)) + 1) + symbols
        )
        order, group_keys = self._sorted(group_keys)
        self.of = np.full(num_suffixes + 1, -1)
        self.previous = np.arange(-1, num_suffixes - 1)
        self.previous[bounds[:-1]] = -1
        self.ending_at, self._size, self._list_start, self._list_length = np.empty(
            (4, num_suffixes), np.int64
        )
        # A moved suffix is appended again and its stale entry is skipped; there are at most as many moves as suffixes.
        self._lists = np.empty(2 * num_suffixes, np.int64)
        self._listed = 0
        self._open(order, ragged.run_bounds(group_keys), np.arange(num_suffixes))

    def find_previous(self, groups: np.ndarray) -> np.ndarray:
        """Point each member of ``groups`` to the nearest preceding suffix in a lower group, and return the targets."""
        lengths = self._list_length[groups]
        members = self._lists[ragged.concat_ranges(self._list_start[groups], lengths)]
        members = pending = members[self.of[members] == np.repeat(groups, lengths)]
        while len(
            pending := pending[self.of[self.previous[pending]] >= self.of[pending]]
        ):
            self.previous[pending] = self.previous[self.previous[pending]]
        targets = self.previous[members]
        return targets[targets >= 0]

    def lengthen(self, targets: np.ndarray) -> None:
        """Move ``targets`` to new groups at the top of their old ones, in ascending order of reference count."""
        runs = ragged.run_bounds(targets)
        suffixes = targets[runs[:-1]]
        ref_counts = runs[1:] - runs[:-1]
        order, keys = self._sorted(
            self.of[suffixes] * (ref_counts.max(initial=0) + 1) + ref_counts
        )
        suffixes = suffixes[order]
        old_groups = self.of[suffixes]
        group_bounds = ragged.run_bounds(old_groups)
        old_groups = old_groups[group_bounds[:-1]]
        num_moved = group_bounds[1:] - group_bounds[:-1]
        self._size[old_groups] = num_remaining = self._size[old_groups] - num_moved
        self.ending_at[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        self._open(
            suffixes,
            ragged.run_bounds(keys),
            ragged.concat_ranges(old_groups + num_remaining, num_moved),
        )

    def _open(
        self, suffixes: np.ndarray, bounds: np.ndarray, slots: np.ndarray
    ) -> None:
        groups = slots[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        self.of[suffixes] = np.repeat(groups, sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + bounds[:-1]
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)

    def _sorted(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable argsort of ``keys`` and the sorted keys."""
        packed = np.sort(keys << self._bits | np.arange(len(keys)))
        return packed & (1 << self._bits) - 1, packed >> self._bits


def _induced_sort(
    group_of: np.ndarray, previous: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each group by the text that follows their common Lyndon prefix.

    For each suffix in array order, the suffixes whose Lyndon prefix ends just before it take the next free slots
    in their groups. They are found by following pointers from the preceding position until a placed suffix is reached.
    """
    order = np.empty(len(previous), np.int64)
    free_slot = np.arange(len(previous))
    is_unplaced = np.ones(len(previous) + 1, bool)
    slot, last = bounds[:-1], bounds[1:] - 1
    order[slot] = last
    is_unplaced[last] = is_unplaced[-1] = False
    suffix = last - 1
    while len(slot):
        should_place = is_unplaced[suffix]
        placed = suffix[should_place]
        group = group_of[placed]
        order[free_slot[group]] = placed
        free_slot[group] += 1
        is_unplaced[placed] = False
        slot = slot + ~should_place
        if (finished := slot >= last).any():
            slot, last, suffix, should_place = (
                array[~finished] for array in (slot, last, suffix, should_place)
            )
        suffix = np.where(should_place, previous[suffix], order[slot] - 1)
    return order
