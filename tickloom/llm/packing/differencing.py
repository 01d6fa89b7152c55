"""Multiway number partitioning using the Karmarkar-Karp differencing method."""

import heapq
from collections.abc import Sequence

Window = tuple[int, list[int]]
"""A window's load (total length) and the indices of its items."""


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity`` and return the item indices of each window.

    Lengths must be positive and no greater than ``capacity``. The search starts at the lower bound on the
    number of windows. While any window overflows, it adds enough windows to hold the total overflow and retries.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} does not fit a window of {capacity}"
        )
    windows, num_windows, overflow = [], 0, sum(lengths)
    while overflow:
        num_windows += -(-overflow // capacity)
        windows = balance_windows(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return [items for _, items in windows]


def balance_windows(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Distribute non-empty ``lengths`` across at most ``num_windows`` windows of nearly equal load.

    Each item starts in its own partition. The two most imbalanced partitions are repeatedly merged, pairing
    the fullest windows of one with the emptiest of the other, until one partition remains. A partition stores
    only its non-empty windows, in a heap, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_break, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(
            max_load,
            other_max_load,
            _merge_windows(windows, other_windows, num_windows),
        )
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tie_break, max_load, windows))
    return sorted(partitions[0][3], reverse=True)


def _merge_windows(
    windows: list[Window], other_windows: list[Window], num_windows: int
) -> int:
    """Merge ``other_windows`` into ``windows`` in place, fullest into emptiest, and return the largest merged load."""
    num_empty = min(num_windows - len(windows), len(other_windows))
    emptiest = [(0, [])] * num_empty + [
        heapq.heappop(windows) for _ in range(len(other_windows) - num_empty)
    ]
    max_load = 0
    for (load, items), (other_load, other_items) in zip(
        emptiest, sorted(other_windows, reverse=True)
    ):
        heapq.heappush(windows, (load + other_load, items + other_items))
        max_load = max(max_load, load + other_load)
    return max_load
