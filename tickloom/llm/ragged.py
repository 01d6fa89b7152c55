"""NumPy helpers for ragged arrays: many short segments stored in one flat array.

``bounds`` holds the segment offsets, so segment ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def reduce_and_broadcast(
    reduction: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment and broadcast the result to its elements. Segments must be non-empty."""
    return np.repeat(reduction.reduceat(values, bounds[:-1]), np.diff(bounds))


def count(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true elements in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
