"""Split texts into snippets so that identical byte windows land in the same small bucket.

A window's *anchor* is its minimizer: the minimum hash over its substrings of a fixed, shorter length. Identical
windows have the same anchor wherever they occur, and adjacent windows usually share one. A *snippet* is a run of
consecutive windows with the same anchor, and a *bucket* is the set of all snippets with that anchor.
"""

import numpy as np

from tickloom.llm import ragged
from tickloom.llm.texts import Texts

_TILE_BYTES = 1 << 16
# An odd base for polynomial hashes modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class SnippetExtractor:
    """Extracts snippets from texts, processing one fixed-size tile of bytes at a time."""

    def __init__(self, window: int, anchor_bytes: int):
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._anchors_per_window = window - anchor_bytes + 1

    def cut(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each snippet's ``text`` index, ``start``, ``length``, ``anchor`` and ``digest``.

        Every window belongs to exactly one snippet.
        """
        powers, inverses = (
            np.cumprod(np.full(_TILE_BYTES + self._window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        tiles = [
            self._cut_tile(texts, offset, powers, inverses)
            for offset in range(0, len(texts.data), _TILE_BYTES)
        ]
        return dict(
            zip(
                ("text", "start", "length", "anchor", "digest"),
                map(np.concatenate, zip(*tiles)),
            )
        )

    def _cut_tile(
        self, texts: Texts, offset: int, powers: np.ndarray, inverses: np.ndarray
    ) -> tuple:
        data = texts.data[offset : offset + _TILE_BYTES + self._window - 1]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            (data + np.uint64(1)) * powers[: len(data)] * np.uint64(_HASH_BASE),
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        anchors = _sliding_minimum(
            hashes * inverses[: len(hashes)], self._anchors_per_window
        )

        in_tile = slice(*np.searchsorted(texts.bounds, [offset, offset + len(anchors)]))
        runs = np.sort(
            np.append(ragged.run_bounds(anchors), texts.bounds[in_tile] - offset)
        )
        text_idx = np.searchsorted(texts.bounds, offset + runs[:-1], side="right") - 1
        ends = np.minimum(
            runs[1:], texts.bounds[text_idx + 1] - offset - self._window + 1
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs into chunks.
        num_chunks = np.maximum(-(-(ends - runs[:-1]) // self._anchors_per_window), 0)
        start = (
            np.repeat(runs[:-1], num_chunks)
            + ragged.concat_ranges(0, num_chunks) * self._anchors_per_window
        )
        length = (
            np.minimum(np.repeat(ends, num_chunks) - start, self._anchors_per_window)
            + self._window
            - 1
        )
        text_idx = np.repeat(text_idx, num_chunks)
        digest = (prefix_sums[start + length] - prefix_sums[start]) * inverses[start]
        return (
            text_idx,
            offset + start - texts.bounds[text_idx],
            length,
            anchors[start],
            digest,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
