"""A memory-efficient cache of byte strings and their encodings."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.texts import Texts, to_binary_array

_INDEX_BITS = 28
_INDEX_MASK = (1 << _INDEX_BITS) - 1


class ChunkCache:
    """Maps chunks to encodings using flat buffers, avoiding a dict's overhead of two objects per entry."""

    def __init__(self):
        self._chunks = _ByteStringBuffer()
        self._codes = _ByteStringBuffer()
        # Sorted. The high bits of each entry hold the chunk's hash, the low bits its insertion index.
        self._index = np.empty(0, np.int64)

    @property
    def nbytes(self) -> int:
        """Total size of the cache in bytes."""
        return self._chunks.nbytes + self._codes.nbytes + self._index.nbytes

    def get(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's encoding, or null on a cache miss. Bytes are compared to rule out hash collisions."""
        if not len(self._index):
            return pa.nulls(len(chunks), pa.large_binary())
        hashes = _hashes(chunks)
        order = np.argsort(hashes)
        indices = np.empty_like(hashes)
        indices[order] = (
            self._index.take(np.searchsorted(self._index, hashes[order]), mode="clip")
            & _INDEX_MASK
        )
        return self._codes.take(
            pc.if_else(pc.equal(self._chunks.take(indices), chunks), indices, None)
        )

    def add(self, chunks: pa.Array, encodings: pa.Array) -> None:
        """Cache the encoding of each chunk."""
        entries = np.sort(_hashes(chunks) | (len(self._index) + np.arange(len(chunks))))
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )
        self._chunks.extend(chunks)
        self._codes.extend(encodings)

    def forget_newer_half(self) -> None:
        """Evict the most recently added half of the entries."""
        num_retained = len(self._index) // 2
        self._index = self._index[(self._index & _INDEX_MASK) < num_retained]
        self._chunks.truncate(num_retained)
        self._codes.truncate(num_retained)


class _ByteStringBuffer:
    """A growable, contiguous buffer of byte strings."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._bounds.itemsize * len(self._bounds)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._bounds, np.int64)
        ).take(indices)

    def extend(self, strings: pa.Array) -> None:
        added = Texts(strings)
        self._bounds.frombytes((len(self._data) + added.bounds[1:]).tobytes())
        self._data += added.data.tobytes()

    def truncate(self, count: int) -> None:
        del self._data[self._bounds[count] :]
        del self._bounds[count + 1 :]


def _hashes(chunks: pa.Array) -> np.ndarray:
    return np.fromiter(map(hash, Texts(chunks)), np.int64, len(chunks)) & ~_INDEX_MASK
