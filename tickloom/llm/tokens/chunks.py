"""Cached tokenization that encodes each distinct word once.

The supported tokenizers never merge a non-whitespace character with the whitespace after it. A text can
therefore be split there into *chunks* (a word plus its leading whitespace) that are encoded independently.
"""

import os
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.texts import Texts, to_binary_array
from tickloom.llm.tokens.memory import ChunkCache

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these values.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_ENCODE_BATCH_SIZE = 256
_MAX_CACHED_CHUNK_LENGTH = 48


def read_tokenizer_json(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, resolving relative names against ``directory`` (default ``$TOKENIZER_DIR``).

    The file is read on the driver; executors only receive its contents.
    """
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename).read_text(
        encoding="utf-8"
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching short chunks up to about ``capacity`` bytes in total.

    When broadcast to executors, an encoder keeps its cache across tasks.
    """

    capacity = 56 << 20

    def __init__(self):
        self._known = ChunkCache()

    def code_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        """Return the encoding of each chunk."""
        raise NotImplementedError

    def code(self, texts: Texts) -> Texts:
        """Encode each text by concatenating the encodings of its chunks."""
        bounds = _chunk_bounds(texts)
        chunks = to_binary_array(texts.data, bounds).dictionary_encode()
        encodings = Texts(self._recall(chunks.dictionary).take(chunks.indices))
        return Texts(
            to_binary_array(
                encodings.data, encodings.bounds[np.searchsorted(bounds, texts.bounds)]
            )
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes > self.capacity:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known.forget_newer_half()
        cached = self._known.get(chunks)
        misses = chunks.filter(cached.is_null())
        batches = batched(map(bytes.decode, Texts(misses)), _ENCODE_BATCH_SIZE)
        new_encodings = pa.array(
            [encoding for batch in batches for encoding in self.code_chunks(batch)],
            pa.large_binary(),
        )
        is_cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_CHUNK_LENGTH)
        self._known.add(misses.filter(is_cacheable), new_encodings.filter(is_cacheable))
        return pc.replace_with_mask(cached, cached.is_null(), new_encodings)


def _chunk_bounds(texts: Texts) -> np.ndarray:
    is_boundary = np.append(texts.run_starts(texts.spaces), True)
    penultimate_offsets = np.flatnonzero(is_boundary[2:-1] & (texts.data[1:-1] >= 0x80))
    is_boundary[
        penultimate_offsets[np.isin(texts.data[penultimate_offsets], _WIDE_SPACE_BYTES)]
        + 2
    ] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
