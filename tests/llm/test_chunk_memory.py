"""Tests for the tokenizer's chunk cache and its memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tickloom.llm.texts import Texts
from tickloom.llm.tokens import memory
from tickloom.llm.tokens.chunks import ChunkEncoder


class UppercaseCoder(ChunkEncoder):
    coded = 0

    def code_chunks(self, chunks):
        self.coded += len(chunks)
        return [chunk.upper().encode() for chunk in chunks]


def encode_distinct_words(encoder: ChunkEncoder, num_batches: int) -> None:
    for batch_index in range(num_batches):
        text = "".join(f" w{batch_index}x{word_index}" for word_index in range(1000))
        assert list(encoder.code(Texts(pa.array([text])))) == [text.upper().encode()]


def measure_retained_bytes(encoder: ChunkEncoder, num_batches: int) -> int:
    encode_distinct_words(UppercaseCoder(), 2)
    tracemalloc.start()
    try:
        encode_distinct_words(encoder, num_batches)
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_cached_words_use_little_memory_and_are_encoded_once():
    encoder = UppercaseCoder()
    assert measure_retained_bytes(encoder, 50) < 60 * 50_000
    encode_distinct_words(encoder, 50)
    assert encoder.coded == 50_000


def test_cache_capacity_is_measured_in_bytes():
    encoder = UppercaseCoder()
    encoder.capacity = 300_000
    assert measure_retained_bytes(encoder, 50) < 2 * encoder.capacity


def test_hash_collisions_do_not_return_wrong_values(monkeypatch):
    monkeypatch.setattr(
        memory, "_hashes", lambda chunks: np.zeros(len(chunks), np.int64)
    )
    cache = memory.ChunkCache()
    cache.add(pa.array([b"a", b"b"]), pa.array([b"A", b"B"]))
    assert cache.get(pa.array([b"c", b"a"], pa.large_binary())).to_pylist() == [
        None,
        b"A",
    ]
