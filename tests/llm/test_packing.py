"""Tests for packing documents into training sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_documents, table
from tests.support.compare import assert_same_rows
from tickloom.llm import packing, queries
from tickloom.llm.packing.differencing import balance_windows, pack_windows
from tickloom.llm.texts import Texts
from tickloom.llm.tokens.chunks import read_tokenizer_json
from tickloom.llm.tokens.encoding import TokenIdEncoder

TOKENIZER_FILE = queries.PACKING_TOKENIZER
REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer_json(TOKENIZER_FILE))
CODER = TokenIdEncoder(read_tokenizer_json(TOKENIZER_FILE))
FRAGMENTS = [
    *"a The ΣΣ İ 's ' 42 . é 日本 <|endoftext|> <|".split(),
    *" \n\t\v  ́\x1c\x00",
]


def encode(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, capacity: int):
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=3,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(texts):
    encoded = CODER.code(Texts(pa.array(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(encode, texts)
    )


def test_differencing_balances_known_examples():
    # Greedy largest-first placement would give 17 and 13 in the first case.
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([5, 5, 5, 5], 10)) == 2
    assert len(pack_windows([6, 6, 6], 10)) == 3
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows([11], 10)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_exactly_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 20 for window in windows)


def test_packs_each_token_of_edge_case_rows_exactly_once(shuffling_spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed, rng.randint(1, 60))) for seed in range(80)),
        *[(7, "same")] * 40,
    ]
    pieces_df = packing.cut_pieces(
        table(shuffling_spark, rows), TOKENIZER_FILE, end_id=2, capacity=100
    )
    unpacked = []
    for sequence in packing.assemble(
        packing.place_pieces(pieces_df, 100, pool_size=150), 100, pad_id=-1
    ).collect():
        *pieces, padding = np.split(sequence.input_ids, np.cumsum(sequence.lengths))
        num_tokens = sum(sequence.lengths)
        assert padding.tolist() == (
            [] if num_tokens.bit_count() == 1 else [-1] * (100 - num_tokens)
        )
        unpacked += [
            (doc_id, piece.tolist())
            for doc_id, piece in zip(sequence.doc_ids, pieces, strict=True)
        ]
    assert_same_rows(
        unpacked, [(doc_id, ids) for doc_id, _, _, ids in expected_pieces(rows, 100)]
    )


def test_empty_table(spark):
    assert queries.packing_layout(table(spark, [])).collect() == []


def test_sample_corpus_layout_is_contiguous_with_high_utilization(spark, sample):
    layout = queries.packed_pieces(spark, sample).collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total_tokens)
        for doc_id, start, total_tokens, ids in expected_pieces(
            read_documents(sample), 4096
        )
    ]
    assert_same_rows([piece[:5] for piece in layout], expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(layout, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) > 0.97 * 4096 * len(sequence_lengths)
