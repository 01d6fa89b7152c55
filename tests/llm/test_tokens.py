"""Tests for prefix token counts against a reference that tokenizes every prefix from scratch."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_documents, table
from tests.support.compare import assert_same_rows
from tickloom.llm import queries, tokens
from tickloom.llm.texts import Texts
from tickloom.llm.tokens.chunks import read_tokenizer_json
from tickloom.llm.tokens.prefix_counts import CountDeltaEncoder

TOKENIZER_FILE = queries.COUNTING_TOKENIZER
REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer_json(TOKENIZER_FILE))
CODER = CountDeltaEncoder(read_tokenizer_json(TOKENIZER_FILE))
FRAGMENTS = [
    *"a e the ing tion aaaa ll re ve s d ' 'll 're 's 0 000 19 . ... - ---- = é ß 日本 😀 < | >".split(),
    *[" ", "  ", "\n", "\n\n", "\t", "\r", " ", " ", "　", "\x85", "\x1c", "\x00", "́"],
    *["<|endoftext|>", "<|endof"],
]


def count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=3,
    )
)
def test_prefix_token_counts_match_reference(texts):
    for text, deltas in zip(texts, CODER.code(Texts(pa.array(texts))), strict=True):
        expected = [count(text[:end]) for end in range(1, len(text) + 1)]
        assert np.frombuffer(deltas, np.int8).cumsum().tolist() == expected


def test_chunk_cache_eviction_does_not_change_results(monkeypatch):
    batches = [Texts(pa.array([generate_text(seed)])) for seed in range(4)]
    expected = [list(CODER.code(batch)) for batch in batches]
    monkeypatch.setattr(CODER, "capacity", 10)
    assert [list(CODER.code(batch)) for batch in batches] == expected


def test_total_token_counts_on_edge_cases(shuffling_spark):
    indexed_df = tokens.index_prefixes(
        table(shuffling_spark, EDGE_CASE_ROWS), TOKENIZER_FILE
    )
    assert_same_rows(
        indexed_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_persisted_index_supports_token_budget_queries(spark, tmp_path):
    rows = [
        (1, generate_text(1, words=12)),
        (2, "internationalization is understandable"),
        (3, None),
        (4, "😀😀😀"),
    ]
    tokens.index_prefixes(
        table(spark, rows, partitions=1), TOKENIZER_FILE, [3]
    ).write.parquet(str(tmp_path / "index"))
    result = spark.read.parquet(str(tmp_path / "index")).select(
        "doc_id",
        tokens.tokens_in_prefix(9),
        tokens.truncated(3),
        tokens.longest_prefix_within(0),
        tokens.longest_prefix_within(3) == col("chars_within_3"),
    )

    def truncate_to_budget(text: str) -> str:
        return max(
            (text[:end] for end in range(len(text) + 1) if count(text[:end]) <= 3),
            key=len,
        )

    expected = [
        (doc_id, count((text or "")[:9]), truncate_to_budget(text or ""), 0, True)
        for doc_id, text in rows
    ]
    assert_same_rows(result, expected)


def test_empty_table(spark):
    assert tokens.index_prefixes(table(spark, []), TOKENIZER_FILE).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountDeltaEncoder(read_tokenizer_json(queries.PACKING_TOKENIZER))


def test_token_counts_query_matches_reference(spark, sample):
    expected = [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 1024)
        for doc_id, text in read_documents(sample)
    ]
    assert_same_rows(
        queries.token_counts(spark, sample).drop("chars_within_limit"), expected
    )
