"""Tests for suffix arrays and substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    read_documents,
    table,
)
from tests.support.compare import assert_same_rows
from tickloom.llm import queries, ragged
from tickloom.llm.repeats import remove_repeats, triage
from tickloom.llm.repeats.suffix_arrays import build_suffix_arrays


def reference_remove_repeats(rows, window: int = 50) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_id_by_window[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask.tobytes())]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def assert_matches_reference(spark, rows, window: int = 50, **options) -> None:
    result_rows = remove_repeats(table(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, window))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), max_size=40) | st.lists(st.integers(1, 257)),
        min_size=1,
        max_size=5,
    )
)
def test_suffixes_are_sorted(texts):
    texts = [[*text, 0] for text in texts]
    bounds = ragged.bounds_from_lengths(np.array(list(map(len, texts))))
    expected = [
        offset + start
        for offset, text in zip(bounds, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(np.concatenate(texts), bounds).tolist() == expected


def test_removes_substrings_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "XabcdeYdefghZabcd"),
        (3, "efghZ"),
        (4, "12345 12345"),
        (5, "abcdedefgh"),
    ]
    result = remove_repeats(table(spark, rows), window=5).selectExpr(
        "doc_id", "size(removed)", "string(kept)"
    )
    assert_same_rows(
        result,
        [
            (1, 0, "abcdefgh"),
            (2, 2, "XYZabcd"),
            (3, 1, ""),
            (4, 0, "12345 12345"),
            (5, 1, ""),
        ],
    )


def test_matches_reference_on_edge_cases_and_high_frequency_passage(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(triage, "_SHARD_SNIPPETS", 2000)
    shared_passage_rows = [
        (
            seed,
            generate_text(seed, words=9)
            + generate_text(1, words=15)
            + generate_text(-seed, words=9),
        )
        for seed in range(1, 200)
    ]
    variants = [
        (300 + seed, replace_random_words(generate_text(2), seed)) for seed in range(40)
    ]
    periodic_rows = [
        (950, "x" * 70_000 + "é"),
        (951, "a la " + "la " * 40),
        (952, "ñ" * 30 + "é"),
        (953, "ñ" * 30 + "è"),
    ]
    assert_matches_reference(
        shuffling_spark,
        [
            *EDGE_CASE_ROWS,
            *shared_passage_rows,
            *variants,
            *variants[:9],
            *periodic_rows,
            *[(960, generate_text(2))] * 50,
        ],
    )


@pytest.mark.parametrize("bucket_size", [2, 16])
def test_matches_reference_on_two_letter_alphabet(spark, bucket_size):
    rng = random.Random(bucket_size)
    rows = [
        (rng.randrange(70), "".join(rng.choices("ab", k=rng.randrange(200))))
        for _ in range(80)
    ]
    assert_matches_reference(spark, rows, window=16, bucket_size=bucket_size)


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, small_sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(
            read_documents(small_sample)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_sample), expected)
