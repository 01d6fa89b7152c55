"""Tests for detecting benchmark contamination in documents."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_documents, table
from tests.support.compare import assert_same_rows
from tickloom.llm import decontamination, queries, ragged
from tickloom.llm.decontamination.bm25 import BM25Index
from tickloom.llm.decontamination.matching import Criteria, BenchmarkMatcher

# Synthetic benchmark data.
QUESTION = "Which gas makes up most of the air that surrounds the small invented planet of Große Vorpel in spring?"
ANSWER = "Mostly argon with traces of neon."
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, generate_text(2000, words=60), None),
    (3, "Name five purple rivers", ""),
    (4, "one", None),
    (5, None, None),
    (None, None, generate_text(2001, words=30)),
]


def create_items_df(spark, items=ITEMS):
    return spark.createDataFrame(
        items, "item_id bigint, question string, answer string"
    )


@pytest.mark.parametrize("seed", range(8))
def test_bm25_search_matches_brute_force_scoring(seed):
    rng = np.random.default_rng(seed)
    bounds = ragged.bounds_from_lengths(rng.integers(1, 40, size=300))
    terms = ragged.factorize(rng.zipf(1.3, bounds[-1]) % 500)
    index = BM25Index(terms, bounds, run_words=2 + seed)
    passage_ids = rng.integers(200, size=3000)
    query_terms = rng.choice(terms, 3000)
    has_term = np.zeros((200, terms.max() + 1))
    impacts = np.zeros((terms.max() + 1, 300))
    has_term[passage_ids, query_terms], impacts[index.term, index.item] = (
        1,
        index.impact,
    )
    scores = has_term @ impacts
    expected = [
        (*pair, scores[pair])
        for pair in map(tuple, np.argwhere(scores >= 1 - 1e-6).tolist())
    ]
    assert_same_rows(
        zip(*(column.tolist() for column in index.search(passage_ids, query_terms))),
        expected,
    )


def test_detects_ngram_overlap_at_any_offset():
    item_words = generate_text(2000, words=60).split()
    matcher = BenchmarkMatcher(
        [(seed, generate_text(seed, words=60), "") for seed in range(2000, 2050)],
        Criteria(),
    )
    for length, expected in ((13, [2000]), (12, [])):
        texts = [
            f"{generate_text(1, start)} so {' '.join(item_words[start : start + length])} so {generate_text(2)}"
            for start in range(48)
        ]
        assert [
            [match[0] for match in doc_matches]
            for doc_matches in matcher.matches(pa.array(texts))
        ] == [expected] * 48


def test_question_and_answer_are_verified_separately():
    reworded = f"{QUESTION} {ANSWER}".replace("air", "sky").replace("spring", "May")
    texts = [
        f"Q: {QUESTION.upper()}\nA: “{ANSWER}”",
        QUESTION,
        reworded,
        ANSWER,
        " ".join(sorted(QUESTION.split())),
    ]
    matches = BenchmarkMatcher(ITEMS[:1], Criteria()).matches(pa.array(texts))
    assert [[match[2:] for match in doc_matches] for doc_matches in matches] == [
        [(1, 1, 19)],
        [(1, 0, 19)],
        [(17 / 19, 1, 10)],
        [],
        [],
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_handles_edge_case_documents_and_items(shuffling_spark, shard_bytes):
    contaminated_rows = [
        (1, f"{generate_text(1, words=9000)} {QUESTION} {ANSWER}"),
        (2, f"name five PURPLE rivers! {generate_text(2000, words=60)}"),
        (None, generate_text(2001, words=30)),
    ]
    docs = table(shuffling_spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    items_df = create_items_df(shuffling_spark)
    matches_df = decontamination.find_test_items(
        docs, items_df, shard_bytes=shard_bytes
    )
    expected = [
        (1, True, [1]),
        (2, True, [2, 3]),
        (None, True, [None]),
        *((row[0], False, []) for row in EDGE_CASE_ROWS),
    ]
    assert_same_rows(
        matches_df.select("doc_id", "contaminated", "matches.item_id"), expected
    )
    clean_df = decontamination.drop_contaminated(
        docs, items_df, shard_bytes=shard_bytes
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert (
        decontamination.find_test_items(
            table(spark, []), create_items_df(spark)
        ).collect()
        == []
    )
    assert decontamination.drop_contaminated(
        table(spark, EDGE_CASE_ROWS), create_items_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_split_items_uses_last_sentence_as_answer(spark):
    items_df = spark.createDataFrame(
        [(1, "So. Why?\nThus. "), (2, "Alone"), (3, None)], "item_id int, text string"
    )
    assert_same_rows(
        decontamination.split_items(items_df),
        [(1, "So. Why?\n", "Thus. "), (2, "", "Alone"), (3, "", "")],
    )


def test_report_on_sample_corpus(spark, sample):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        (item_id, normalize_text(text))
        for item_id, text in read_documents(sample, "benchmark")
    ]
    documents = [
        (doc_id, normalize_text(text)) for doc_id, text in read_documents(sample)
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in documents
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample).select(
            "doc_id", "matches.item_id"
        ),
        expected,
    )
