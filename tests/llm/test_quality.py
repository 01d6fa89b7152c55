"""Tests for the quality rules and the rule cascade."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table
from tests.support.compare import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.quality import STANDARD_RULES, Cascade, Rule, measures
from tickloom.llm.quality.cascade import Step
from tickloom.llm.texts import Texts

COUNT_METRICS = (
    measures.n_words,
    measures.word_chars,
    measures.n_symbols,
    measures.n_dup_lines,
    measures.n_repeat_words,
    measures.top_word_count,
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, words=49),
    "repeated_phrases": " ".join([generate_text(2, words=20)] * 4),
    "repeated_lines": generate_text(3) + "\nHome\nBack\nHome\nMenu\nBack\nMenu\nHome",
    "dominant_word": generate_text(4).replace(" ", " and "),
    "odd_word_length": generate_text(5).replace(" ", "abcdefghi "),
    "symbols": generate_text(6).replace(" ", "# "),
    "digits": generate_text(7).replace(" ", "1234 "),
    "shouting": generate_text(8).upper(),
    "abuse": generate_text(9) + " Idiot! pathetic, loser.",
}


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count, top_word_count = len(re.findall(r"[#*$%&|<>]", text)), max(
        Counter(words).values(), default=0
    )
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        top_word_count,
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\t 😀", max_size=40), min_size=1, max_size=6))
def test_count_metrics_match_reference(texts):
    batch = Texts(pa.array(["cut off", *texts])[1:])
    assert list(zip(*(metric(batch).tolist() for metric in COUNT_METRICS))) == list(
        map(counted, texts)
    )


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text():
    for rule in STANDARD_RULES:
        assert rule.rejects(
            Texts(pa.array([LOW_QUALITY_TEXTS[rule.name], generate_text(0, words=50)])),
            {},
        ).tolist() == [True, False]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, measures.n_words) for name in ("costly", "cheap", "echo", "other")
    ]
    rejection_matrix = np.array(
        [[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]], bool
    )
    steps = Cascade.ordered(
        rules, rejection_matrix, np.array([30.0, 1.0, 1.5, 4.0])
    ).steps
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 2 / 5),
        ("other", 1 / 3),
        ("costly", 1 / 2),
        ("echo", 0),
    ]


def test_cascade_skips_texts_rejected_by_earlier_rules():
    evaluated_texts = []

    def spy_metric(texts):
        evaluated_texts.extend(texts)
        return np.zeros(len(texts))

    cascade = Cascade(
        (
            Step(Rule("short", measures.n_words, least=2), 0, 0),
            Step(Rule("watch", spy_metric), 0, 0),
        )
    )
    assert cascade.first_broken(Texts(pa.array(["a", "b c", ""])), {}).tolist() == [
        "short",
        None,
        "short",
    ]
    assert evaluated_texts == [b"b c"]


def test_cascade_matches_evaluating_all_rules_on_edge_cases(any_spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values(), start=1)]
    docs = table(any_spark, rows)
    texts = pa.array([text or "" for _, text in rows])
    keep_mask = ~np.any(
        [rule.rejects(Texts(texts), {}) for rule in STANDARD_RULES], axis=0
    )
    cascade = Cascade.fit(docs)
    expected = [
        (doc_id, *counted(text), is_kept)
        for (doc_id, text), is_kept in zip(rows, keep_mask.tolist())
    ]
    assert_same_rows(cascade.judge(docs, COUNT_METRICS).drop("rejected_by"), expected)
    filtered_df = Cascade(cascade.steps[::-1]).keep(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row, is_kept in zip(rows, keep_mask) if is_kept],
    )


def test_empty_table(spark):
    docs = table(spark, [])
    assert Cascade.fit(docs).judge(docs, COUNT_METRICS).collect() == []


def test_quality_verdicts_agree_with_labels(spark, sample):
    kept_by_doc_id = dict(
        queries.quality_verdicts(spark, sample)
        .select("doc_id", "kept")
        .filter("NOT base_failed")
        .collect()
    )
    labels = [
        row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
        if row["doc_id"] in kept_by_doc_id
    ]
    assert (
        np.mean(
            [
                kept_by_doc_id[row["doc_id"]]
                for row in labels
                if row["quality"] and not row["toxic"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.02
    )
    # The abusive-word blocklist is English-only, and about a quarter of the toxic texts are in other languages.
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] for row in labels if row["toxic"]]) < 0.3
    )
