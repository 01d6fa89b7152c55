"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, read_documents, table
from tests.support.compare import assert_same_rows
from tickloom.llm import personal_data, queries
from tickloom.llm.personal_data.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tickloom.llm.personal_data.examples import generate_labelled_sentences
from tickloom.llm.personal_data.spans import (
    TRIGGER_PATTERN,
    find_candidate_spans,
    certain_spans,
)

FRAGMENTS = [
    *"a b.c @ @x.y _ . - + +1 ( ) 0 25 255 256 0001 1.2.3 4111 4111111111111111 5551234 é dot (at) abc: pass=".split(),
    *[" ", " at ", " dot ", "abcdefghijklmnop"],
]


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


STRICT_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_certain_spans_match_reference_regexes(line):
    assert list(certain_spans(line)) == find_strict_spans(line)
    assert re.search(TRIGGER_PATTERN, line) or not (
        find_strict_spans(line) or find_candidate_spans(line)
    )


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(4000, 4)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 3] > 6)
    assert (
        (
            BoostedTrees.fit(features[:2000], labels[:2000], 15, 3).margins(
                features[2000:]
            )
            > 0
        )
        == labels[2000:]
    ).all()
    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(20_000) < sigmoid(margins / 2 - 1)
    assert fit_platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.06)


def test_precision_and_recall_on_unseen_sentences():
    texts, ground_truth = zip(*generate_labelled_sentences(2000, seed=1))
    detections = personal_data.standard_detector().detect(texts)
    is_true_positive = [
        span in true_spans
        for detected, true_spans in zip(detections, ground_truth)
        for span, probability in detected.items()
        if probability
    ]
    assert np.mean(is_true_positive) > 0.96
    assert (
        np.mean(
            [
                span in detected
                for detected, true_spans in zip(detections, ground_truth)
                for span in true_spans
            ]
        )
        > 0.93
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "You can call Sam's office on 415-555-0134 today.",
            [("phone", "415-555-0134")],
        ),
        ("Your order 415-555-0134 has shipped.", []),
        ("Sam was born 04/07/1988 in a small town.", [("birth_date", "04/07/1988")]),
        ("The bridge opened 04/07/1988 in a small town.", []),
        (
            "Mail sam.doe [at] example [dot] org for more.",
            [("email", "sam.doe [at] example [dot] org")],
        ),
        (
            "Pay to DE89 3704 0044 0532 0130 00 soon.",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "db password=9f2c41d7be03a6581c and so on",
            [("secret", "9f2c41d7be03a6581c")],
        ),
        ("Fixed in commit 9f2c41d7be03a6581c9f2c41d7be03a6581c0042.", []),
        ("From 1999-2004 it grew by 1 250 000 people, version 2.0.", []),
    ],
)
def test_detection_uses_context_and_format(text, expected):
    (spans,) = personal_data.standard_detector().detect([text])
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_redaction_handles_edge_case_rows(shuffling_spark):
    cases = {
        "😀 a@b.example\né 10.0.0.1, +1 4111111111111111": "😀 [EMAIL]\né [IP], +1 4111111111111111",
        "x@10.0.0.1 and 4111-1111-1111-1111.": "[EMAIL] and [CARD].",
        "a" * 200_000 + " @ " + "7" * 20_000: "a" * 200_000 + " @ " + "7" * 20_000,
    }
    result_df = personal_data.find_personal_data(
        table(shuffling_spark, [*EDGE_CASE_ROWS, *enumerate(cases)])
    )
    assert_same_rows(
        result_df.select("doc_id", "redacted"),
        [*EDGE_CASE_ROWS, *enumerate(cases.values())],
    )


def test_fits_detector_from_dataframe(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    training_df = spark.createDataFrame(
        [*generate_labelled_sentences(900), (None, None)], schema
    )
    (spans,) = personal_data.fit_detector(training_df, max_texts=800).detect(
        ["phone: (415) 555-0134"]
    )
    assert list(spans) == [("phone", 7, 21)]
    with pytest.raises(ValueError, match="Training needs"):
        personal_data.fit_detector(training_df, max_texts=0)


def test_empty_table(spark):
    assert personal_data.find_personal_data(table(spark, [])).collect() == []


def test_report_on_sample_corpus(spark, sample):
    texts = dict(read_documents(sample))
    report_rows = queries.personal_data_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(texts)
    for row in report_rows:
        expected_spans = [
            ":".join(map(str, span)) for span in find_strict_spans(texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in STRICT_FORMATS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == expected_spans
