"""Tests for license detection. The copyright holders and products named here are fictional."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_documents, table
from tests.support.compare import assert_same_rows
from tickloom.llm import licenses, queries
from tickloom.llm.licenses.examples import generate_labelled_paragraphs

LICENSE_STATEMENTS = {
    "Quillfox is open source and comes under the MIT licence.": ["MIT"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    'documentation files (the "Software"), to deal in the Software.': ["MIT"],
    "Copyright 2020 Quillfox. All rights reserved. Licensed under the Apache License, Version 2.0.": [
        "Apache"
    ],
    "It may be shared under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "Photos: CC BY-SA 3.0.\nCode is licensed under GPLv3.\r\n\r\n© Quillfox. ALL RIGHTS RESERVED": [
        "CC-BY-SA",
        "GPL",
        "proprietary",
    ],
    "This work is licensed under the Quillfox Research License 1.1.": ["unknown"],
    "Sie ging mit ihrer Katze zum MIT.": [],
    "The general public needs a fishing license here.": [],
    "An Apache helicopter landed.": [],
}


def test_detects_license_statements_among_edge_case_rows(any_spark):
    rows = [
        (doc_id, f"{generate_text(doc_id)}\n{text}\n\n{generate_text(0)}")
        for doc_id, text in enumerate(LICENSE_STATEMENTS)
    ]
    result_df = licenses.scan_licenses(
        table(any_spark, [*rows, *rows[:2], (None, rows[0][1]), *EDGE_CASE_ROWS])
    )
    expected_licenses = list(enumerate(LICENSE_STATEMENTS.values()))
    expected = [
        *expected_licenses,
        *expected_licenses[:2],
        (None, ["MIT"]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_accuracy_and_calibration_on_unseen_paragraphs(spark):
    texts, labels = zip(*generate_labelled_paragraphs(per_class=40, seed=1))
    findings_by_id = dict(
        licenses.scan_licenses(table(spark, enumerate(texts)))
        .select("doc_id", "findings")
        .collect()
    )
    families = [
        findings_by_id[doc_id][0].family if findings_by_id[doc_id] else licenses.NONE
        for doc_id in range(len(texts))
    ]
    assert np.mean(np.array(families) == labels) > 0.96
    predictions = [
        (findings[0].probability, findings[0].predicted == labels[doc_id])
        for doc_id, findings in findings_by_id.items()
        if findings
    ]
    confidence, accuracy = np.mean(predictions, axis=0)
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_prediction_without_matching_template_is_unknown(spark):
    docs = table(spark, [(1, "First.\nReleased under the MIT License.")])
    (finding,) = (
        licenses.scan_licenses(docs, templates={"MIT": ["quite another MIT wording"]})
        .first()
        .findings
    )
    assert (finding.paragraph, finding.predicted, finding.family) == (
        1,
        "MIT",
        licenses.UNKNOWN,
    )


def test_fits_classifier_from_dataframe(spark):
    rows = [
        ("free for all otters", "Otter"),
        ("otters swim", licenses.NONE),
        (None, "Otter"),
        ("text", None),
    ] * 30
    training_df = spark.createDataFrame(rows, "text string, family string")
    classifier = licenses.fit_classifier(training_df, max_paragraphs=50)
    docs = table(spark, [(1, "Free for all otters!"), (2, "Otters swim.")])
    result_df = licenses.scan_licenses(
        docs, classifier, {"Otter": ["free for all otters"]}
    )
    assert_same_rows(result_df.select("doc_id", "licenses"), [(1, ["Otter"]), (2, [])])
    with pytest.raises(ValueError, match="Training needs"):
        licenses.fit_classifier(training_df, max_paragraphs=0)


def test_empty_table(spark):
    assert licenses.scan_licenses(table(spark, [])).collect() == []


def test_report_on_sample_corpus_uses_no_python_udfs(spark, sample, needs_python):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    expected = [
        (doc_id, [family for family in keywords if keywords[family] in text])
        for doc_id, text in read_documents(sample)
    ]
    report_df = queries.stated_licenses(spark, sample)
    assert_same_rows(report_df.select("doc_id", "licenses"), expected)
    assert not needs_python(report_df)
