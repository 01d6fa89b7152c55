"""Tests for running reports from the command line."""

import pyarrow.parquet as pq

from tests.llm.corpora import read_documents
from tickloom.llm.__main__ import main


def test_writes_report_as_parquet(spark, small_sample, tmp_path):
    main(
        [
            "quality_verdicts",
            "--tables",
            small_sample,
            "--output",
            str(tmp_path / "verdicts"),
        ],
        spark,
    )
    assert sorted(pq.read_table(tmp_path / "verdicts")["doc_id"].to_pylist()) == sorted(
        dict(read_documents(small_sample))
    )
