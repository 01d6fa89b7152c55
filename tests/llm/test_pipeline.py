"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pandas_udf

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_documents, table
from tickloom.llm import decontamination, quality
from tickloom.session import materialize


def test_each_stage_drops_the_expected_document(spark, small_sample):
    benchmark_text = read_documents(small_sample, "benchmark")[0][1]
    rows = [
        *((seed, generate_text(seed)) for seed in range(10)),
        (20, generate_text(20).upper()),
        (21, generate_text(1)),
        (22, f"{generate_text(22)}\n{generate_text(2).splitlines()[0]}"),
        (23, generate_text(3).replace("\n", " ")),
        (24, f"{generate_text(24)} {benchmark_text}"),
    ]
    docs = table(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    input_dtypes, expected = docs.dtypes, dict(rows)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (20, 21, 23, 24)):
        docs = materialize(stage(spark, docs, small_sample))
        del expected[dropped_id]
        assert docs.dtypes == input_dtypes
        assert sorted(row.doc_id for row in docs.collect()) == list(expected)
    expected[22] = generate_text(22)
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_sample):
    expected_counts = {
        "quality_rules": 7,
        "line_dedup": 15,
        "simhash_near_dedup": 11,
        "benchmark_decontamination": 16,
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(
            stage(spark, table(spark, EDGE_CASE_ROWS), small_sample)
        )
        # Packing emits one row per piece, so count only the first piece of each document.
        assert (
            result_df if name in expected_counts else result_df.where("start = 0")
        ).count() == expected_counts.get(name, len(EDGE_CASE_ROWS))
        assert materialize(stage(spark, table(spark, []), small_sample)).count() == 0


def test_output_is_deduplicated_decontaminated_and_packed(spark, small_sample):
    texts = dict(read_documents(small_sample))
    benchmark_items = dict(read_documents(small_sample, "benchmark")).values()
    pieces_df = corpus_pipeline.run(spark, small_sample)
    retained_texts = [
        texts[row.doc_id] for row in pieces_df.where("start = 0").collect()
    ]
    assert len(set(retained_texts)) == len(retained_texts) > len(texts) / 2
    assert not any(item in text for item in benchmark_items for text in retained_texts)
    assert (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("filled"))
        .where("filled > 4096")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.apply_quality_rules, corpus_pipeline.decontaminate]
)
def test_filter_stages_use_small_arrow_batches(stage, spark, small_sample, monkeypatch):
    batch_bytes_udf = pandas_udf(lambda texts: texts.str.len() * len(texts), "bigint")
    long_texts_df = spark.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes_df = long_texts_df.select(batch_bytes_udf("text").alias("size"))
    monkeypatch.setattr(quality.Cascade, "keep", lambda *_: batch_sizes_df)
    monkeypatch.setattr(decontamination, "drop_contaminated", lambda *_: batch_sizes_df)
    assert (
        stage(spark, table(spark, [(1, generate_text(1))]), small_sample)
        .agg(F.max("size"))
        .first()[0]
        < 10 << 20
    )
