"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of the standard tables. All
but the last preserve the schema of ``docs``, including extra columns. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tickloom.functions.columns import computed_once
from tickloom.llm import (
    decontamination,
    near_duplicates,
    quality,
    queries,
    similar_lines,
)
from tickloom.llm.scratch import store
from tickloom.llm.tables import load
from tickloom.session import build_session, is_materialized, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return _filter_in_small_batches(
        quality.Cascade.fit(docs, queries.quality_rules(spark, sf_dir)).keep(docs)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including null or empty texts, pass through unchanged.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("others")
    deduped_df = similar_lines.remove_similar_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    is_modified = size("removed_lines") > 0
    output_struct = col("others").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        text_length = length("rest").cast(docs.schema["n_chars"].dataType)
        output_struct = output_struct.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("others.n_chars"))
        )
    filtered_df = computed_once(deduped_df, rest=col("text")).filter(
        ~is_modified | col("rest").rlike(r"\S")
    )
    return filtered_df.select(output_struct.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping one row with the smallest ID per group."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    benchmark_df = decontamination.split_items(load(spark, sf_dir, "benchmark"))
    return _filter_in_small_batches(
        decontamination.drop_contaminated(docs, benchmark_df)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, one row per piece. Null text yields only an EOS token."""
    return queries.packing_layout(docs)


def _filter_in_small_batches(filtered_df: DataFrame) -> DataFrame:
    """Materialize a filter in small batches. The session's settings would send Python thousands of texts per batch."""
    return store(filtered_df)[0]


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        docs = result_df if is_materialized(result_df) else materialize(result_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="a folder with the tables documents and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the layout of the sequences, as Parquet",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
