"""Predefined reports over a folder of standard corpus tables. Each report takes ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tickloom.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    perspectives,
    quality,
    repeats,
    similar_lines,
    tokens,
)
from tickloom.llm.quality import measures, rules
from tickloom.llm.tables import has_table, load

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from each speaker's perspective, with loss spans."""
    return perspectives.rotate_perspectives(load(spark, folder, "conversations"))


def quality_rules(spark: SparkSession, folder: str) -> tuple[quality.Rule, ...]:
    """Return the standard rules, extended with abusive words learned from the ``labels`` table if it exists."""
    if not has_table(spark, folder, "labels"):
        return quality.STANDARD_RULES
    docs = load(spark, folder, "documents")
    labels = load(spark, folder, "labels")
    return quality.standard_rules(quality.learn_abusive_words(docs, labels))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = load(spark, folder, "documents")
    report_measures = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    too_short = col("n_words") < rules.TOO_SHORT.least
    repetitive = col("n_repeat_words") > rules.REPEATED_PHRASES.most * col("n_words")
    evaluated_df = quality.Cascade.fit(docs, quality_rules(spark, folder)).judge(
        docs, report_measures
    )
    count_columns = (measure.__name__ for measure in report_measures)
    return evaluated_df.select(
        "doc_id", *count_columns, (too_short | repetitive).alias("base_failed"), "kept"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's PII: counts and a checksum of the strict-format spans, and a list of all spans."""
    findings_df = personal_data.find_personal_data(load(spark, folder, "documents"))

    def serialize_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return findings_df.withColumn(
        "certain", F.filter("spans", lambda span: span.probability.isNull())
    ).select(
        "doc_id",
        *map(count_certain_spans, personal_data.CERTAIN_KINDS),
        sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in a 1,024-token context window."""
    return tokens.index_prefixes(
        load(spark, folder, "documents"), COUNTING_TOKENIZER, [CONTEXT_TOKENS]
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col(f"chars_within_{CONTEXT_TOKENS}").alias("chars_within_limit"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicates.group_near_duplicates(load(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families declared in each document and the paragraphs that declare them."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on 50+ byte substrings repeated from earlier documents, and a checksum of the rest."""
    return repeats.remove_repeats(load(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document, and report which lines were removed."""
    deduplicated_df = similar_lines.remove_similar_lines(
        load(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated_df.withColumn("n_removed", size("removed_lines").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains benchmark items, with the evidence for each match."""
    items_df = decontamination.split_items(load(spark, folder, "benchmark"))
    return decontamination.find_test_items(load(spark, folder, "documents"), items_df)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(load(spark, folder, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in packed 4,096-token sequences, with a checksum of its token ids."""
    pieces_df = packing.cut_pieces(docs, PACKING_TOKENIZER, EOS_TOKEN_ID)
    return packing.place_pieces(
        pieces_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


REPORTS = (
    chat_perspectives,
    quality_verdicts,
    personal_data_spans,
    token_counts,
    near_duplicate_groups,
    stated_licenses,
    repeated_passages,
    deduplicated_lines,
    packed_pieces,
    benchmark_contamination,
)
