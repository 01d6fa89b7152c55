"""Scan a corpus for benchmark test items.

The corpus is never shuffled: an index of the items is broadcast and queried with every passage. The
benchmark's size is measured first. If it is too large for a single index, it is sharded and the
corpus is scanned once per shard.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from tickloom.llm.decontamination.matching import (
    MATCH_SCHEMA,
    Criteria,
    BenchmarkMatcher,
)
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.texts import make_text_udf, sanitize_text
from tickloom.session import materialize

_SHARD_BYTES = 8 << 20
_BYTES_PER_ITEM = 32
_BEFORE_LAST_SENTENCE_PATTERN = r"(?s)^.*[.?!:]\s+(?=\S)"


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence) and a ``question`` (everything before it)."""
    question = regexp_extract(sanitize_text(), _BEFORE_LAST_SENTENCE_PATTERN, 0)
    answer = substr(sanitize_text(), length(question) + 1)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_test_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: Criteria = Criteria(),
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, a ``contaminated`` flag, and ``matches`` sorted by item id.

    ``items_df`` has the columns ``item_id``, ``question`` and ``answer``. A null question or answer is treated
    as empty and has a null overlap; duplicate items count once. A match's ``score`` is its best passage
    score, normalized by the item's threshold.
    """
    matched_df = _with_matches(
        docs_df.select("doc_id", "text"), items_df, criteria, shard_bytes
    )
    is_contaminated = (size("matches") > 0).alias("contaminated")
    return matched_df.select(
        "row.doc_id", is_contaminated, sort_array("matches").alias("matches")
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: Criteria = Criteria(),
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` for which :func:`find_test_items` finds no matches, preserving all columns."""
    return (
        _with_matches(docs_df, items_df, criteria, shard_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs_df: DataFrame, items_df: DataFrame, criteria: Criteria, shard_bytes: int
) -> DataFrame:
    items_df = items_df.select(
        "item_id", *(sanitize_text(name).alias(name) for name in ("question", "answer"))
    ).distinct()
    item_bytes = octet_length("question") + octet_length("answer") + _BYTES_PER_ITEM
    n_shards = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes + 1
    result_df = docs_df.select(
        struct("*").alias("row"),
        array().cast(f"array<{MATCH_SCHEMA}>").alias("matches"),
    )
    for shard in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(n_shards)) == shard
        )
        result_df = materialize(result_df) if shard else result_df
        result_df = result_df.withColumn(
            "matches",
            concat("matches", _matches(shard_df, criteria, sanitize_text("row.text"))),
        )
    return result_df


def _matches(items_df: DataFrame, criteria: Criteria, text: Column) -> Column:
    matcher = broadcast_with_code(
        items_df.sparkSession,
        BenchmarkMatcher(sorted(items_df.collect(), key=str), criteria),
    )

    def match_items(texts: pa.Array) -> list:
        return matcher.value.matches(texts)

    return make_text_udf(match_items, f"array<{MATCH_SCHEMA}>")(text)
