"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Exact duplicates are collapsed first, and lines with no candidate pair are skipped. The rest are compared with
progressively more candidates until one matches, so a cluster of near-duplicates is never expanded into all
its pairs. Words are fetched only for these lines; for all others, only sketches are shuffled.
The implementation uses only built-in Spark functions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.functions.columns import computed_once
from tickloom.llm.rows import doc_key, to_keyed_rows
from tickloom.llm.scratch import store, materialize_for_join
from tickloom.llm.similar_lines.candidates import (
    find_candidate_line_ids,
    iter_search_passes,
)
from tickloom.llm.similar_lines.sketches import (
    DIGEST_COLUMNS,
    split_lines,
    sketch_lines,
    split_words,
)
from tickloom.session import release

_LOCATION_BYTES = 64


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return every row of ``docs`` with ``text`` deduplicated and the zero-based line numbers in ``removed_lines``.

    A line is removed if the Jaccard similarity between its word set and that of any earlier line, removed or
    not, is at least ``threshold``. Words are split on ASCII whitespace and compared exactly. Lines are
    ordered by ``doc_id`` (nulls last), then by a hash of the document text, then by position.

    Lines without words are always kept, and null text stays null. Rows with the same id and text count as one
    document, so they do not remove each other's lines. An existing ``removed_lines`` column is replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    docs = docs.drop("removed_lines")
    removed_by_doc = _group_by_document(
        _find_near_duplicate_lines(docs, Fraction(threshold).limit_denominator(10_000))
    )
    lines = split_lines("row.text")
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    cleaned_text = array_join(
        transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    has_removals = col("line_nos").isNotNull()
    return (
        to_keyed_rows(docs)
        .join(removed_by_doc, "doc_key", "left")
        .withColumn("lines", when(has_removals, lines))
        .withColumn(
            "row",
            col("row").withField(
                "text", when(has_removals, cleaned_text).otherwise(col("row.text"))
            ),
        )
        .select("row.*", coalesce("line_nos", array()).alias("removed_lines"))
    )


def _find_near_duplicate_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the location (``place``) of every line that is similar to an earlier line."""
    occurrences, _ = store(
        sketch_lines(docs, threshold).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )
    lines, exact_duplicates = _deduplicate_lines(occurrences)
    candidate_lines, _ = store(
        lines.join(
            materialize_for_join(find_candidate_line_ids(lines, threshold)),
            "line_id",
            "left_semi",
        )
    )
    release(occurrences)
    texts = _lookup_distinct_words(candidate_lines.select("place"), docs)
    duplicates = exact_duplicates
    unmatched = candidate_lines
    for search_pass in iter_search_passes(candidate_lines, threshold):
        matched = materialize_for_join(
            _verified(search_pass(unmatched), texts, threshold)
        )
        duplicates = duplicates.union(
            candidate_lines.join(matched, "line_id", "left_semi").select("place")
        )
        unmatched = unmatched.join(matched, "line_id", "left_anti")
    release(texts)
    return duplicates


def _deduplicate_lines(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of each line's first occurrence, and the locations of all later occurrences."""
    original = F.min(struct("place", "line_id")).alias("original")
    originals = (
        occurrences.groupBy(DIGEST_COLUMNS)
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates, _ = store(
        occurrences.join(
            materialize_for_join(originals, lit(_LOCATION_BYTES)), DIGEST_COLUMNS
        )
        .filter("line_id != original.line_id")
        .selectExpr("line_id", "place", "place != original.place AS is_later")
    )
    distinct_lines = occurrences.drop(*DIGEST_COLUMNS).join(
        materialize_for_join(duplicates.select("line_id")), "line_id", "left_anti"
    )
    return distinct_lines, duplicates.filter("is_later").select("place")


def _lookup_distinct_words(locations: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``line`` at each location as a space-separated string of its distinct words."""
    selected_lines = transform(
        "line_nos", lambda line_no: struct(line_no, get("lines", line_no))
    )
    words = concat_ws(" ", array_distinct(split_words("line")))
    return store(
        docs.select(doc_key().alias("doc_key"), "text")
        .join(_group_by_document(locations), "doc_key")
        .withColumn("lines", split_lines("text"))
        .select("doc_key", inline(selected_lines).alias("line_no", "line"))
        .select(struct("doc_key", "line_no").alias("place"), words.alias("line"))
        .distinct()
    )[0]


def _verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct ``line_id`` values of candidate pairs whose exact Jaccard similarity meets ``threshold``."""
    for side in ("earlier", "later"):
        candidates = candidates.join(texts.toDF(side, f"{side}_line"), side)
    pairs = computed_once(
        candidates, words=split(concat_ws(" ", "earlier_line", "later_line"), " ")
    )
    # The intersection size is the total word count of both lines minus the union size.
    total_size = size("words").cast("bigint")
    union_size = size(array_distinct("words")).cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        pairs.filter(total_size * denominator >= union_size * (denominator + numerator))
        .select("line_id")
        .distinct()
    )


def _group_by_document(locations: DataFrame) -> DataFrame:
    line_nos = sort_array(collect_set("place.line_no")).alias("line_nos")
    return materialize_for_join(
        locations.groupBy("place.doc_key").agg(line_nos), 4 * size("line_nos")
    )
