"""Exact substring deduplication: remove passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine. Instead, texts are split into snippets so that
identical windows land in the same small bucket, and a suffix array is built for each multi-document bucket.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm import ragged
from tickloom.llm.repeats.buckets import find_repeated_spans
from tickloom.llm.repeats.triage import (
    COPY,
    CROWDED,
    FRAGMENT_KEY,
    SHARED,
    classify_snippets,
)
from tickloom.llm.scratch import store
from tickloom.operators.grouped import map_groups

_DOCUMENT_KEY = ["doc_id", "version"]


def remove_repeats(
    docs: DataFrame, window: int = 50, bucket_size: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it is part of ``window`` consecutive bytes that also occur in a document
    with a smaller id. Spans are maximal, sorted and end-exclusive. They can split a multi-byte character, so
    ``kept`` is binary. Rows with the same id never affect each other, and rows with a null id are excluded from
    matching. ``bucket_size`` is the maximum number of snippets per suffix array and does not affect the result.
    """
    if not 4 <= window <= 500:
        raise ValueError("The window must be from 4 to 500 bytes long")
    content = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(content).alias("version"),
        content.alias("bytes"),
    )
    eligible_texts = texts.filter(
        isnotnull("doc_id") & (length("bytes") >= window)
    ).withColumn("offset", lit(0))
    spans = reduce(DataFrame.union, _find_spans(eligible_texts, window, bucket_size))
    schema = "doc_id bigint, version bigint, removed array<struct<start int, end int>>"
    merged_spans = map_groups(spans, _DOCUMENT_KEY, ["start"], _merge_spans, schema)
    return (
        texts.join(_store_for_shuffle_join(merged_spans), _DOCUMENT_KEY, "left")
        .withColumns(
            {"removed": coalesce("removed", array()), "n_bytes": length("bytes")}
        )
        .select(
            "doc_id",
            col("n_bytes").cast("bigint"),
            "removed",
            _bytes_outside_spans("removed").alias("kept"),
        )
    )


def _find_spans(
    fragments: DataFrame, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans to remove.

    Snippets in oversized (``CROWDED``) buckets become the input fragments of the next pass. In the last pass
    the anchor covers the whole window, so finding each bucket's exact duplicates is sufficient.
    """
    window_count = length("bytes") - window + 1
    num_windows = fragments.agg(F.sum(window_count)).first()[0] or 0
    for anchor_bytes in (window * 4 // 9, window * 5 // 6, window):
        snippets, _ = store(
            classify_snippets(fragments, num_windows, window, anchor_bytes, bucket_size)
        )
        duplicates = snippets.filter(col("fate") == COPY)
        yield duplicates.selectExpr(
            *_DOCUMENT_KEY, "offset + start AS start", "offset + start + length AS end"
        )
        is_shared = col("fate") == SHARED
        is_crowded = col("fate") == CROWDED
        extracted, metrics = store(
            _with_snippet_bytes(snippets.filter(is_shared | is_crowded), fragments),
            shared=count_if(is_shared),
            crowded_windows=F.sum(when(is_crowded, window_count)),
        )
        yield find_repeated_spans(
            extracted.filter(is_shared).drop("fate"), metrics["shared"], window
        )
        fragments = extracted.filter(is_crowded).select(*FRAGMENT_KEY, "bytes")
        num_windows = metrics["crowded_windows"]
        if not num_windows:
            return


def _with_snippet_bytes(snippets: DataFrame, fragments: DataFrame) -> DataFrame:
    """Extract each snippet's bytes from its source fragment. The output rows can be used as fragments in turn."""
    ranges = sort_array(collect_set(struct("start", "length", "fate", "bucket"))).alias(
        "wanted"
    )
    ranges_by_fragment = (
        snippets.repartition(*FRAGMENT_KEY).groupBy(*FRAGMENT_KEY).agg(ranges)
    )
    return (
        fragments.join(_store_for_shuffle_join(ranges_by_fragment), list(FRAGMENT_KEY))
        .select(
            *FRAGMENT_KEY,
            inline(
                arrays_zip("wanted", _extract_substrings(col("wanted")).alias("bytes"))
            ),
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "offset + wanted.start AS offset",
            "bytes",
            "wanted.fate",
            "wanted.bucket",
        )
        # Duplicate rows may have been split at different lengths; the shorter snippets are prefixes of the longest.
        .groupBy(*FRAGMENT_KEY, "fate", "bucket")
        .agg(F.max("bytes").alias("bytes"))
    )


def _store_for_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize one side of a sort-merge join. It has a row for most documents, so it is never broadcast."""
    return store(df)[0].hint("merge")


def _merge_spans(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
    """Merge each document's overlapping or adjacent spans. The spans must be sorted by start."""
    doc_offset = ragged.segment_ids(bounds) << 32
    start = doc_offset + rows["start"].to_numpy()
    max_end = np.maximum.accumulate(doc_offset + rows["end"].to_numpy())
    span_bounds = np.flatnonzero(
        np.concatenate([[True], start[1:] > max_end[:-1], [True]])
    )
    endpoints = [
        start[span_bounds[:-1]].astype(np.int32),
        max_end[span_bounds[1:] - 1].astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    removed = pa.ListArray.from_arrays(
        np.searchsorted(span_bounds, bounds).astype(np.int32), spans
    )
    yield rows.select(_DOCUMENT_KEY).take(bounds[:-1]).append_column("removed", removed)


def _extract_substrings(ranges: Column) -> Column:
    """Return the substring of ``bytes`` for each (start, length) range.

    Spark copies a binary column on every reference, so ``bytes`` is bound once as a lambda variable.
    """

    def slice_ranges(content: Column) -> Column:
        return transform(
            ranges, lambda span: substring(content, span["start"] + 1, span["length"])
        )

    return flatten(transform(array("bytes"), slice_ranges))


def _bytes_outside_spans(spans_col: str) -> Column:
    starts = array_prepend(f"{spans_col}.end", 0)
    ends = array_append(f"{spans_col}.start", col("n_bytes"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    return array_join(_extract_substrings(gaps).cast("array<string>"), "").cast(
        "binary"
    )
