"""Find duplicate byte windows within each bucket using a suffix array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickloom.llm import ragged
from tickloom.llm.repeats.suffix_arrays import build_suffix_arrays
from tickloom.llm.texts import Texts
from tickloom.operators.grouped import map_groups

SPANS_SCHEMA = "doc_id bigint, version bigint, start int, end int"

_BUCKET_END, _SNIPPET_END, _FIRST_BYTE = range(3)
_SNIPPETS_PER_BLOCK = 100_000
_SUFFIX_ARRAY_BATCH_BYTES = 1 << 18


def find_repeated_spans(
    snippets: DataFrame, num_snippets: int, window_size: int
) -> DataFrame:
    """Return the spans covered by windows that also occur in a document with a smaller id.

    ``snippets`` has ``num_snippets`` rows with ``bucket``, ``doc_id``, ``version``, ``offset`` and ``bytes``.
    """

    def search_blocks(rows: pa.Table, _: np.ndarray) -> Iterator[pa.Table]:
        bucket_bounds = ragged.run_bounds(rows["bucket"].to_numpy())
        bucket_sizes = np.diff(
            Texts(rows["bytes"].combine_chunks()).bounds[bucket_bounds]
        )
        # Buckets in a batch are suffix-sorted together, so batch them by size to make them finish at the same time.
        size_order = np.argsort(bucket_sizes)
        for start, end in pairwise(
            ragged.run_bounds(
                np.cumsum(bucket_sizes[size_order]) // _SUFFIX_ARRAY_BATCH_BYTES
            )
        ):
            batch = size_order[start:end]
            row_counts = np.diff(bucket_bounds)[batch]
            yield _search_buckets(
                rows.take(ragged.concat_ranges(bucket_bounds[batch], row_counts)),
                ragged.bounds_from_lengths(row_counts),
                window_size,
            )

    num_blocks = max(
        num_snippets // _SNIPPETS_PER_BLOCK,
        snippets.sparkSession.sparkContext.defaultParallelism,
    )
    with_block_df = snippets.withColumn(
        "block", pmod(xxhash64("bucket"), lit(num_blocks))
    )
    return map_groups(with_block_df, ["block"], ["bucket"], search_blocks, SPANS_SCHEMA)


def _search_buckets(
    snippets: pa.Table, bucket_bounds: np.ndarray, window_size: int
) -> pa.Table:
    texts = Texts(snippets["bytes"].combine_chunks())
    symbols = np.insert(
        texts.data + np.int16(_FIRST_BYTE), texts.bounds[1:], _SNIPPET_END
    )
    snippet_bounds = texts.bounds + np.arange(len(texts) + 1)
    symbols[snippet_bounds[bucket_bounds[1:]] - 1] = _BUCKET_END
    suffixes = build_suffix_arrays(symbols, snippet_bounds[bucket_bounds])

    # After dropping suffixes shorter than a window, identical windows are adjacent in the suffix array.
    has_full_window = np.zeros(len(symbols), bool)
    has_full_window[
        ragged.concat_ranges(
            snippet_bounds[:-1], np.diff(texts.bounds) - window_size + 1
        )
    ] = True
    suffixes = suffixes[has_full_window[suffixes]]
    snippet_ids = ragged.segment_ids(snippet_bounds)
    windows = (
        sliding_window_view(texts.data, window_size)[suffixes - snippet_ids[suffixes]]
        .view(f"V{window_size}")
        .ravel()
    )
    doc_ids = snippets["doc_id"].to_numpy()[snippet_ids[suffixes]]
    duplicates = np.sort(
        suffixes[
            doc_ids
            > ragged.reduce_and_broadcast(
                np.minimum, doc_ids, ragged.run_bounds(windows)
            )
        ]
    )

    runs = ragged.run_bounds(duplicates - np.arange(len(duplicates)))
    run_snippet_ids = snippet_ids[duplicates[runs[:-1]]]
    starts = (
        snippets["offset"].to_numpy()[run_snippet_ids]
        + duplicates[runs[:-1]]
        - snippet_bounds[run_snippet_ids]
    )
    span_columns = {
        "start": starts.astype(np.int32),
        "end": (starts + np.diff(runs) + window_size - 1).astype(np.int32),
    }
    return pa.table(
        {name: snippets[name].take(run_snippet_ids) for name in ("doc_id", "version")}
        | span_columns
    )
