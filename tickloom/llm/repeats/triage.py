"""Classify snippets, using only hashes and positions, to find those that need a byte-level comparison.

Identical snippets are deduplicated first: the one in the earliest document is kept and the others are marked
``COPY``. Most buckets then contain a single document and are dropped before any text is shuffled. The rest are
marked ``SHARED`` and go to a suffix array, unless the bucket is too large; those snippets are marked ``CROWDED``
and must be split again with longer anchors. Each task also classifies its own slices map-side, so that a very
common passage does not skew the shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import ragged
from tickloom.llm.repeats.snippets import SnippetExtractor
from tickloom.llm.texts import Texts, to_binary_array, iter_slices
from tickloom.operators.grouped import map_groups, with_group_starts

FRAGMENT_KEY = ("doc_id", "version", "offset")
UNDECIDED, SHARED, COPY, CROWDED, CROWD_NOTICE = range(5)

_SNIPPET_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("version", np.int64),
        ("offset", np.int32),
        ("fate", np.int8),
        ("start", np.int32),
        ("length", np.int16),
        ("anchor", np.uint32),
        ("digest", np.uint64),
    ]
)
_CLASSIFICATION_SCHEMA = "doc_id bigint, version bigint, offset int, fate tinyint, start int, length smallint, bucket bigint"
_SNIPPETS_PER_SLICE = 300_000
_SHARD_SNIPPETS = 400_000


def classify_snippets(
    fragments: DataFrame,
    num_windows: int,
    window: int,
    anchor_bytes: int,
    bucket_size: int,
) -> DataFrame:
    """Return the ``start``, ``length``, status (``fate``) and ``bucket`` of each shared, duplicate or crowded snippet.

    ``fragments`` has the ``FRAGMENT_KEY`` columns and ``bytes``, and contains ``num_windows`` windows in total.
    Snippets are shuffled as packed records. The shard count scales with the input so that each shard fits in memory.
    """
    extractor = SnippetExtractor(window, anchor_bytes)
    windows_per_snippet = (window - anchor_bytes + 2) // 2
    num_shards = num_windows // windows_per_snippet // _SHARD_SNIPPETS + 1

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_group_start in with_group_starts(batches, FRAGMENT_KEY):
            batch = batch if is_group_start.all() else batch.filter(is_group_start)
            for row_slice in iter_slices(
                batch["bytes"], _SNIPPETS_PER_SLICE * windows_per_snippet
            ):
                yield _shard_snippets(
                    batch[row_slice], extractor, num_shards, bucket_size
                )

    def classify_shards(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        for start, end in pairwise(bounds):
            snippets = Texts(rows["snippets"][start:end].combine_chunks()).data.view(
                _SNIPPET_DTYPE
            )
            yield from _classify_shard(
                snippets, rows["shard"][start].as_py(), bucket_size
            )

    # Sorting makes duplicate rows adjacent and keeps the slices deterministic across task retries.
    sorted_fragments = fragments.sortWithinPartitions(*FRAGMENT_KEY, "bytes")
    sharded_snippets = sorted_fragments.mapInArrow(
        shard_batches, "shard bigint, snippets binary"
    )
    return map_groups(
        sharded_snippets, ["shard"], [], classify_shards, _CLASSIFICATION_SCHEMA
    )


def _shard_snippets(
    fragments: pa.RecordBatch,
    extractor: SnippetExtractor,
    num_shards: int,
    bucket_size: int,
) -> pa.RecordBatch:
    extracted = extractor.cut(Texts(fragments["bytes"]))
    snippets = np.zeros(len(extracted["text"]), _SNIPPET_DTYPE)
    for name in FRAGMENT_KEY:
        snippets[name] = fragments[name].to_numpy()[extracted["text"]]
    for name in ("start", "length", "anchor", "digest"):
        snippets[name] = extracted[name]
    statuses = _compute_statuses(snippets, extracted["anchor"], bucket_size)
    statuses[statuses == SHARED] = UNDECIDED
    snippets["fate"] = statuses

    # Send one marker record to the shard of each locally crowded bucket; classified snippets can go to any shard.
    crowded_anchors = np.unique(extracted["anchor"][statuses == CROWDED])
    markers = np.zeros(len(crowded_anchors), _SNIPPET_DTYPE)
    markers["anchor"], markers["fate"] = crowded_anchors, CROWD_NOTICE
    shard_key = np.append(
        np.where(
            statuses == UNDECIDED,
            extracted["anchor"],
            snippets["version"].view(np.uint64),
        ),
        crowded_anchors,
    )
    shard = ((shard_key >> 32) % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard, kind="stable")
    bounds = ragged.run_bounds(shard[order])
    packed = to_binary_array(
        np.append(snippets, markers).take(order).view(np.uint8),
        bounds * _SNIPPET_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "shard": shard[order[bounds[:-1]]].astype(np.int64),
            "snippets": packed.cast(pa.binary()),
        }
    )


def _classify_shard(
    snippets: np.ndarray, shard: int, bucket_size: int
) -> Iterator[pa.Table]:
    statuses = snippets["fate"].copy()
    pending_idx = np.flatnonzero(statuses == UNDECIDED)
    pending = snippets.take(pending_idx)
    statuses[pending_idx] = _compute_statuses(pending, pending["anchor"], bucket_size)
    in_crowded_bucket = np.isin(
        pending["anchor"], snippets["anchor"][statuses == CROWD_NOTICE]
    )
    statuses[pending_idx[in_crowded_bucket & (statuses[pending_idx] != COPY)]] = CROWDED
    for status in (SHARED, COPY, CROWDED):
        selected = snippets.take(np.flatnonzero(statuses == status))
        selected["fate"] = status
        bucket = (shard << 32 | selected["anchor"].astype(np.int64)) * (
            status == SHARED
        )
        yield pa.table(
            {name: selected[name].copy() for name in _SNIPPET_DTYPE.names[:6]}
            | {"bucket": bucket}
        )


def _compute_statuses(
    snippets: np.ndarray, anchors: np.ndarray, bucket_size: int
) -> np.ndarray:
    """Return the status of each snippet, considering only the given snippets."""
    statuses = np.full(len(snippets), UNDECIDED, np.int8)
    indices, _ = _find_shared_snippets(np.argsort(anchors), anchors, snippets["doc_id"])
    by_digest = indices[np.argsort(snippets["digest"][indices])]
    doc_ids = snippets["doc_id"][by_digest]
    min_doc_ids = ragged.reduce_and_broadcast(
        np.minimum,
        doc_ids,
        ragged.run_bounds(snippets["digest"][by_digest], anchors[by_digest]),
    )
    statuses[by_digest[doc_ids > min_doc_ids]] = COPY
    indices, sizes = _find_shared_snippets(
        indices[statuses[indices] != COPY], anchors, snippets["doc_id"]
    )
    statuses[indices] = np.where(np.repeat(sizes, sizes) > bucket_size, CROWDED, SHARED)
    return statuses


def _find_shared_snippets(
    indices: np.ndarray, anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given snippet indices sorted by anchor, return those in multi-document buckets and the sizes of those buckets."""
    bucket_bounds = ragged.run_bounds(anchors[indices])
    snippet_doc_ids = doc_ids[indices]
    is_shared = np.minimum.reduceat(
        snippet_doc_ids, bucket_bounds[:-1]
    ) < np.maximum.reduceat(snippet_doc_ids, bucket_bounds[:-1])
    sizes = np.diff(bucket_bounds)[is_shared]
    return indices[ragged.concat_ranges(bucket_bounds[:-1][is_shared], sizes)], sizes
