"""Find all pairs of fingerprints within a small Hamming distance.

Each fingerprint is split into three segments. By the pigeonhole principle, any close pair has two
cyclically adjacent segments with no more differing bits than Golay decoding tolerates. Join keys are
built from adjacent segments, and candidate pairs that share a key are verified by their exact distance.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, lit, when, xxhash64

from tickloom.llm.near_duplicates import golay
from tickloom.llm.scratch import materialize_for_join

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Number of bit errors to tolerate in a segment and in the next one, indexed by Hamming distance.
_SEGMENT_ERROR_TOLERANCES = ((0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (2, 2))
_NUM_STRIPES = 8


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, hot_key_threshold: int = 256
) -> DataFrame:
    """Return all pairs ``low < high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Large clusters of near-duplicates skew the join towards a few keys. Keys with more than
    ``hot_key_threshold`` fingerprints are split into sub-buckets, which avoids an all-pairs comparison
    without missing any match.
    """
    if not 0 <= max_distance < len(_SEGMENT_ERROR_TOLERANCES):
        raise ValueError(
            f"The distance must be between 0 and {len(_SEGMENT_ERROR_TOLERANCES) - 1}"
        )
    decoder = golay.GolayDecoder()

    def add_join_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_join_keys(
                batch["fingerprint"].to_numpy(),
                decoder,
                _SEGMENT_ERROR_TOLERANCES[max_distance],
            )

    keyed_df = fingerprints_df.select("fingerprint").mapInArrow(
        add_join_keys, "fingerprint bigint, key bigint, listed boolean"
    )
    hot_keys_df = materialize_for_join(
        keyed_df.groupBy("key").count().filter(col("count") > hot_key_threshold)
    )
    masks = when(col("count").isNull(), array(lit(0).cast("bigint"))).otherwise(
        _build_stripe_masks(max_distance)
    )
    masked_df = keyed_df.join(hot_keys_df, "key", "left").withColumn(
        "mask", explode(masks)
    )
    bucket = xxhash64("key", "mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    probe_df = masked_df.select(bucket, col("fingerprint").alias("high"))
    indexed_df = masked_df.filter("listed").select(
        bucket, col("fingerprint").alias("low")
    )
    is_match = (col("low") < col("high")) & (
        bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance
    )
    return (
        probe_df.join(indexed_df.hint("merge"), "bucket")
        .filter(is_match)
        .select("low", "high")
        .distinct()
    )


def _generate_join_keys(
    fingerprints: np.ndarray, decoder: golay.GolayDecoder, tolerances: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's probe keys, flagging as ``listed`` those it is also indexed under."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    for pair_index, pair in enumerate(zip(segments, segments[1:] + segments[:1])):
        (first_hashes, first_num_indexed), (second_hashes, second_num_indexed) = (
            _compute_fuzzy_hashes(segment, decoder, max_errors)
            for segment, max_errors in zip(pair, tolerances)
        )
        keys = (
            pair_index << golay.WORD_BITS | first_hashes[:, :, None]
        ) << golay.WORD_BITS | second_hashes[:, None, :]
        row, i, j = np.nonzero(
            _build_distinct_mask(first_hashes)[:, :, None]
            & _build_distinct_mask(second_hashes)[:, None, :]
        )
        is_indexed = (i < first_num_indexed) & (j < second_num_indexed)
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[row],
                "key": keys[row, i, j],
                "listed": is_indexed,
            }
        )


def _compute_fuzzy_hashes(
    segment: np.ndarray, decoder: golay.GolayDecoder, max_errors: int
) -> tuple[np.ndarray, int]:
    """Return a row of hashes per segment, and how many leading hashes to index to match within ``max_errors`` bits."""
    if max_errors == 0:
        return segment[:, None], 1
    nearby_indices = decoder.nearby(segment)
    return nearby_indices, 1 if max_errors == 1 else nearby_indices.shape[1]


def _build_distinct_mask(hashes: np.ndarray) -> np.ndarray:
    return (hashes != hashes[:, :1]) | (np.arange(hashes.shape[1]) == 0)


def _build_stripe_masks(max_distance: int) -> Column:
    """Build masks that each clear ``max_distance`` bit stripes. Any close pair is equal under at least one mask."""
    stripes = [
        sum(1 << bit for bit in range(offset, 64, _NUM_STRIPES))
        for offset in range(_NUM_STRIPES)
    ]
    cleared_bits = np.array(
        [sum(subset) for subset in combinations(stripes, max_distance)], np.uint64
    )
    return lit(~cleared_bits.view(np.int64))
