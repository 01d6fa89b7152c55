"""Pack documents into training sequences of nearly equal length.

The three steps are separate so that a layout can be planned without shuffling token data:
:func:`cut_pieces` tokenizes, :func:`place_pieces` assigns positions and :func:`assemble` builds the sequences.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm import ragged
from tickloom.llm.packing.differencing import pack_windows
from tickloom.llm.scratch import store
from tickloom.llm.shipping import broadcast_with_code
from tickloom.llm.texts import (
    Texts,
    to_binary_array,
    make_text_udf,
    release_freed_memory,
    iter_slices,
    sanitize_text,
)
from tickloom.llm.tokens.chunks import read_tokenizer_json
from tickloom.llm.tokens.encoding import ID_BYTES, TokenIdEncoder
from tickloom.operators.grouped import map_groups, extend_schema

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def cut_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only the documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text yields one piece containing only the end token. Duplicate rows are tokenized separately.
    """
    encoder_broadcast = broadcast_with_code(
        docs.sparkSession, TokenIdEncoder(read_tokenizer_json(tokenizer_file))
    )
    suffix_and_separator = [
        pa.scalar(value, pa.large_binary())
        for value in (end_id.to_bytes(ID_BYTES, "little"), b"")
    ]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_freed_memory()
            for row_slice in iter_slices(batch["text"]):
                token_ids = Texts(
                    pc.binary_join_element_wise(
                        encoder_broadcast.value.code(
                            Texts(batch["text"][row_slice])
                        ).array,
                        *suffix_and_separator
                    )
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], token_ids, capacity
                )

    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def place_pieces(
    pieces_df: DataFrame, capacity: int = 4096, pool_size: int = 4000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. ``length`` must be between 1 and ``capacity``.

    Pieces are materialized and hashed by a generated row id into pools of about ``pool_size``, which mixes
    sources and spreads even identical rows evenly. Each pool is packed independently. Sequence ids are unique
    but not consecutive. The layout is deterministic as long as the input partitioning is the same.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    numbered_df = pieces_df.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("piece")
    )
    materialized_df, metrics = store(numbered_df)
    num_pools = max(1, round(metrics["rows"] / pool_size))
    pooled_df = materialized_df.withColumn(
        "pool", pmod(xxhash64("number"), lit(num_pools))
    )

    def pack_pools(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.Table]:
        for start, end in pairwise(bounds):
            pool = table[start:end]
            window_ids, offsets = _assign_windows(
                pc.struct_field(pool["piece"], "length").to_numpy(), capacity
            )
            sequence_ids = window_ids * num_pools + pool["pool"].to_numpy()
            yield pa.table(
                {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
            )

    schema = extend_schema(pooled_df, ["piece"], "sequence_id bigint, offset bigint")
    return map_groups(pooled_df, ["pool"], ["number"], pack_pools, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble(placed_df: DataFrame, capacity: int = 4096, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, its pieces' ``doc_ids`` and ``lengths``, and ``input_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def pad_sequences(sequences: pa.Array) -> list[np.ndarray]:
        unpadded = (
            np.frombuffer(ids, "<u4").astype(np.int32) for ids in Texts(sequences)
        )
        return [
            (
                ids
                if len(ids).bit_count() == 1
                else np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
            )
            for ids in unpadded
        ]

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "input_ids"
            ),
        )
        .withColumn(
            "input_ids", make_text_udf(pad_sequences, "array<int>")(col("input_ids"))
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Texts, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(token_ids.bounds) // ID_BYTES
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    starts = ragged.concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    piece_tokens = to_binary_array(
        token_ids.data, ragged.bounds_from_lengths(lengths) * ID_BYTES
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": piece_tokens,
        }
    )


def _assign_windows(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window and offset. Full-length pieces skip balancing and get their own window."""
    partial_indices = np.flatnonzero(lengths != capacity)
    windows = [
        partial_indices[items]
        for items in pack_windows(lengths[partial_indices].tolist(), capacity)
    ]
    windows += list(np.flatnonzero(lengths == capacity)[:, None])
    order = np.concatenate(windows)
    bounds = ragged.bounds_from_lengths(np.array([len(items) for items in windows]))
    global_offsets = ragged.bounds_from_lengths(lengths[order])[:-1]
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    window_ids[order] = ragged.segment_ids(bounds)
    offsets[order] = global_offsets - ragged.reduce_and_broadcast(
        np.minimum, global_offsets, bounds
    )
    return window_ids, offsets
