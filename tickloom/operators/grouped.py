"""Apply array kernels to sorted groups, processing many groups per call.

``applyInPandas`` has a fixed per-group overhead, which dominates when most groups are small.
Here Spark shuffles and sorts the rows, and the kernel receives Arrow batches that span many groups.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Kernel = Callable[[pa.Table, np.ndarray], Iterable[pa.Table]]


def repartition_and_sort(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition by the group key and sort within partitions, so each group is contiguous and ordered."""
    return df.repartition(*by).sortWithinPartitions(*by, *order)


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a schema from the given ``columns`` of ``df``, followed by the fields declared in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def with_group_starts(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pair each batch of grouped rows with a mask of the rows that start a group."""
    last_key = None
    for batch in filter(len, batches):
        keys = batch.select(list(by))
        starts = np.zeros(len(batch), dtype=bool)
        starts[0] = last_key is None or not last_key.equals(keys[:1])
        for column in keys.columns:
            current, previous = column[1:], column[:-1]
            key_changed = pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            )
            starts[1:] |= key_changed.to_numpy(zero_copy_only=False)
        last_key = keys[-1:]
        yield batch, starts


def iter_group_ranges(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the row range of each group in a batch. The first range may continue a group from the previous batch."""
    return pairwise([0, *(np.flatnonzero(starts[1:]) + 1).tolist(), len(starts)])


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each group, so a group does not need to fit in memory."""

    def iter_slices_with_group_id() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch, starts in with_group_starts(batches, by):
            for start, end in iter_group_ranges(starts):
                group_id += bool(starts[start])
                yield group_id, batch[start:end]

    return (
        map(itemgetter(1), slices)
        for _, slices in groupby(iter_slices_with_group_id(), itemgetter(0))
    )


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel(rows, bounds)`` to complete groups, where group ``i`` is ``rows[bounds[i]:bounds[i + 1]]``.

    Each group must fit in memory, so choose a key that bounds the group size, such as a tile or a small mesh.
    """

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in _rebatch_by_group(batches, by):
            rows = pa.Table.from_batches(
                [batch for batch, _ in slices]
            ).combine_chunks()
            bounds = np.flatnonzero(
                np.concatenate([*(starts for _, starts in slices), [True]])
            )
            for result in kernel(rows, bounds):
                yield from result.to_batches()

    return repartition_and_sort(df, by, order).mapInArrow(apply_kernel, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[list]:
    """Regroup the batches into lists of ``(batch, starts)`` slices, with each list ending on a group boundary."""
    pending_slices = []
    for batch, starts in with_group_starts(batches, by):
        split_index = 0
        if starts.any():
            split_index = int(np.flatnonzero(starts)[-1])
            if pending_slices or split_index:
                yield [*pending_slices, (batch[:split_index], starts[:split_index])]
            pending_slices = []
        pending_slices.append((batch[split_index:], starts[split_index:]))
    if pending_slices:
        yield pending_slices
