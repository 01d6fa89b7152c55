"""Row ordering within keys, with range splitting of skewed keys.

A window partitioned by a key sends all of that key's rows to one task. An :class:`Ordering` avoids
this by sampling the data to detect skewed keys and splitting each into contiguous *slices*.
A row's slice is a pure function of its key and order columns, so a retried task assigns the same
slices. Slice boundaries affect only load balancing, never results.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    lit,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tickloom.functions.columns import computed_once
from tickloom.operators.joins import join_null_safe
from tickloom.session import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.tickloom.minSliceRows"

_DEFAULT_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 24
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries and skew statistics estimated from a sample of a table."""

    key_hashes: tuple[int, ...] = ()
    """Hashes of the skewed keys to split."""
    positions: tuple[str, ...] = ()
    """JSON-encoded start position (key hash and order columns) of each slice after a key's first."""
    position_type: DataType | None = None
    slice_rows: int = 0
    """Approximate number of rows per slice."""
    flooded: bool = False
    """Whether duplicates of a single row, which cannot be split across slices, would fill half a slice."""


@dataclass(frozen=True)
class Ordering:
    """Rows grouped by the ``by`` columns and sorted by the ``order`` columns, nulls first.

    An empty ``by`` orders the whole table. ``order`` must be unique within a key, except that
    ``copies`` allows exact duplicate rows if all columns are sortable; operators deduplicate them.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    copies: bool = False
    cuts: SliceBoundaries | None = None

    def balanced_on(self, df: DataFrame, row_count: int | None = None) -> "Ordering":
        """Return this ordering with slice boundaries fitted to ``df``. Pass ``row_count`` if known.

        Operators call this themselves when given an ordering without boundaries. It is cheaper to
        call it once on the raw table, before any parsing or shuffling, as only the key and order
        columns are read. The sample is capped at about 400,000 rows regardless of table size.
        """
        if self.cuts is not None:
            return self
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        slice_rows = max(
            min_slice_rows(spark),
            row_count
            // min(_num_shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES),
        )
        if row_count <= slice_rows:
            return replace(self, cuts=SliceBoundaries())
        fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
        position = self._position()
        sample = df.select(*self.by, *self.order).sample(fraction, seed=0)
        positions = sample.select(position, to_json(position, _JSON_TIMESTAMP_OPTIONS))
        return replace(self, cuts=_choose_boundaries(positions, fraction, slice_rows))

    def without_copies(self) -> "Ordering":
        """Return this ordering with deduplication disabled, for rows that are already distinct."""
        return replace(self, copies=False)

    @property
    def splits_keys(self) -> bool:
        """Whether any key is split into slices."""
        return bool(self.cuts.positions)

    @property
    def group(self) -> tuple[str, ...]:
        """The window partition columns for the output of :meth:`arrange`."""
        return (*self.by, SLICE_COLUMN) if self.splits_keys else self.by

    def key_hash(self) -> Column:
        """Return a 64-bit hash of the key. Collisions are harmless: the keys just share slice boundaries."""
        return expr(self._hash_sql())

    def is_split(self) -> Column:
        """Return a predicate that is true for rows whose key is split into slices."""
        return expr(
            f"{self._hash_sql()} IN ({', '.join(f'{key_hash}L' for key_hash in self.cuts.key_hashes)})"
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of boundaries at or before the row, found by binary search.

        Rows of an unsplit key get a per-key constant instead.
        """
        if not self.splits_keys:
            return df.withColumn(SLICE_COLUMN, lit(0))
        search_df = df.withColumns(
            {
                "_cuts": self._sorted_cuts(),
                "_position": self._position(),
                "_passed": lit(0),
            }
        )
        for bit in reversed(range(len(self.cuts.positions).bit_length())):
            step_sql = f"if(get(_cuts, _passed + {(1 << bit) - 1}) <= _position, {1 << bit}, 0)"
            search_df = search_df.withColumn("_passed", expr(f"_passed + {step_sql}"))
        slice_id = when(self.is_split(), col("_passed")).otherwise(self._whole_slice())
        # As a plain column, the search would be inlined by the optimizer, doubling the expression size per step.
        return computed_once(search_df, **{SLICE_COLUMN: slice_id}).select(
            *df.columns, SLICE_COLUMN
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for windows over :attr:`group`, slicing and deduplicating as needed.

        Duplicates are adjacent in the window's sort order, so removing them needs no extra shuffle
        unless a row has so many duplicates that they must be dropped up front.
        """
        if self.copies and self.cuts.flooded:
            return self.without_copies().arrange(df.distinct())
        other_cols = [
            name for name in df.columns if name not in (*self.by, *self.order)
        ]
        # Assign slices to partitions round-robin; with so few slices, hash partitioning would be less even.
        partitioned_df = (
            self.with_slice(df).repartitionById(
                _num_shuffle_partitions(df.sparkSession), SLICE_COLUMN
            )
            if self.splits_keys
            else df
        )
        if not self.copies:
            return partitioned_df
        dedup_window = Window.partitionBy(*self.group).orderBy(*self.order, *other_cols)
        is_first_occurrence = rank().over(dedup_window) == row_number().over(
            dedup_window
        )
        return (
            partitioned_df.withColumn("_original", is_first_occurrence)
            .filter("_original")
            .drop("_original")
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if split keys would make an operator read it twice."""
        return materialize(df) if self.splits_keys else df

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner-join ``lookup_df``, which has one row per key, to ``df``, salting split keys by slice."""
        if not self.splits_keys:
            return join_null_safe(df, lookup_df, self.by)
        boundary_hashes = self._sorted_cuts()["_key"]
        key_hash = self.key_hash()
        slice_ids = sequence(
            size(F.filter(boundary_hashes, lambda h: h < key_hash)),
            size(F.filter(boundary_hashes, lambda h: h <= key_hash)),
        )
        salts = when(self.is_split(), slice_ids).otherwise(array(self._whole_slice()))
        replicated_df = lookup_df.withColumn(SLICE_COLUMN, explode(salts))
        return join_null_safe(self.with_slice(df), replicated_df, self.group).drop(
            SLICE_COLUMN
        )

    def _whole_slice(self) -> Column:
        return F.hash(self.key_hash())

    def _hash_sql(self) -> str:
        return (
            f"xxhash64({', '.join(f'`{name}`' for name in self.by)})"
            if self.by
            else "0L"
        )

    def _position(self) -> Column:
        return struct(self.key_hash().alias("_key"), *self.order)

    def _sorted_cuts(self) -> Column:
        """Return the boundaries as a sorted array, which Spark constant-folds regardless of its size."""
        boundaries_json = lit(f"[{','.join(self.cuts.positions)}]")
        return sort_array(
            from_json(
                boundaries_json,
                ArrayType(self.cuts.position_type),
                _JSON_TIMESTAMP_OPTIONS,
            )
        )


def _choose_boundaries(
    sample: DataFrame, fraction: float, slice_rows: int
) -> SliceBoundaries:
    """Choose boundaries about ``slice_rows`` apart within each key from sampled (position, JSON) rows."""
    samples_per_slice = fraction * slice_rows
    position_counts = Counter(sample.collect())
    positions_by_key = defaultdict(list)
    for (key_hash, *order_values), position_json in position_counts:
        positions_by_key[key_hash].append(
            ([(value is not None, value) for value in order_values], position_json)
        )
    key_hashes, boundaries = [], []
    for key_hash, positions in positions_by_key.items():
        num_slices = round(len(positions) / samples_per_slice)
        if num_slices > 1:
            positions.sort()
            key_hashes.append(key_hash)
            boundaries += [
                positions[len(positions) * i // num_slices][1]
                for i in range(1, num_slices)
            ]
    has_duplicate_skew = (
        max(position_counts.values(), default=0) > samples_per_slice / 2
    )
    return SliceBoundaries(
        tuple(key_hashes),
        tuple(boundaries),
        sample.schema[0].dataType,
        slice_rows,
        has_duplicate_skew,
    )
