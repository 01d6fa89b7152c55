"""Transactional output folder that commits a job's results, state and progress atomically.

Each batch writes its Parquet tables to a hidden staging folder and renames it to ``entry-<number>``::

    entry-00000007/sums/part-*.parquet
    entry-00000007/positions/part-*.parquet
    entry-00000007/_manifest.json

The manifest records which entries contain each table's rows, along with the job's *marks*: progress
metadata such as the last batch id. A crash before the rename leaves no visible changes. Like Spark's
own checkpoints, this requires atomic renames and a single writer.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tickloom.folders import Folder
from tickloom.operators.joins import join_null_safe
from tickloom.session import create_empty_df, run_concurrently

_MANIFEST = "_manifest.json"
_COMPACTION_INTERVAL = 16
_STATE_VERSIONS_TO_RETAIN = 3


def _entry_name(number: int) -> str:
    return f"entry-{number:08d}"


def _entries_glob(first: int, last: int) -> str:
    """Build a compact glob that matches exactly the entries from ``first`` to ``last``, inclusive."""
    patterns = []
    while first <= last:
        num_wildcards = max(
            n for n in range(8) if first % 10**n == 0 and first + 10**n - 1 <= last
        )
        patterns.append(f"{first:08d}"[: 8 - num_wildcards] + "?" * num_wildcards)
        first += 10**num_wildcards
    return f"entry-{{{','.join(patterns)}}}"


def _merge_versions(versions_df: DataFrame, merge_spec: dict) -> DataFrame:
    """Merge upserted row versions into one row per key, dropping deleted keys."""
    columns = versions_df.drop("_entry", "_deleted").columns
    value_cols = [
        name for name in (*columns, "_deleted") if name not in merge_spec["key"]
    ]
    aggs = (
        expr(merge_spec["aggregates"].get(name, f"max_by(`{name}`, _entry)")).alias(
            name
        )
        for name in value_cols
    )
    return (
        versions_df.groupBy(*merge_spec["key"])
        .agg(*aggs)
        .filter("NOT _deleted")
        .select(*columns)
    )


class Snapshot:
    """A read-only view of a journal as of its first ``entries`` entries."""

    def __init__(self, spark: SparkSession, folder: Folder, entries: int):
        self.spark = spark
        self.folder = folder
        self.entries = entries
        manifest = (
            self._manifest(entries - 1) if entries else {"tables": {}, "marks": {}}
        )
        self.tables: dict[str, dict] = manifest["tables"]
        self.marks: dict = manifest["marks"]

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        as_long_as: Callable[[dict], bool] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table with its upserts merged, or return an empty DataFrame with ``schema`` if it does not exist yet.

        ``as_long_as`` is a predicate on marks that prunes the entries to scan. Those it accepts must be the newest.
        ``matching`` filters the rows with a null-safe semi join on its columns, which must be part of the key.
        """
        if table not in self.tables:
            if schema is None:
                raise FileNotFoundError(
                    f"{self.folder.root} has no table {table!r} yet"
                )
            return create_empty_df(self.spark, schema)
        first = self.tables[table].get("first", 0)
        if as_long_as:
            first = bisect_left(
                range(self.entries),
                True,
                first,
                key=lambda n: as_long_as(self._manifest(n)["marks"]),
            )
        return self._rows_since(first, table, matching)

    def changes(self, table: str) -> DataFrame:
        """Return the rows that the latest entry wrote to a table."""
        return self._rows_since(self.entries - 1, table)

    def _rows_since(
        self, first: int, table: str, matching: DataFrame | None = None
    ) -> DataFrame:
        metadata = self.tables[table]
        if "partitions" in metadata:
            subdirs = [
                f"{_entry_name(n)}/{table}/{name}"
                for name, n in metadata["partitions"].items()
                if n >= first
            ]
        else:
            pattern = f"{_entries_glob(first, metadata['last'])}/{table}"
            subdirs = [pattern] if self.folder.last_name(pattern) else []
        schema = StructType.fromJson(metadata["schema"])
        paths = map(self.folder.path, subdirs)
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if subdirs
            else create_empty_df(self.spark, schema)
        )
        if matching is not None:
            df = join_null_safe(df, matching, matching.columns, "left_semi")
        return _merge_versions(df, metadata["merge"]) if "merge" in metadata else df

    def _manifest(self, number: int) -> dict:
        return json.loads(self.folder.read_text(f"{_entry_name(number)}/{_MANIFEST}"))


class Entry:
    """A transaction that stages one batch's changes on top of the ``before`` snapshot."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.marks = dict(before.marks)
        self.name = _entry_name(before.entries)
        self.state: list[str] = []
        self._folder = before.folder
        self._tables = dict(before.tables)
        self._draft = f"_draft-{uuid.uuid4().hex}"
        self._writes: list[Callable[[], None]] = []
        self._cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the commit so that several table writes can reuse it."""
        self._cached.append(df.persist())
        return df

    def with_stored(self, table: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the table's previously committed rows."""
        if table not in self.before.tables:
            return df
        return df.unionByName(self.before.read(table), allowMissingColumns=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(table, df, replace=False)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``. Earlier versions stay on disk."""
        self._write(table, df, replace=True)

    def carry(self, table: str, df: DataFrame) -> None:
        """Overwrite a state table. A running job retains only its last few versions, so do not use it for results."""
        self.replace(table, df)
        self.state.append(table)

    def upsert(
        self,
        table: str,
        updates_df: DataFrame,
        key: Sequence[str],
        aggregates: Mapping[str, str] | None = None,
        deleted: DataFrame | None = None,
        ever_growing: bool = False,
    ) -> None:
        """Upsert ``updates_df``, which has one row per ``key``, and write tombstones for the ``deleted`` keys.

        Versions are merged on read, so a batch writes only its changes. Readers see each column's latest
        value, or its associative SQL aggregate over all versions if ``aggregates`` defines one. The table is
        compacted periodically; with ``ever_growing``, the interval grows to keep the amortized cost constant.
        """
        merge_spec = {"key": list(key), "aggregates": dict(aggregates or {})}
        first = self._first_entry(table)
        current = self.before.entries

        def with_version(
            df: DataFrame, entry_number: int, is_deleted: bool = False
        ) -> DataFrame:
            return df.withColumns(
                {"_entry": lit(entry_number), "_deleted": lit(is_deleted)}
            )

        versions = with_version(updates_df, current)
        if deleted is not None:
            versions = versions.unionByName(
                with_version(deleted.select(*key), current, True),
                allowMissingColumns=True,
            )
        should_compact = current - first >= max(
            _COMPACTION_INTERVAL, first if ever_growing else 0
        )
        if should_compact:
            versions = with_version(
                _merge_versions(
                    versions.unionByName(with_version(self.before.read(table), first)),
                    merge_spec,
                ),
                current,
            )
        self._write(table, versions, replace=should_compact)
        self._tables[table]["merge"] = merge_spec

    def split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        replace: bool = False,
    ) -> None:
        """Route rows to their ``destination`` table in one pass. ``table_columns`` lists each table's columns."""
        for table, columns in table_columns.items():
            self._declare(table, df.select(*columns).schema, replace)
        staging_dir = f"{self._draft}/_{'-'.join(table_columns)}"

        def write() -> None:
            df.withColumn("into", destination).write.partitionBy("into").parquet(
                self._folder.path(staging_dir)
            )
            for partition in self._folder.names(f"{staging_dir}/into=*"):
                self._folder.rename(
                    f"{staging_dir}/{partition}",
                    f"{self._draft}/{partition.removeprefix('into=')}",
                )

        self._writes.append(write)

    def replace_partitions(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Partition the table by ``partition_col``, overwriting only the partitions present in ``df``."""
        partitions = dict(self._tables.get(table, {}).get("partitions", {}))
        self._tables[table] = {
            "partitions": partitions,
            "schema": df.drop(partition_col).schema.jsonValue(),
        }

        def write() -> None:
            df.write.partitionBy(partition_col).parquet(
                self._folder.path(f"{self._draft}/{table}")
            )
            partitions.update(
                dict.fromkeys(
                    self._folder.names(f"{self._draft}/{table}/*=*"),
                    self.before.entries,
                )
            )

        self._writes.append(write)

    def commit(self) -> None:
        """Write all tables concurrently, then publish them with an atomic rename."""
        run_concurrently(self.before.spark, self._writes)
        self._folder.write_text(
            f"{self._draft}/{_MANIFEST}",
            json.dumps({"tables": self._tables, "marks": self.marks}),
        )
        self._folder.rename(self._draft, self.name)

    def release(self) -> None:
        """Unpersist the DataFrames cached by :meth:`cache`."""
        for df in reversed(self._cached):
            df.unpersist()

    def _first_entry(self, table: str) -> int:
        return (
            self._tables[table]["first"]
            if table in self._tables
            else self.before.entries
        )

    def _declare(self, table: str, schema: StructType, replace: bool) -> None:
        first = self.before.entries if replace else self._first_entry(table)
        self._tables[table] = {
            "first": first,
            "last": self.before.entries,
            "schema": schema.jsonValue(),
        }

    def _write(self, table: str, df: DataFrame, replace: bool) -> None:
        self._declare(table, df.schema, replace)
        self._writes.append(
            partial(df.write.parquet, self._folder.path(f"{self._draft}/{table}"))
        )


class Journal:
    """A commit log of the tables and marks under one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._entries = self._list_entries()
        self._own_state: dict[str, list[str]] = defaultdict(list)

    def snapshot(self, spark: SparkSession | None = None) -> Snapshot:
        """Return a consistent view of everything committed so far."""
        if self._folder.exists(_entry_name(self._entries)):
            self._entries = self._list_entries()
        return Snapshot(spark or self.spark, self._folder, self._entries)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the committed rows of a table; see :meth:`Snapshot.read`."""
        return self.snapshot().read(table, schema)

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the given tables in a single atomic commit."""
        with self.entry() as entry:
            for table, df in tables.items():
                entry.replace(table, df)
        return self.snapshot()

    @contextmanager
    def entry(self, spark: SparkSession | None = None) -> Iterator[Entry]:
        """Open a transaction and commit it if the block exits without an error."""
        entry = Entry(self.snapshot(spark))
        try:
            yield entry
            entry.commit()
        finally:
            entry.release()
        self._entries = entry.before.entries + 1
        self._clear_old_state(entry)

    def _list_entries(self) -> int:
        latest_entry = self._folder.last_name("entry-*")
        return int(latest_entry.removeprefix("entry-")) + 1 if latest_entry else 0

    def _clear_old_state(self, entry: Entry) -> None:
        """Delete expired state versions, but only those written by this instance."""
        for table in entry.state:
            versions = self._own_state[table]
            versions.append(f"{entry.name}/{table}")
            if len(versions) > _STATE_VERSIONS_TO_RETAIN:
                self._folder.remove(versions.pop(0))
