"""Replay stored tables into a streaming job for backfills and restart testing."""

from collections.abc import Iterator
from functools import partial
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from tickloom.folders import Folder
from tickloom.session import run_concurrently, new_scratch_path
from tickloom.sources.tables import load

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class TableReplayer:
    """Replay every row of the given tables, unchanged, into landing folders in ``parts`` batches.

    All tables are split at the same values of the timestamp column ``by``, so they arrive together and in
    time order. Each iteration publishes one batch. The landing folders hold temporary copies owned by the
    replayer and are deleted when its ``with`` block exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *tables: str,
        by: str,
        parts: int = 2,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.by = by
        self.parts = parts
        self.file_format = file_format
        self._tables = {table: load(spark, folder, table) for table in tables}
        self._space = Folder(spark, new_scratch_path(spark))

    def __enter__(self) -> Self:
        for table in self._tables:
            self._space.create(table)
        return self

    def __exit__(self, *exc_info) -> None:
        self._space.remove()

    def inbox(self, table: str) -> str:
        """Return the path of the table's landing folder."""
        return self._space.path(table)

    def __iter__(self) -> Iterator[str]:
        """Publish the batches one at a time, yielding each batch's subfolder name."""
        writes = []
        for part, in_range in enumerate(self._ranges()):
            for table, df in self._tables.items():
                writer = (
                    df.filter(in_range)
                    .write.format(self.file_format)
                    .options(**_MICROSECOND_TIMESTAMP_OPTIONS)
                )
                writes.append(
                    partial(writer.save, self._space.path(f"waiting-{table}-{part}"))
                )
        run_concurrently(self.spark, writes)
        for part in range(self.parts):
            for table in self._tables:
                self._space.rename(f"waiting-{table}-{part}", f"{table}/part-{part}")
            yield f"part-{part}"

    def _ranges(self) -> list[Column]:
        """Build time-range predicates that split the first table into batches of roughly equal size."""
        if self.parts == 1:
            return [lit(True)]
        quantiles = [part / self.parts for part in range(1, self.parts)]
        df = next(iter(self._tables.values()))
        bounds = df.agg(
            percentile_approx(unix_micros(self.by), quantiles, 100)
        ).first()[0] or [0] * len(quantiles)
        is_after = [col(self.by) > timestamp_micros(lit(bound)) for bound in bounds]
        is_null_ts = col(self.by).isNull()
        return [
            ~is_after[0] | is_null_ts,
            *(low & ~high for low, high in zip(is_after, is_after[1:])),
            is_after[-1],
        ]
