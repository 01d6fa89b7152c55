"""A Parquet table partitioned by UTC date and hour, with idempotent inserts."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, isnull

from tickloom.folders import Folder
from tickloom.functions.clock import build_time_range_filter, utc_date, utc_hour


class HourlyPartitionedTable:
    """A table deduplicated on ``key`` and partitioned as ``[<outer>=.../]ts_date=.../ts_hour=...``.

    Duplicates have the same ``ts`` and ``landed_at``, so deduplication scans only the partitions that a batch
    touches, filtered to the batch's ``landed_at`` ranges. For a stream in arrival order, this reads very little
    data. No streaming state or watermark is needed, and a retry completes a partially written batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        outer: Sequence[str] = (),
    ):
        self.spark = spark
        self.key = key
        self.outer = outer
        self.schema = f"{schema}, ts_date date, ts_hour int"
        self._folder = Folder(spark, root)
        self._folder.create()

    def insert_new(self, df: DataFrame, required_cols: Sequence[str] = ()) -> None:
        """Append the rows of ``df`` that are not already in the table.

        Raises ``ValueError`` without writing anything if the key, ``ts`` or any of ``required_cols`` contains nulls.
        """
        required_cols = sorted({self.key, "ts", *required_cols})
        batch_df = df.withColumns(
            {"ts_date": utc_date("ts"), "ts_hour": utc_hour("ts")}
        )
        arrival_range = expr(
            "struct(unix_micros(min(landed_at)), unix_micros(max(landed_at))) AS landed"
        )
        null_checks = (
            bool_or(isnull(column)).alias(column) for column in required_cols
        )
        hourly_stats = (
            batch_df.groupBy("ts_date", "ts_hour")
            .agg(arrival_range, *null_checks)
            .collect()
        )
        if null_cols := [
            column
            for column in required_cols
            if any(row[column] for row in hourly_stats)
        ]:
            raise ValueError(f"The input lacks the required columns {null_cols}")
        patterns = [
            "*/" * len(self.outer) + f"ts_date={row.ts_date}/ts_hour={row.ts_hour}"
            for row in hourly_stats
        ]
        new_df = batch_df.distinct()
        if partition_paths := [
            self._folder.path(pattern)
            for pattern in patterns
            if self._folder.last_name(pattern)
        ]:
            existing_df = df.sparkSession.read.schema(
                df.select(self.key, "landed_at").schema
            ).parquet(*partition_paths)
            time_ranges = [
                tuple(row.landed) for row in hourly_stats if None not in row.landed
            ]
            new_df = new_df.join(
                existing_df.filter(
                    isnull("landed_at")
                    | build_time_range_filter("landed_at", time_ranges)
                ),
                self.key,
                "left_anti",
            )
        # With the default attempt ID, this write would also commit orphaned files left by a killed write.
        writer = new_df.write.mode("append").option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*self.outer, "ts_date", "ts_hour").parquet(self._folder.root)

    def read(self) -> DataFrame:
        """Read all rows, including the ``ts_date`` and ``ts_hour`` partition columns."""
        return self.spark.read.schema(self.schema).parquet(self._folder.root)
