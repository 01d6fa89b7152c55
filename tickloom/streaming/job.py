"""Base classes for streaming jobs that commit one journal entry per micro-batch, exactly once.

Order-dependent jobs store their state as tables in that entry rather than in Spark's keyed state store.
Keyed state would send all of a key's rows through one task. State rows instead go through the same
skew-aware operators as batch data, so hot keys are spread across tasks and streaming results match a backfill.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import KW_ONLY, dataclass, fields
from datetime import timedelta
from functools import cached_property
from itertools import pairwise
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.folders import Folder
from tickloom.sinks.console import preview
from tickloom.sinks.journal import Entry, Journal
from tickloom.sources.topics import open_topic


@dataclass
class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and results under ``output``.

    A new instance with the same ``output`` resumes where the previous one stopped. Each batch's changes to
    the tables listed in ``watch`` are printed to the console.
    """

    spark: SparkSession
    _: KW_ONLY
    output: str
    watch: tuple[str, ...] = ()

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def process(self, rows: DataFrame, entry: Entry) -> None:
        """Process one micro-batch and stage its changes in ``entry``."""

    def begin(self, entry: Entry) -> None:
        """Initialize the job once, before its first batch."""

    def end(self, entry: Entry) -> None:
        """Flush any buffered output at the end of the input."""

    @property
    def root(self) -> str:
        """The folder that contains the journal and the checkpoint."""
        return self.output

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @cached_property
    def journal(self) -> Journal:
        return Journal(self.spark, self.root)

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of one of the job's tables."""
        return self.journal.read(table)

    def open(self) -> None:
        """Run :meth:`begin` for a new job, or validate that an existing job can resume with the current settings."""
        snapshot = self.journal.snapshot()
        # Stored state is only valid for the sizes and intervals it was computed with.
        settings = {
            f.name: str(getattr(self, f.name))
            for f in fields(self)
            if f.type in (int, float, timedelta)
        }
        if not snapshot.entries:
            with self.journal.entry() as entry:
                entry.marks["settings"] = settings
                self.begin(entry)
        elif snapshot.marks.get("finished"):
            raise RuntimeError(
                f"The job at {self.root} was finished and takes no more input"
            )
        elif snapshot.marks.get("settings") != settings:
            raise ValueError(
                f"The job at {self.root} began with {snapshot.marks.get('settings')}, not {settings}"
            )
        elif (
            "batch_id" in snapshot.marks
            and not Folder(self.spark, self.checkpoint).exists()
        ):
            raise FileNotFoundError(
                f"Without {self.checkpoint}, new batches could be taken for committed ones"
            )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background, passing any keyword arguments to Spark's ``trigger``."""
        self.open()
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=self.checkpoint
        )

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Signal the end of the input after draining it. The job cannot be resumed afterwards."""
        if not self.journal.snapshot().marks.get("finished"):
            with self.journal.entry() as entry:
                if "batch_id" in entry.marks:
                    self.end(entry)
                entry.marks["finished"] = True

    def consume(self, input_batches: Iterable) -> Self:
        """Process a bounded input to completion, restarting the query for each input batch."""
        self.open()
        for _ in input_batches:
            self.drain()
        self.finish()
        return self

    def forward(self, records: DataFrame, topic: str, entry: Entry) -> None:
        """Send an entry's records to a topic, with an idempotency key that lets folder topics ignore retries."""
        open_topic(topic).send(
            records, f"{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex}-{entry.name}"
        )

    def _commit_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id <= self.journal.snapshot().marks.get("batch_id", -1):
            # This batch is already committed. Write it to the noop sink so that Spark's own state still advances.
            rows.write.format("noop").mode("append").save()
            return
        # In the stream's own session, let AQE coalesce the partitions of cached results to avoid small files.
        rows.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        self._commit(rows, batch_id=batch_id)

    def _commit(self, rows: DataFrame, **marks) -> None:
        with self.journal.entry(rows.sparkSession) as entry:
            self.process(rows, entry)
            entry.marks |= marks
        for table in self.watch:
            if table in (snapshot := self.journal.snapshot()).tables:
                print(f"{entry.name}/{table}")
                preview(snapshot.changes(table))


@dataclass(kw_only=True)
class RowStreamJob(StreamJob):
    """A job with row-level input that can process a backlog in sub-batches of about ``max_batch_rows`` rows.

    The backlog is split by arrival timestamp rather than by file. This preserves arrival order within and
    across inputs, regardless of how their rows are distributed over files.
    """

    max_batch_rows: int | None = None

    arrival: ClassVar[str] = "ts"

    def _commit(self, rows: DataFrame, **marks) -> None:
        bounds = self.journal.snapshot().marks.get("cuts") or self._plan_cuts(rows)
        for index, (start, end) in enumerate(pairwise(bounds)):
            remaining_df = (
                rows
                if start is None
                else rows.filter(f"{self.arrival} > timestamp_micros({start}L)")
            )
            if end is None:
                super()._commit(remaining_df, cuts=None, **marks)
            else:
                in_range = f"{self.arrival} <= timestamp_micros({end}L) OR {self.arrival} IS NULL"
                super()._commit(remaining_df.filter(in_range), cuts=bounds[index + 1 :])

    def _plan_cuts(self, rows: DataFrame) -> list[int | None]:
        """Compute sub-batch boundaries in microseconds. They are committed first so that a retry reuses them."""
        num_batches = (
            math.ceil(rows.count() / self.max_batch_rows) if self.max_batch_rows else 1
        )
        if num_batches < 2:
            return [None, None]
        quantiles = [i / num_batches for i in range(1, num_batches)]
        bounds = rows.agg(
            percentile_approx(unix_micros(self.arrival), quantiles, 20 * num_batches)
        ).first()[0]
        with self.journal.entry() as entry:
            entry.marks["cuts"] = [None, *sorted(set(bounds or ())), None]
        return entry.marks["cuts"]
