"""Ingest raw access-log files. Both jobs are idempotent: they track ingested files and skip them on a rerun.

``lines`` is a table with the ``access_lines`` schema or, if ``raw`` is set, a directory of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from tickloom.analytics.traffic import count_accesses
from tickloom.operators.joins import broadcast_if_small
from tickloom.sinks.journal import Entry, Journal, Snapshot
from tickloom.sources.access_csv import HEADER, parse_lines, read_lines
from tickloom.sources.tables import read_table


def ingest_files(
    spark: SparkSession, *, lines: str, output: str, raw: bool = False
) -> Snapshot:
    """Load new files into ``accesses``, routing invalid lines to ``quarantine`` and headers and blanks to ``skipped``.

    The ``files`` table records a ``has_header`` flag for each file.
    """
    journal = Journal(spark, output)
    with journal.entry() as entry:
        new_lines_df = _ingest_new_files(spark, lines, raw, entry)
        metadata_cols = [*new_lines_df.drop("raw_line").columns, "status"]
        entry.split(
            parse_lines(new_lines_df).withColumn(
                "raw_line", expr("if(status = 'rejected', raw_line, NULL)")
            ),
            expr(
                "CASE status WHEN 'loaded' THEN 'accesses' WHEN 'rejected' THEN 'quarantine' ELSE 'skipped' END"
            ),
            {
                "accesses": [*metadata_cols, "user_id", "page", "ts"],
                "quarantine": [*metadata_cols, "raw_line", "reason"],
                "skipped": metadata_cols,
            },
        )
    return journal.snapshot()


def merge_counts(
    spark: SparkSession, *, history: str, lines: str, output: str, raw: bool = False
) -> Snapshot:
    """Merge accesses from new files into the per-page ``counts``. ``history`` is read only to initialize that table.

    Each page has its historical count (``earlier``), the total from all merges (``added``), and their sum.
    """
    journal = Journal(spark, output)
    if "counts" not in journal.snapshot().tables:
        history_counts_df = count_accesses(read_table(spark, history, "access_log"))
        journal.publish(
            counts=history_counts_df.selectExpr(
                "page", "accesses AS earlier", "0L AS added", "accesses"
            )
        )
    with journal.entry() as entry:
        loaded_df = parse_lines(_ingest_new_files(spark, lines, raw, entry)).filter(
            "status = 'loaded'"
        )
        combined_df = entry.with_stored(
            "counts",
            loaded_df.selectExpr(
                "page", "0L AS earlier", "1L AS added", "1L AS accesses"
            ),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("earlier", "added", "accesses")
        ]
        entry.replace("counts", combined_df.groupBy("page").agg(*sum_exprs))
    return journal.snapshot()


def _ingest_new_files(
    spark: SparkSession, path: str, raw: bool, entry: Entry
) -> DataFrame:
    """Return the lines of files not yet in the ``files`` table, and record those files there."""
    lines_df = (
        read_lines(spark, path) if raw else read_table(spark, path, "access_lines")
    )
    if "files" in entry.before.tables:
        lines_df = lines_df.join(
            broadcast_if_small(entry.before.read("files")), "file_name", "left_anti"
        ).select(lines_df.columns)
    is_header = (col("line_no") == 1) & col("raw_line").isin(HEADER, f"{HEADER}\r")
    files_df = lines_df.groupBy("file_name").agg(
        count("*").alias("lines"), bool_or(is_header).alias("has_header")
    )
    entry.append("files", files_df)
    return lines_df
