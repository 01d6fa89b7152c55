"""Schemas for the standard tables, and readers that apply them instead of using schema inference."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": "user_id bigint, page bigint, ts timestamp",
    "access_lines": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "page_visits": "visit_id bigint, ts timestamp, page bigint, landed_at timestamp",
    "topic_records": (
        "partition_no bigint, offset_no bigint, ts timestamp, record_key string, record_value binary, aborted boolean"
    ),
    "sensor_messages": "msg_id bigint, site string, topic string, ts timestamp, payload string, landed_at timestamp",
    "weather_polls": (
        "poll_id bigint, site string, ts timestamp, payload struct<tempk: double, humidity: int, sky: string>"
    ),
    "heartbeats": "beat_id bigint, gateway string, node string, parent string, ts timestamp, landed_at timestamp",
    "node_registry": "gateway string, node string, parent string, last_seen timestamp",
    "series_points": "series_id bigint, pos bigint, kelvin double",
    "mailbox_messages": (
        "mail_id bigint, recipient string, ts timestamp, launcher string, sender string, direction string, "
        "stashed boolean"
    ),
    "mailbox_limits": "config_id bigint, recipient string, ts timestamp, pass_limit int, hold_limit int",
}


def table_path(folder: str, table: str) -> str:
    """Return the path of a standard table under ``folder``."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of ``table``."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a standard table from ``folder``."""
    return read_table(spark, table_path(folder, table), table)


def read_stream(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``path``, using the schema of ``table``.

    ``max_files`` caps the files per micro-batch. This can split an upload, so use it only for order-independent jobs.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(path, recursiveFileLookup=True)
    )


def read_json_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream JSON Lines files like :func:`read_stream`, keeping corrupt records in ``unreadable_line``."""
    reader = spark.readStream.schema(f"{SCHEMAS[table]}, unreadable_line string")
    return reader.json(
        path, columnNameOfCorruptRecord="unreadable_line", recursiveFileLookup=True
    )
