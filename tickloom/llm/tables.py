"""Schemas and readers for the standard corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import Folder
from tickloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the given standard table exists in ``folder``."""
    return Folder(spark, table_path(folder, table)).exists()


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a standard Parquet table from ``folder`` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
