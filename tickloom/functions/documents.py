"""Strict JSON parsing on top of Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tickloom.functions.columns import computed_once

_PARSED_COLUMN = "_parsed"


def with_json_fields(df: DataFrame, text: Column, **columns: Column) -> DataFrame:
    """Parse ``text`` and add columns built with :func:`get_json_field`; all are null unless it is valid JSON.

    For duplicate keys, the last value is used. Spark only supports this through a session config,
    which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, parse the text as
    # the first element of an array and check that the second element is the text's own hash.
    checksum = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    is_valid = try_variant_get(_PARSED_COLUMN, "$[1]", "bigint") == checksum
    return computed_once(
        computed_once(df, **{_PARSED_COLUMN: parsed}), only_if=is_valid, **columns
    ).drop(_PARSED_COLUMN)


def get_json_field(*keys: str, as_type: str = "variant") -> Column:
    """Extract the field at the path ``keys``; null if it is missing or cannot be cast to ``as_type``."""
    return try_variant_get(
        _PARSED_COLUMN, "$[0]" + "".join(f'["{key}"]' for key in keys), as_type
    )


def get_json_string(*keys: str) -> Column:
    """Extract the field at the path ``keys``; null unless it is a JSON string."""
    return when(
        schema_of_variant(get_json_field(*keys)) == "STRING",
        get_json_field(*keys, as_type="string"),
    )


def is_json_object(*keys: str) -> Column:
    """Check whether the field at the path ``keys`` is a JSON object, the only type that casts to a struct."""
    return get_json_field(*keys, as_type="struct<_: string>").isNotNull()
