"""Helpers for building columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, when


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def computed_once(
    df: DataFrame, only_if: Column | None = None, **columns: Column
) -> DataFrame:
    """Add expensive columns, evaluated once per row. If ``only_if`` is given, they are null unless it is true.

    A generator expression is used because Spark would inline plain columns into every filter on them.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        "*", inline(array(struct_col if only_if is None else when(only_if, struct_col)))
    )
