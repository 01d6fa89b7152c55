"""Document keys that handle null and duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)

_SIGN_BIT = -(2**63)
_MAX_ID = 2**63 - 1


def doc_sort_key() -> Column:
    """Return the id as a non-null bigint that sorts in the same order as :func:`doc_key`, except for ties."""
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))


def doc_key() -> Column:
    """Return a non-null 16-byte key that is equal for rows with the same id and text.

    The key is the id followed by a hash of the text, so keys sort by id, with null ids last.
    """
    sortable_id = doc_sort_key().bitwiseXOR(lit(_SIGN_BIT))
    key_parts = (sortable_id, xxhash64(isnull("doc_id"), coalesce("text", lit(""))))
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and a ``row`` struct of all input columns, avoiding name collisions with temporary columns."""
    return docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
