"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

_MAX_BROADCAST_ROWS = 500_000
_NUM_SALTS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    if not keys:
        raise ValueError("A join needs at least one key column")
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), expr(condition), how
    ).drop(*right_key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few enough rows. Triggers a count, so use it on narrow, materialized tables.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``, whose keys may be arbitrarily skewed.

    ``df`` is salted on the ``salt_by`` column, and each lookup row is replicated only to the salts used by its key.
    Both joins are hinted as sort-merge joins so they can spill. Without the hints, Spark estimates from compressed
    sizes and broadcasts millions of repetitive rows, which every task then holds in memory.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_NUM_SALTS)))
    replicated_lookup_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
