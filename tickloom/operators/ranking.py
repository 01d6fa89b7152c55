"""Top-N and last-N row selection, for a whole table or per group.

For N up to 1,000, Spark applies the limit to every input partition before the shuffle, so group
size does not matter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def top_rows(
    df: DataFrame,
    count: int,
    order: Sequence[Column | str],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order``, with a 1-based rank in ``place``."""
    candidates = df if by else df.orderBy(*order).limit(count)
    row_num = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("place", row_num).filter(col("place") <= count)


def last_rows(
    df: DataFrame, count: int, order: Sequence[str], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the last ``count`` rows of each group by ``order``; ``place`` is 1 for the last row."""
    return top_rows(df, count, [desc(name) for name in order], by)


def last_row(
    df: DataFrame, order: Sequence[str], by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order``, along with any ``aggregates`` over the group."""
    other_cols = [name for name in df.columns if name not in (*by, *order)]
    aggregated_df = df.groupBy(*by).agg(
        F.max(struct(*order, *other_cols)).alias("_last"), *aggregates
    )
    return aggregated_df.select("*", "_last.*").drop("_last")
