"""Count-based tumbling windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.operators.ordering import Ordering
from tickloom.operators.running import running_sum, with_running_columns


def sum_count_windows(
    df: DataFrame,
    value_column: str,
    ordering: Ordering,
    window_size: int,
    progress: DataFrame | None = None,
) -> DataFrame:
    """Sum ``value_column`` over tumbling windows of ``window_size`` rows per key. A null counts as a row and adds 0.

    Returns the key, a zero-based ``window_no``, ``total``, ``closed_at`` (the first order column of the
    window's last row), ``seen`` (the key's cumulative row count) and ``completed`` (true if a row of ``df``
    filled the window). Pass the output of :func:`window_progress` as ``progress`` to resume from earlier rows.
    """
    if window_size < 1:
        raise ValueError("A window holds at least one row")
    rows = df.select(
        *ordering.by,
        *ordering.order,
        col(value_column).alias("_value"),
        lit(1).alias("_places"),
    )
    if progress is not None:
        # One summary row represents all earlier rows of a key. Its order columns are null, so it sorts first.
        summary_rows = progress.withColumnsRenamed(
            {"pending_total": "_value", "seen": "_places"}
        )
        rows = rows.unionByName(summary_rows, allowMissingColumns=True)
    return (
        with_running_columns(rows, ordering, seen=running_sum("_places"))
        .groupBy(*ordering.by, expr(f"(seen - 1) div {window_size} AS window_no"))
        .agg(
            expr("zeroifnull(sum(_value)) AS total"),
            F.max(ordering.order[0]).alias("closed_at"),
            expr("max(seen) AS seen"),
        )
        .withColumn(
            "completed", expr(f"seen % {window_size} = 0 AND closed_at IS NOT NULL")
        )
    )


def window_progress(
    windows: DataFrame, by: tuple[str, ...], window_size: int
) -> DataFrame:
    """Return one row per key with its row count (``seen``) and the ``pending_total`` of its incomplete window."""
    return (
        windows.groupBy(*by)
        .agg(
            expr("max(seen) AS seen"),
            expr(f"sum(if(seen % {window_size} = 0, 0, total)) AS pending_total"),
        )
        .filter("seen IS NOT NULL")
    )
