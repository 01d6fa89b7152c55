"""Count-window sums over consecutive records of a partitioned log.

``records`` has the ``topic_records`` schema. Rows are deduplicated by partition and offset and
ordered by ``(ts, partition_no, offset_no)``. Null keys form their own group. A value that cannot
be decoded counts towards the window size and contributes 0 to the sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tickloom.functions.wire import decode_int32, encode_int32, value_status, wrap_int32
from tickloom.operators.count_windows import sum_count_windows
from tickloom.operators.joins import join_null_safe
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import last_rows
from tickloom.session import materialize

WINDOW_SIZE = 10
GLOBAL_KEY = "sum"

LOG_ORDER = ("ts", "partition_no", "offset_no")
GLOBAL_ORDERING = Ordering((), LOG_ORDER, copies=True)
PER_KEY = Ordering(("record_key",), LOG_ORDER, copies=True)


def decode_amounts(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the log ordering columns and the decoded ``amount``."""
    return records.select(
        *extra_cols, *LOG_ORDER, decode_int32("record_value").alias("amount")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and replace the raw value with its ``status`` and decoded ``amount``."""
    decoded = decode_amounts(
        records.withColumn("status", value_status("record_value")),
        "record_key",
        "status",
    )
    return decoded.select(
        "partition_no", "offset_no", "ts", "record_key", "status", "amount"
    ).distinct()


def get_completed_sums(windows: DataFrame) -> DataFrame:
    """Return the completed windows, using ``GLOBAL_KEY`` if there is no ``record_key`` column."""
    key = (
        "record_key"
        if "record_key" in windows.columns
        else lit(GLOBAL_KEY).alias("record_key")
    )
    return windows.filter("completed").select(key, "window_no", "total", "closed_at")


def compute_global_sums(records: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Sum every ``size`` consecutive committed records across all keys and partitions."""
    committed = records.filter("NOT aborted")
    return get_completed_sums(
        sum_count_windows(
            decode_amounts(committed),
            "amount",
            GLOBAL_ORDERING.balanced_on(records),
            size,
        )
    )


def compute_keyed_sums(records: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Sum every ``size`` consecutive records per key, including aborted records."""
    return get_completed_sums(
        sum_count_windows(
            decode_amounts(records, "record_key"),
            "amount",
            PER_KEY.balanced_on(records),
            size,
        )
    )


def encode_sums(sums: DataFrame) -> DataFrame:
    """Encode sums as int32 wire records; ``wrapped`` flags totals that overflow."""
    return sums.select(
        "record_key",
        "window_no",
        col("record_key").cast("binary").alias("wire_key"),
        encode_int32("total").alias("wire_value"),
        (wrap_int32("total") != col("total")).alias("wrapped"),
    )


def compute_resume_offsets(records: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Compute the offset per partition from which the global sum can resume without losing pending records.

    Fewer than ``size`` records are pending and they are at the end of the log, so no full sort is needed.
    """
    deduplicated = records.select(*LOG_ORDER, "aborted").distinct()
    partition_stats = deduplicated.groupBy("partition_no").agg(
        expr("count_if(NOT aborted) AS committed"),
        expr("max(offset_no) + 1 AS next_offset"),
    )
    partition_stats = materialize(partition_stats)
    pending_count = partition_stats.agg(zeroifnull(F.sum("committed")) % size).first()[
        0
    ]
    pending = (
        last_rows(deduplicated.filter("NOT aborted"), pending_count, LOG_ORDER)
        .groupBy("partition_no")
        .agg(count("*").alias("pending"), F.min("offset_no").alias("first_pending"))
    )
    return partition_stats.join(pending, "partition_no", "left").selectExpr(
        "partition_no",
        "committed - zeroifnull(pending) AS summed",
        "zeroifnull(pending) AS pending",
        "coalesce(first_pending, next_offset) AS resume_offset",
    )


def reconcile(records: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Report each key's sent and pending totals, and how much of the sent total came from aborted transactions.

    Pending records are always among a key's last ``size``, so only the totals and that tail are needed.
    """
    deduplicated = decode_amounts(records, "record_key", "aborted").distinct()
    totals = deduplicated.groupBy("record_key").agg(
        expr("count(*) AS records"),
        expr("count_if(amount IS NULL) AS unreadable"),
        expr("zeroifnull(sum(amount)) AS total"),
        expr("zeroifnull(sum(amount) FILTER (WHERE aborted)) AS aborted"),
    )
    tails = (
        last_rows(deduplicated, size, LOG_ORDER, by=["record_key"])
        .groupBy("record_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, zeroifnull(amount) AS amount, aborted))) AS tail"
            )
        )
    )
    return (
        join_null_safe(totals, tails, ("record_key",))
        .selectExpr("*", f"slice(tail, 1, int(records % {size})) AS pending")
        .selectExpr(
            "*",
            "aggregate(pending, 0L, (sum, one) -> sum + one.amount) AS pending_total",
        )
        .selectExpr(
            "record_key",
            "records",
            "unreadable",
            f"records div {size} AS windows",
            "total - pending_total AS sent_total",
            "pending_total",
            "aborted - aggregate(pending, 0L, (sum, one) -> sum + if(one.aborted, one.amount, 0)) AS aborted_total",
        )
    )
