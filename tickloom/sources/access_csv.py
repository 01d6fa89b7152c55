"""Read, write and parse CSV access logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, split, when

from tickloom.functions.columns import computed_once
from tickloom.functions.numbers import whole_number
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import row_index, with_running_columns
from tickloom.session import materialize

USER_FIELD, PAGE_FIELD = "UserID", "PageURL"
HEADER = f"{USER_FIELD},{PAGE_FIELD},Timestamp"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def write_history(access_df: DataFrame, path: str) -> None:
    """Write access records as CSV files with the header ``UserID,PageURL``."""
    access_df.select(
        col("user_id").alias(USER_FIELD), col("page").alias(PAGE_FIELD)
    ).write.csv(path, header=True)


def read_history(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read ``user_id`` and ``page`` from well-formed CSV files with a header.

    They must be the first two columns and hold integers, unless ``infer_types`` is set. Schema inference
    costs an extra pass over the data, but allows any column order and string page values.
    """
    if infer_types:
        df = spark.read.csv(path, header=True, inferSchema=True)
    else:
        df = spark.read.csv(
            path, header=True, schema=f"{USER_FIELD} bigint, {PAGE_FIELD} bigint"
        )
    return df.select(col(USER_FIELD).alias("user_id"), col(PAGE_FIELD).alias("page"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``raw_line``. Large files are split across tasks."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _row",
        "value AS raw_line",
    )
    indexed_df = with_running_columns(
        materialize(lines),
        Ordering(("file_name",), ("_block", "_row")),
        _index=row_index(),
    )
    return indexed_df.selectExpr("file_name", "_index + 1 AS line_no", "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate ``raw_line``, adding a ``status``, a rejection ``reason`` and the typed fields.

    The status is ``header``, ``blank``, ``loaded`` or ``rejected``; ``user_id``, ``page`` and ``ts``
    are null unless it is ``loaded``. Lines are split on commas regardless of quoting, so an unclosed
    quote corrupts only its own line.
    """
    line_text = expr(
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    split_df = computed_once(
        lines.withColumn("_text", line_text), _fields=split("_text", ",", 4)
    )
    fields_df = computed_once(
        split_df,
        _user=_extract_field(0),
        _page=_extract_field(1),
        _time=_extract_field(2),
    )
    typed_df = computed_once(
        fields_df,
        user_id=whole_number("_user"),
        page=whole_number("_page"),
        ts=_parse_utc_timestamp("_time"),
    )
    reason_expr = """
        CASE WHEN size(_fields) != 3 THEN 'not three fields'
             WHEN user_id IS NULL AND _user != '' THEN 'user is not a 64-bit integer'
             WHEN page IS NULL AND _page != '' THEN 'page is not a 64-bit integer'
             WHEN ts IS NULL AND _time != '' THEN 'time is not a real yyyy-MM-dd HH:mm:ss'
        END"""
    status_expr = f"""
        CASE WHEN reason IS NULL THEN 'loaded'
             WHEN _text = '{HEADER}' THEN 'header'
             WHEN trim(_text) = '' THEN 'blank'
             ELSE 'rejected'
        END"""
    return (
        typed_df.selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *lines.columns,
            "status",
            "if(status = 'rejected', reason, NULL) AS reason",
            *(
                f"if(reason IS NULL, {name}, NULL) AS {name}"
                for name in ("user_id", "page", "ts")
            ),
        )
    )


def _extract_field(index: int) -> Column:
    """Return the field at ``index``, trimmed and stripped of one pair of enclosing quotes."""
    field = f"trim(get(_fields, {index}))"
    return expr(
        f"""if({field} LIKE '"%"', substr({field}, 2, length({field}) - 2), {field})"""
    )


def _parse_utc_timestamp(col_name: str) -> Column:
    return when(
        col(col_name).rlike(_TIMESTAMP_PATTERN),
        concat(col_name, lit("Z")).try_cast("timestamp"),
    )
