"""Parse and analyze sensor readings and thresholds from raw broker messages.

``messages`` has the ``sensor_messages`` schema; a duplicate ``msg_id`` counts once. A *reading*
is a sensor message whose JSON has ``fields.temperature`` as a finite number or numeric string. A
*threshold* is a message on the threshold topic whose entire payload is a finite JSON number.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, map_entries, when

from tickloom.functions.clock import HOUR, MINUTE, floor_time, period_no, period_start
from tickloom.functions.documents import (
    is_json_object,
    get_json_field,
    get_json_string,
    with_json_fields,
)
from tickloom.functions.numbers import (
    array_mean,
    decimal_number,
    json_number,
    range_aggregates,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.running import (
    next_row,
    row_index,
    with_running_columns,
    last_n_values,
)
from tickloom.operators.smoothing import smooth_dense
from tickloom.operators.ticks import forward_fill

SENSOR_TOPIC = "sensors"
THRESHOLD_TOPIC = "threshold"
SHARED_THRESHOLD_TOPIC = "threshold/all"
READING_FIELD = "temperature"
MOVING_AVERAGE_LENGTH = 10

MESSAGE_ORDER = ("ts", "msg_id")
PER_SITE = Ordering(("site",), MESSAGE_ORDER, copies=True)
SINGLE_FEED = Ordering((), MESSAGE_ORDER, copies=True)


def with_reading(
    df: DataFrame, payload: Column, field: str = READING_FIELD, **extra_fields: Column
) -> DataFrame:
    """Add ``field`` from the JSON payload as ``reading`` (null if missing or invalid), plus any ``extra_fields``."""
    parsed = with_json_fields(
        df,
        payload,
        reading=get_json_field("fields", field, as_type="string"),
        **extra_fields,
    )
    return parsed.withColumn("reading", decimal_number("reading"))


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Filter a batch or streaming DataFrame to messages whose topic is exactly ``topic``."""
    return messages.filter(col("topic") == topic)


def classify_payloads(
    messages: DataFrame, topic: str = SENSOR_TOPIC, field: str = READING_FIELD
) -> DataFrame:
    """Return sensor messages with their ``sensor``, ``reading`` and payload ``kind``, keeping duplicates."""
    invalid_reason = (
        when(
            get_json_field("fields", field, as_type="string").isNotNull(), "not_numeric"
        )
        .when(get_json_field("fields", field).isNotNull(), f"null_{field}")
        .when(is_json_object("fields"), f"no_{field}")
        .otherwise("no_fields")
    )
    sensor = get_json_string("sensor")
    parsed = with_reading(
        filter_by_topic(messages, topic),
        col("payload"),
        field,
        sensor=sensor,
        kind=invalid_reason,
    )
    return parsed.withColumn(
        "kind", expr("if(reading IS NULL, coalesce(kind, 'not_json'), 'reading')")
    )


def extract_readings(
    messages: DataFrame, topic: str = SENSOR_TOPIC, field: str = READING_FIELD
) -> DataFrame:
    """Extract valid readings as ``msg_id``, ``site``, ``ts`` and ``reading``, keeping duplicates."""
    parsed = with_reading(filter_by_topic(messages, topic), col("payload"), field)
    return parsed.select("msg_id", "site", "ts", "reading").filter(
        "reading IS NOT NULL"
    )


def thresholds(messages: DataFrame, topic: str = THRESHOLD_TOPIC) -> DataFrame:
    """Extract valid thresholds as ``msg_id``, ``site``, ``ts`` and ``k``, keeping duplicates."""
    parsed = filter_by_topic(messages, topic).select(
        "msg_id", "site", "ts", json_number("payload").alias("k")
    )
    return parsed.filter("k IS NOT NULL")


def build_threshold_history(
    messages: DataFrame, topic: str = THRESHOLD_TOPIC
) -> DataFrame:
    """Return thresholds with ``valid_until`` set to the timestamp of the site's next threshold."""
    ordering = PER_SITE.balanced_on(filter_by_topic(messages, topic))
    with_next = with_running_columns(
        thresholds(messages, topic), ordering, following=next_row("ts")
    )
    return with_next.selectExpr(
        "msg_id", "site", "ts", "k", "following.ts AS valid_until"
    )


def audit_payloads(messages: DataFrame) -> DataFrame:
    """Return the sensor message count and earliest timestamp per site and payload ``kind``."""
    classified = (
        classify_payloads(messages).select("msg_id", "site", "ts", "kind").distinct()
    )
    return classified.groupBy("site", "kind").agg(
        count("*").alias("messages"), F.min("ts").alias("first_ts")
    )


def compute_field_ranges(messages: DataFrame) -> DataFrame:
    """Compute the range of every numeric entry in ``fields`` per site and UTC hour."""
    fields = map_entries(get_json_field("fields", as_type="map<string, string>"))
    return (
        with_json_fields(
            filter_by_topic(messages, SENSOR_TOPIC), col("payload"), fields=fields
        )
        .select("msg_id", "site", "ts", "fields")
        .distinct()
        .select(
            "site",
            floor_time("ts", HOUR).alias("hour_start"),
            inline("fields").alias("field_name", "text"),
        )
        .withColumn("number", decimal_number("text"))
        .groupBy("site", "hour_start", "field_name")
        .agg(count("number").alias("measurements"), *range_aggregates("number"))
        .filter("measurements > 0")
    )


def with_moving_average(
    readings: DataFrame, ordering: Ordering, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """Add the ``recent`` readings (oldest first) and their ``average``, including for partial windows."""
    return with_running_columns(
        readings, ordering, recent=last_n_values("reading", length)
    ).withColumn("average", array_mean("recent"))


def compute_moving_average(
    messages: DataFrame, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """For each reading, return the site's last ``length`` readings and their mean."""
    return with_moving_average(
        extract_readings(messages), PER_SITE.balanced_on(messages), length
    ).drop("reading")


def compute_global_moving_average(
    messages: DataFrame, length: int = MOVING_AVERAGE_LENGTH
) -> DataFrame:
    """Compute a single moving average over all sites' readings, with a 1-based ``reading_no``."""
    ordering = SINGLE_FEED.balanced_on(messages)
    windowed = with_running_columns(
        extract_readings(messages).drop("site"),
        ordering,
        index=row_index(),
        recent=last_n_values("reading", length),
    )
    return windowed.select(
        "msg_id", expr("index + 1 AS reading_no"), array_mean("recent").alias("average")
    )


def compute_smoothed_levels(
    messages: DataFrame, steps: int = 10, period: timedelta = MINUTE
) -> DataFrame:
    """Resample each site to a mean ``level`` per period, forward-fill gaps and add the ``smoothed`` value."""
    levels = (
        extract_readings(messages)
        .distinct()
        .groupBy("site", period_no("ts", period).alias("heard_in"))
        .agg(count("*").alias("heard"), avg("reading").alias("level"))
    )
    filled = forward_fill(levels, ["site"], "heard_in", "period").selectExpr(
        "site", "period", "if(period = heard_in, heard, 0) AS readings", "level"
    )
    return smooth_dense(filled, "level", ["site"], "period", steps).select(
        "site",
        period_start("period", period).alias("minute_start"),
        "readings",
        "level",
        "smoothed",
    )
