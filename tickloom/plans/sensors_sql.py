"""DuckDB SQL versions of the sensor queries, run against views named after the source tables.

DuckDB uses the first occurrence of a duplicate JSON key and accepts some invalid JSON, such as trailing
commas. Tickloom's parsing is stricter, so results match only for tables without such payloads.
"""

from tickloom.plans.series_sql import smoothing_sql

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_WITH_FEED = f"""
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM sensor_messages
),
parsed AS (
    SELECT *, document ->> '$.fields.temperature' AS sent,
           CASE WHEN regexp_full_match(sent, {_DECIMAL_PATTERN}) THEN TRY_CAST(sent AS DOUBLE) END AS reading,
           if(json_type(document, '$.sensor') = 'VARCHAR', document ->> '$.sensor', NULL) AS sensor
    FROM messages WHERE topic = 'sensors'
),
readings AS (SELECT msg_id, site, ts, landed_at, sensor, reading FROM parsed WHERE isfinite(reading)),
numbers AS (
    SELECT msg_id, site, topic, ts, TRY_CAST(document ->> '$' AS DOUBLE) AS k
    FROM messages WHERE json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(k)
),
thresholds AS (SELECT * FROM numbers WHERE topic = 'threshold'),
polls AS (
    SELECT DISTINCT poll_id, site, ts, if(isfinite(payload.tempk), payload.tempk, NULL) AS observed FROM weather_polls
),
averaged AS (
    SELECT *, list(reading) OVER (PARTITION BY site ORDER BY ts, msg_id ROWS 19 PRECEDING) AS twenty,
           twenty[greatest(len(twenty) - 9, 1):] AS recent, list_sum(recent) / len(recent) AS average
    FROM readings
),
average_from AS (
    SELECT DISTINCT ON (site, ts) site, ts, ts AS read_at, twenty, average FROM averaged ORDER BY msg_id DESC
),
threshold_from AS (SELECT DISTINCT ON (site, ts) site, ts, k, msg_id AS set_by FROM thresholds ORDER BY msg_id DESC),
matched AS (
    SELECT * FROM polls ASOF LEFT JOIN average_from USING (site, ts) ASOF LEFT JOIN threshold_from USING (site, ts)
),
pairs AS (SELECT *, abs(average - observed) AS difference FROM matched WHERE difference IS NOT NULL),
checks AS (
    SELECT *, abs(average - observed) AS difference, coalesce(difference > k, false) AS alarm,
           if(alarm, 'Temperature data is not coherent!', 'Temperature data is coherent!') AS verdict
    FROM (SELECT poll_id, site, ts, coalesce(average, 0) AS average, observed, coalesce(k, 0) AS k FROM matched)
)
"""

READINGS = f"{_WITH_FEED} SELECT msg_id, site, ts, sensor, reading FROM readings"

THRESHOLD_HISTORY = f"""{_WITH_FEED}
SELECT msg_id, site, ts, k, lead(ts) OVER (PARTITION BY site ORDER BY ts, msg_id) AS valid_until FROM thresholds"""

PAYLOAD_KINDS = f"""{_WITH_FEED}
SELECT site,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.fields') IS DISTINCT FROM 'OBJECT' THEN 'no_fields'
            WHEN NOT json_exists(document, '$.fields.temperature') THEN 'no_temperature'
            WHEN sent IS NULL THEN 'null_temperature'
            WHEN isfinite(reading) THEN 'reading'
            ELSE 'not_numeric' END AS kind,
       count(*) AS messages, min(ts) AS first_ts
FROM parsed GROUP BY ALL"""

FIELD_SPREADS = f"""{_WITH_FEED},
members AS (
    SELECT site, ts, unnest(map_entries((document -> '$.fields')::MAP(VARCHAR, JSON)), recursive := true)
    FROM parsed WHERE json_type(document, '$.fields') = 'OBJECT'
),
measured AS (
    SELECT site, make_timestamptz(floor(epoch_us(ts) / 36e8)::BIGINT * 3600000000) AS hour_start, key AS field_name,
           TRY_CAST(value ->> '$' AS DOUBLE) AS measurement
    FROM members WHERE regexp_full_match(value ->> '$', {_DECIMAL_PATTERN}) AND isfinite(measurement)
)
SELECT site, hour_start, field_name, count(*) AS measurements, min(measurement) AS low, max(measurement) AS high,
       high - low AS spread
FROM measured GROUP BY site, hour_start, field_name"""

ROUTE_SUMMARY = """
SELECT site, if(topic IN ('sensors', 'threshold', 'threshold/all'), topic, 'unrouted') AS route, count(*) AS messages,
       count(*) - count(payload) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM sensor_messages) GROUP BY ALL"""

MOVING_AVERAGES = f"{_WITH_FEED} SELECT msg_id, site, ts, recent, average FROM averaged"

TIMELY_MOVING_AVERAGES = f"""{_WITH_FEED}
SELECT msg_id, site, ts, list(reading) OVER (PARTITION BY site ORDER BY ts, msg_id ROWS 9 PRECEDING) AS recent,
       list_sum(recent) / len(recent) AS average
FROM readings WHERE epoch_us(landed_at) - epoch_us(ts) <= 6e8"""

_WITH_SINGLE_FEED = f"""{_WITH_FEED},
single_feed AS (
    SELECT msg_id, ts, row_number() OVER (ORDER BY ts, msg_id) AS reading_no,
           list(reading) OVER (ORDER BY ts, msg_id ROWS 9 PRECEDING) AS recent,
           list_sum(recent) / len(recent) AS average
    FROM readings
)
"""

SINGLE_FEED_AVERAGES = (
    f"{_WITH_SINGLE_FEED} SELECT msg_id, reading_no, average FROM single_feed"
)

SINGLE_FEED_CHECKS = f"""{_WITH_SINGLE_FEED}
SELECT poll_id, coalesce(mean, 0) AS average, coalesce(bound, 0) AS k,
       coalesce(abs(average - observed) > k, false) AS alarm
FROM polls
ASOF LEFT JOIN (SELECT ts, arg_max(average, msg_id) AS mean FROM single_feed GROUP BY ts) USING (ts)
ASOF LEFT JOIN (SELECT ts, arg_max(k, msg_id) AS bound FROM thresholds GROUP BY ts) USING (ts)"""

SMOOTHED_LEVELS = f"""{_WITH_FEED},
heard AS (
    SELECT site, floor(epoch_us(ts) / 6e7)::BIGINT AS minute_no, count(*) AS readings, sum(reading) / count(*) AS level
    FROM readings GROUP BY ALL
),
grid AS (SELECT site, unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no FROM heard GROUP BY site),
curve AS (
    SELECT site, make_timestamptz(grid.minute_no * 60000000) AS minute_start,
           if(grid.minute_no = heard_in, readings, 0) AS readings, level, level AS smoothed
    FROM grid
    ASOF JOIN (SELECT *, minute_no AS heard_in FROM heard) USING (site, minute_no)
)
SELECT * FROM {smoothing_sql("curve", "site", "minute_start", 10)}"""

SITE_STATE = f"""{_WITH_FEED}
SELECT site, coalesce(len(recent), 0)::INT AS held, coalesce(average, 0) AS average, read_at, coalesce(k, 0) AS k
FROM (SELECT DISTINCT ON (site) site, recent, average, ts AS read_at FROM averaged ORDER BY ts DESC, msg_id DESC)
FULL JOIN (SELECT DISTINCT ON (site) site, k FROM thresholds ORDER BY ts DESC, msg_id DESC) USING (site)"""

SAMPLED_OBSERVATIONS = f"""{_WITH_FEED},
grid AS (
    SELECT site, make_timestamptz(60000000 * unnest(generate_series(
        floor(epoch_us(min(ts)) / 6e7)::BIGINT, (SELECT floor(epoch_us(max(ts)) / 6e7)::BIGINT + 1 FROM polls)
    ))) AS tick
    FROM polls GROUP BY site
),
observations AS (SELECT DISTINCT ON (site, ts) * FROM polls WHERE observed IS NOT NULL ORDER BY poll_id DESC)
SELECT grid.site, tick, observed, ts AS observed_at
FROM grid ASOF JOIN observations ON grid.site = observations.site AND tick >= ts"""

THRESHOLDS_AT_POLLS = (
    f"{_WITH_FEED} SELECT poll_id, site, ts, coalesce(k, 0) AS k, set_by FROM matched"
)

CHECKS = f"{_WITH_FEED} SELECT * FROM checks"

PAIRED_DIFFERENCES = f"{_WITH_FEED} SELECT ts, difference FROM pairs"

ALARMS = f"{_WITH_FEED} SELECT * EXCLUDE (alarm) FROM checks WHERE alarm"

SHARED_THRESHOLD_ALARMS = f"""{_WITH_FEED}
SELECT poll_id, site, ts, average, observed, coalesce(bound, 0) AS k
FROM checks
ASOF LEFT JOIN (SELECT ts, arg_max(k, msg_id) AS bound FROM numbers WHERE topic = 'threshold/all' GROUP BY ts)
    USING (ts)
WHERE difference > coalesce(bound, 0)"""

ALARM_EPISODES = f"""{_WITH_FEED},
runs AS (
    SELECT *, lead(ts) OVER in_time AS next_ts,
           row_number() OVER in_time - row_number() OVER (PARTITION BY site, alarm ORDER BY ts, poll_id) AS run
    FROM checks WHERE observed IS NOT NULL WINDOW in_time AS (PARTITION BY site ORDER BY ts, poll_id)
)
SELECT first(poll_id ORDER BY ts, poll_id) AS first_poll_id, site, min(ts) AS started_at,
       last(next_ts ORDER BY ts, poll_id) AS cleared_at, count(*) AS alarms, max(difference) AS peak
FROM runs WHERE alarm GROUP BY site, run"""

BACKTEST = f"""{_WITH_FEED},
by_length AS (SELECT *, unnest([1, 5, 10, 20]) AS window_length FROM pairs),
by_setting AS (
    SELECT site, observed, window_length, twenty[greatest(len(twenty) - window_length + 1, 1):] AS recent,
           unnest([1, 2, 3, 5]) AS k
    FROM by_length
)
SELECT site, window_length, k, count(*) AS checks,
       count(*) FILTER (abs(list_sum(recent) / len(recent) - observed) > k) AS alarms
FROM by_setting GROUP BY ALL"""

STALE_POLLS = f"""{_WITH_FEED}
SELECT poll_id, site, ts, read_at AS last_reading_at, (epoch_us(ts) - epoch_us(read_at)) / 1e6 AS age_seconds
FROM matched WHERE read_at IS NULL OR age_seconds > 180"""

SENSOR_ERRORS = f"""{_WITH_FEED},
errors AS (
    SELECT site, sensor, reading - observed AS error, coalesce(k, 0) AS allowed
    FROM readings
    ASOF JOIN (SELECT DISTINCT ON (site, ts) * FROM polls WHERE observed IS NOT NULL ORDER BY poll_id DESC)
        USING (site, ts)
    ASOF LEFT JOIN threshold_from USING (site, ts)
)
SELECT site, sensor, count(*) AS readings, avg(abs(error)) AS mean_abs_error, max(abs(error)) AS max_abs_error,
       count(*) FILTER (error > 0 AND abs(error) > allowed) AS too_warm,
       count(*) FILTER (error < 0 AND abs(error) > allowed) AS too_cold
FROM errors GROUP BY ALL"""

CALIBRATION_LINES = f"""{_WITH_FEED},
lines AS (
    SELECT site, regr_slope(observed, average) AS slope, regr_intercept(observed, average) AS intercept
    FROM pairs GROUP BY site HAVING count(*) >= 3 AND max(average) - min(average) >= 0.001
)
SELECT site, count(*) AS pairs, slope, intercept, sqrt(avg((intercept + slope * average - observed) ** 2)) AS rmse
FROM pairs LEFT JOIN lines USING (site) GROUP BY ALL"""

LEARNED_THRESHOLDS = f"""{_WITH_FEED},
halves AS (
    SELECT site, difference,
           row_number() OVER (PARTITION BY site ORDER BY ts, poll_id)
               <= count(*) OVER (PARTITION BY site) // 2 AS trains
    FROM pairs
),
covering AS (
    SELECT *, count(*) OVER (PARTITION BY site ORDER BY difference) AS covered,
           count(*) OVER (PARTITION BY site) AS trained
    FROM halves WHERE trains
),
learned AS (
    SELECT site, trained, min(difference) AS k FROM covering WHERE trained >= 10 AND covered * 100 >= trained * 95
    GROUP BY ALL
)
SELECT site, trained, count(*) AS tested, k, count(*) FILTER (difference - k > 1e-9) AS alarms
FROM halves JOIN learned USING (site) WHERE NOT trains GROUP BY ALL"""
