"""DuckDB SQL versions of the traffic queries, run against views named after the source tables."""

ACCESS_COUNTS = "SELECT page, count(*) AS accesses FROM access_log GROUP BY page"

_WITH_WINDOWS = f"""
WITH top AS ({ACCESS_COUNTS} ORDER BY accesses DESC, page NULLS LAST LIMIT 5),
windowed AS (
    SELECT page, landed_at, make_timestamptz(start) AS window_start, make_timestamptz(start + 10000000) AS window_end
    FROM (SELECT *, (floor(epoch_us(ts) / 4e6)::BIGINT - unnest([0, 1, 2])) * 4000000 AS start FROM page_visits)
    WHERE epoch_us(ts) < start + 10000000 AND page IS NOT NULL
),
windows AS (SELECT page, window_start, window_end, count(*) AS visits FROM windowed GROUP BY ALL),
compared AS (SELECT *, accesses - visits AS difference FROM windows JOIN top USING (page)),
per_user AS (SELECT user_id, page, count(*) AS accesses FROM access_log SEMI JOIN top USING (page) GROUP BY ALL)
"""

TOP_PAGES = f"""{_WITH_WINDOWS}
SELECT (row_number() OVER (ORDER BY accesses DESC, page NULLS LAST))::INT AS place, page, accesses FROM top"""

USER_TOP_PAGE_COUNTS = f"{_WITH_WINDOWS} SELECT * FROM per_user"

ALL_PAGE_WINDOWS = f"{_WITH_WINDOWS} SELECT * FROM windows"

TOP_PAGE_WINDOWS = (
    f"{_WITH_WINDOWS} SELECT page, window_start, window_end, visits FROM compared"
)

WINDOW_DIFFERENCES = (
    f"{_WITH_WINDOWS} SELECT page, window_start, window_end, difference FROM compared"
)

HISTORY_COMPARISON = f"""{_WITH_WINDOWS}
SELECT page, window_start, window_end, accesses, visits, difference FROM compared"""

TRAFFIC_REPORTS = f"""{_WITH_WINDOWS}
SELECT 'top' AS report, page, NULL::BIGINT AS user_id, NULL::TIMESTAMPTZ AS window_start, accesses AS amount FROM top
UNION ALL SELECT 'user', page, user_id, NULL, accesses FROM per_user
UNION ALL SELECT 'window', page, NULL, window_start, visits FROM compared
UNION ALL SELECT 'difference', page, NULL, window_start, difference FROM compared"""

WINDOW_UPDATES = f"""{_WITH_WINDOWS},
batched AS (
    SELECT *, make_timestamptz(floor(epoch_us(landed_at) / 6e8)::BIGINT * 600000000) AS batch_start FROM windowed
)
SELECT DISTINCT batch_start, page, window_start,
       count(*) OVER (PARTITION BY page, window_start ORDER BY batch_start) AS visits
FROM batched SEMI JOIN top USING (page)"""

WINDOW_TOP_PAGES = f"""{_WITH_WINDOWS}
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, page))::INT AS place,
       page, visits, accesses IS NULL AS newcomer
FROM windows LEFT JOIN top USING (page)
QUALIFY place <= 5"""

DAILY_TOP_PAGES = """
WITH counts AS (
    SELECT make_timestamp(epoch_us(ts))::DATE AS access_date, page,
           count(*) AS accesses, count(DISTINCT user_id) AS users
    FROM access_log WHERE ts IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY access_date ORDER BY accesses DESC, page NULLS LAST) AS place FROM counts
)
SELECT today.access_date, today.place::INT AS place, today.page, today.accesses, today.users,
       earlier.place AS previous_place
FROM ranked today
LEFT JOIN ranked earlier ON earlier.access_date = today.access_date - 1 AND earlier.page IS NOT DISTINCT FROM today.page
WHERE today.place <= 5"""

_ACCESS_AND_VISIT_COUNTS = """
SELECT page, count(*) FILTER (NOT live) AS accesses, count(*) FILTER (live) AS visits
FROM (SELECT page, false AS live FROM access_log UNION ALL SELECT page, true FROM page_visits)
GROUP BY page"""

PAGE_SHARE_SHIFT = f"""
SELECT *, live_share / nullif(history_share, 0) AS lift
FROM (
    SELECT *, accesses / nullif(sum(accesses) OVER (), 0) AS history_share,
           visits / nullif(sum(visits) OVER (), 0) AS live_share
    FROM ({_ACCESS_AND_VISIT_COUNTS}) WHERE page IS NOT NULL
)"""

RUNNING_TOP_PAGES = f"""
SELECT (row_number() OVER (ORDER BY accesses + visits DESC, page NULLS LAST))::INT AS place, *,
       accesses + visits AS total
FROM ({_ACCESS_AND_VISIT_COUNTS})
QUALIFY place <= 5"""

VISIT_LATENESS = """
WITH lags AS (
    SELECT max(epoch_us(ts)) OVER (ORDER BY landed_at, visit_id) - epoch_us(ts) AS behind
    FROM page_visits WHERE ts IS NOT NULL
)
SELECT bound_seconds, (SELECT count(*) FROM lags) AS visits,
       (SELECT count(*) FROM lags WHERE behind > bound_seconds * 1000000::BIGINT) AS late_visits
FROM (SELECT unnest([0, 10, 60, 600, 1800]) AS bound_seconds)"""

PARSED_ACCESS_LINES = """
WITH split AS (
    SELECT line_id, regexp_replace(raw_line, '\\r$', '') AS line,
           [regexp_replace(regexp_replace(f, '^ +| +$', '', 'g'), '^"(.*)"$', '\\1')
            FOR f IN string_split(line, ',')] AS f
    FROM access_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS who,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS what,
           try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS moment,
           coalesce(
               len(f) = 3 AND (f[1] = '' OR who IS NOT NULL) AND (f[2] = '' OR what IS NOT NULL)
               AND (f[3] = '' OR isfinite(moment) AND strftime(moment, '%Y-%m-%d %H:%M:%S') = f[3]),
               false
           ) AS fits
    FROM split
)
SELECT line_id,
       CASE WHEN line = 'UserID,PageURL,Timestamp' THEN 'header' WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN fits THEN 'loaded' ELSE 'rejected' END AS status,
       if(fits, who, NULL) AS user_id, if(fits, what, NULL) AS page,
       make_timestamptz(epoch_us(if(fits, moment, NULL))) AS ts
FROM typed"""

MERGED_ACCESS_COUNTS = f"""
SELECT page, count(*) FILTER (NOT landed) AS earlier, count(*) FILTER (landed) AS added, count(*) AS accesses
FROM (
    SELECT page, false AS landed FROM access_log
    UNION ALL SELECT page, true FROM ({PARSED_ACCESS_LINES}) WHERE status = 'loaded'
)
GROUP BY page"""
