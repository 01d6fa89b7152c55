"""DuckDB SQL versions of the record log queries, run against the ``topic_records`` view."""

_WITH_RECORDS = """
WITH records AS (
    SELECT *, if(unsigned >= 2147483648, unsigned - 4294967296, unsigned) AS amount
    FROM (
        SELECT DISTINCT *,
               CASE WHEN octet_length(record_value) = 4 THEN ('0x' || hex(record_value))::BIGINT END AS unsigned
        FROM topic_records
    )
),
in_log AS (
    SELECT *, (row_number() OVER (ORDER BY ts, partition_no, offset_no) - 1) // 10 AS window_no,
           window_no < count(*) OVER () // 10 AS sent
    FROM records WHERE NOT aborted
),
in_key AS (
    SELECT *, (row_number() OVER (PARTITION BY record_key ORDER BY ts, partition_no, offset_no) - 1) // 10 AS window_no,
           window_no < count(*) OVER (PARTITION BY record_key) // 10 AS sent
    FROM records
),
global_sums AS (
    SELECT window_no, 'sum' AS record_key, coalesce(sum(amount), 0)::BIGINT AS total, max(ts) AS closed_at
    FROM in_log WHERE sent GROUP BY window_no
),
keyed_sums AS (
    SELECT record_key, window_no, coalesce(sum(amount), 0)::BIGINT AS total, max(ts) AS closed_at
    FROM in_key WHERE sent GROUP BY ALL
)
"""

GLOBAL_SUMS = f"{_WITH_RECORDS} SELECT * FROM global_sums"

KEYED_SUMS = f"{_WITH_RECORDS} SELECT * FROM keyed_sums"

FORWARDED_GLOBAL_SUMS = f"{_WITH_RECORDS} SELECT * EXCLUDE (closed_at) FROM global_sums"

FORWARDED_KEYED_SUMS = f"{_WITH_RECORDS} SELECT * EXCLUDE (closed_at) FROM keyed_sums"

ENCODED_SUMS = f"""{_WITH_RECORDS}
SELECT record_key, window_no, encode(record_key) AS wire_key, unhex(printf('%08x', total & 4294967295)) AS wire_value,
       total NOT BETWEEN -2147483648 AND 2147483647 AS wrapped
FROM keyed_sums"""

RECEIVED_SUMS = f"""{_WITH_RECORDS}
SELECT sums, record_key, window_no, (((total + 2147483648) & 4294967295) - 2147483648)::INT AS total,
       total NOT BETWEEN -2147483648 AND 2147483647 AS wrapped
FROM (SELECT 'global' AS sums, * FROM global_sums UNION ALL BY NAME SELECT 'keyed' AS sums, * FROM keyed_sums)"""

ARCHIVED_RECORDS = f"""{_WITH_RECORDS}
SELECT partition_no, offset_no, ts, record_key,
       CASE WHEN record_value IS NULL THEN 'absent' WHEN amount IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       amount::INT AS amount
FROM records WHERE NOT aborted"""

RESUME_OFFSETS = f"""{_WITH_RECORDS}
SELECT partition_no, count(*) FILTER (sent) AS summed, count(*) FILTER (NOT sent) AS pending,
       coalesce(min(offset_no) FILTER (NOT sent), max(offset_no) + 1) AS resume_offset
FROM records LEFT JOIN in_log USING (partition_no, offset_no)
GROUP BY partition_no"""

SUM_RECONCILIATION = f"""{_WITH_RECORDS}
SELECT record_key, count(*) AS records, count(*) - count(amount) AS unreadable, count(*) // 10 AS windows,
       coalesce(sum(amount) FILTER (sent), 0)::BIGINT AS sent_total,
       coalesce(sum(amount) FILTER (NOT sent), 0)::BIGINT AS pending_total,
       coalesce(sum(amount) FILTER (sent AND aborted), 0)::BIGINT AS aborted_total
FROM in_key GROUP BY record_key"""
