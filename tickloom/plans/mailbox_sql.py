"""DuckDB reference SQL for the throttle queries. Expects views named after the source tables."""

_WITH_CYCLES = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY recipient ORDER BY ts, mail_id) - 1 AS place FROM mailbox_messages
),
decided AS (
    SELECT own.mail_id, own.recipient, own.ts, fifth.mail_id AS released_by, fifth.ts AS released_at,
           CASE WHEN own.place % 5 < 2 THEN 'passed'
                WHEN fifth.mail_id IS NULL THEN 'held' ELSE 'released' END AS outcome
    FROM placed own
    LEFT JOIN placed fifth
        ON fifth.recipient = own.recipient AND fifth.place = if(own.place % 5 < 2, -1, own.place // 5 * 5 + 4)
)
"""

PLAIN_OUTCOMES = (
    f"{_WITH_CYCLES} SELECT mail_id, recipient, outcome, released_by FROM decided"
)

WAITS = f"""{_WITH_CYCLES}
SELECT recipient, count(*) FILTER (outcome = 'passed') AS passed, count(released_by) AS released,
       count(*) FILTER (outcome = 'held') AS still_held,
       avg(epoch_us(released_at) - epoch_us(ts)) / 1e6 AS mean_wait,
       max(epoch_us(released_at) - epoch_us(ts)) / 1e6 AS max_wait,
       min(ts) FILTER (outcome = 'held') AS held_since
FROM decided GROUP BY recipient"""

BACKLOG = f"""{_WITH_CYCLES},
ticks AS (
    SELECT make_timestamptz(60000000 * unnest(generate_series(min(tick_no), max(tick_no)))) AS tick
    FROM (SELECT floor(epoch_us(ts) / 6e7)::BIGINT + 1 AS tick_no FROM mailbox_messages)
)
SELECT tick, count(mail_id) AS held, count(DISTINCT recipient) AS resting
FROM ticks
LEFT JOIN (SELECT * FROM decided WHERE outcome != 'passed') ON ts < tick AND coalesce(released_at, 'infinity') >= tick
GROUP BY tick"""

# Recursive CTE that processes each recipient's rows in the ``events`` relation, one row per iteration.
_THROTTLE_CTES = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY recipient ORDER BY ts NULLS FIRST, side, id) AS n FROM events),
gates(recipient, n, id, side, pass_limit, hold_limit, passed, held, releases) AS (
    SELECT DISTINCT recipient, 0::BIGINT, 0::BIGINT, 0, 2, 3, 0, 0, false FROM numbered
    UNION ALL
    SELECT recipient, n, id, side, pass_limit, hold_limit, if(releases, 0, passed), if(releases, 0, held), releases
    FROM (
        SELECT e.recipient, e.n, e.id, e.side,
               if(e.side = 0 AND g.held = 0, e.pass_limit, g.pass_limit) AS pass_limit,
               if(e.side = 0 AND g.held = 0, e.hold_limit, g.hold_limit) AS hold_limit,
               g.passed + e.counted::INT AS passed,
               g.held + (e.side = 1 AND (g.held > 0 OR e.counted AND g.passed >= g.pass_limit))::INT AS held,
               e.side = 1 AND g.held > 0 AND g.held + 1 >= g.hold_limit AS releases
        FROM gates g JOIN numbered e ON e.recipient = g.recipient AND e.n = g.n + 1
    )
),
releases AS (SELECT recipient AS owner, n AS released_at, id AS releaser FROM gates WHERE releases),
decided AS (
    SELECT id AS mail_id, recipient,
           CASE WHEN held = 0 AND NOT releases THEN 'passed'
                WHEN releaser IS NULL THEN 'held' ELSE 'released' END AS outcome,
           if(outcome = 'released', releaser, NULL) AS released_by
    FROM gates ASOF LEFT JOIN releases ON recipient = owner AND n <= released_at
    WHERE side = 1
)
"""

_MESSAGE_EVENTS = """
SELECT recipient, ts, 1 AS side, mail_id AS id, NOT stashed AND launcher IS DISTINCT FROM recipient AS counted,
       NULL::INT AS pass_limit, NULL::INT AS hold_limit
FROM mailbox_messages"""

EXEMPT_OUTCOMES = f"""
WITH RECURSIVE events AS (
    {_MESSAGE_EVENTS}
    UNION ALL (
        SELECT recipient, NULL, 0, config_id, false, pass_limit, hold_limit FROM mailbox_limits
        QUALIFY row_number() OVER (PARTITION BY recipient ORDER BY ts DESC, config_id DESC) = 1
    )
), {_THROTTLE_CTES}
SELECT * FROM decided"""

DELIVERED_MESSAGES = f"""
WITH RECURSIVE events AS (
    {_MESSAGE_EVENTS}
    UNION ALL SELECT recipient, ts, 0, config_id, false, pass_limit, hold_limit FROM mailbox_limits
), {_THROTTLE_CTES}
SELECT * FROM decided WHERE outcome != 'held'"""
