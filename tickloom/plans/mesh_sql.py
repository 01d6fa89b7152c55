"""DuckDB reference SQL for the heartbeat queries. Expects views named after the source tables."""


def _with_sweeps(source_sql: str) -> str:
    """Build CTEs that find each node's last heartbeat before each tick, using an as-of join on a node-by-tick grid."""
    return f"""
WITH RECURSIVE beats AS (
    SELECT *, floor(epoch_us(ts) / 6e7)::BIGINT AS minute_no, lag(parent) OVER in_time AS previous_parent,
           lead(ts) OVER in_time AS next_ts,
           CASE WHEN row_number() OVER in_time = 1 THEN 'registered'
                WHEN parent IS DISTINCT FROM previous_parent THEN 'updated' ELSE 'unchanged' END AS kind
    FROM (SELECT DISTINCT * FROM {source_sql})
    WINDOW in_time AS (PARTITION BY gateway, node ORDER BY ts, beat_id)
),
latest AS (SELECT * FROM beats WHERE next_ts IS NULL),
grid AS (
    SELECT *, make_timestamptz(tick_no * 60000000) AS tick
    FROM (
        SELECT gateway, node, unnest(generate_series(min(minute_no), (SELECT max(minute_no) + 1 FROM beats))) AS tick_no
        FROM beats GROUP BY gateway, node
    )
),
swept AS (
    SELECT grid.*, parent, ts AS last_seen, next_ts, tick_no - minute_no - 1 AS missed, missed < 3 AS alive
    FROM grid ASOF JOIN (SELECT * FROM beats WHERE next_ts IS DISTINCT FROM ts) heard
        ON grid.gateway = heard.gateway AND grid.node = heard.node AND tick > ts
),
edges AS (SELECT gateway, tick, node, parent FROM swept WHERE alive)
"""


_WITH_SWEEPS = _with_sweeps("heartbeats")

LATEST_PARENTS = f"""{_WITH_SWEEPS}
SELECT gateway, node, last(parent ORDER BY ts, beat_id) AS parent, max(ts) AS last_seen, count(*) AS beats
FROM beats GROUP BY ALL"""

LABELLED_BEATS = f"{_WITH_SWEEPS} SELECT beat_id, gateway, node, ts, parent, previous_parent, kind FROM beats"

CHANGE_FEED = f"{LABELLED_BEATS} WHERE kind != 'unchanged'"

PARENT_SPELLS = f"""{_WITH_SWEEPS}
SELECT gateway, node, spell_no, parent, min(ts) AS valid_from, last(next_ts ORDER BY ts, beat_id) AS valid_to,
       count(*) AS beats
FROM (
    SELECT *, count(*) FILTER (kind != 'unchanged') OVER (PARTITION BY gateway, node ORDER BY ts, beat_id) AS spell_no
    FROM beats
)
GROUP BY ALL"""

LIVENESS = (
    f"{_WITH_SWEEPS} SELECT gateway, node, tick, parent, missed, alive FROM swept"
)

MISSING_NODES = f"{_WITH_SWEEPS} SELECT gateway, node, tick, missed, last_seen FROM swept WHERE NOT alive"

MISSING_WITHOUT_LATE_BEATS = f"""{_with_sweeps("heartbeats WHERE epoch_us(landed_at) - epoch_us(ts) <= 6e8")}
SELECT gateway, node, tick, missed FROM swept WHERE NOT alive"""

LIVE_EDGES = f"{_WITH_SWEEPS} SELECT * FROM edges"

_WITH_OUTAGES = f"""{_WITH_SWEEPS},
outages AS (
    SELECT gateway, node, min(tick) AS dead_at, count(*) AS dead_ticks, last_seen, next_ts AS revived_at
    FROM swept WHERE NOT alive GROUP BY ALL
)
"""

OUTAGES = f"{_WITH_OUTAGES} SELECT * FROM outages"

AVAILABILITY = f"""{_WITH_OUTAGES}
SELECT gateway, node, watched_ticks, live_ticks, live_ticks / watched_ticks AS availability,
       coalesce(runs, 0) AS outages, coalesce(longest, 0) AS longest_outage, parent_updates
FROM (SELECT gateway, node, count(*) AS watched_ticks, count(*) FILTER (alive) AS live_ticks FROM swept GROUP BY ALL)
JOIN (SELECT gateway, node, count(*) FILTER (kind = 'updated') AS parent_updates FROM beats GROUP BY ALL)
    USING (gateway, node)
LEFT JOIN (SELECT gateway, node, count(*) AS runs, max(dead_ticks) AS longest FROM outages GROUP BY ALL)
    USING (gateway, node)"""

ORPHANS = f"""{_WITH_SWEEPS}
SELECT edges.*,
       CASE WHEN edges.parent IS NULL THEN 'no_parent'
            WHEN NOT alive THEN 'dead_parent' ELSE 'unknown_parent' END AS reason
FROM edges LEFT JOIN swept ON swept.gateway = edges.gateway AND swept.tick = edges.tick AND swept.node = edges.parent
WHERE edges.parent IS DISTINCT FROM edges.gateway AND alive IS NOT TRUE"""

REACHABILITY = f"""{_WITH_SWEEPS},
connected AS (
    SELECT gateway, tick, node, 1 AS hops FROM edges WHERE parent = gateway
    UNION ALL
    SELECT e.gateway, e.tick, e.node, hops + 1
    FROM connected c JOIN edges e ON e.gateway = c.gateway AND e.tick = c.tick AND e.parent = c.node
    WHERE e.parent != e.gateway
)
SELECT gateway, tick, count(*) FILTER (alive) AS live_nodes, count(hops) AS connected_nodes, max(hops) AS max_hops
FROM swept LEFT JOIN connected USING (gateway, tick, node) GROUP BY ALL"""

LOOPS = f"""{_WITH_SWEEPS},
walks AS (
    SELECT gateway, tick, node AS first_node, [node] AS members, parent AS ahead FROM edges
    UNION ALL
    SELECT w.gateway, w.tick, first_node, list_append(members, e.node), e.parent
    FROM walks w JOIN edges e ON e.gateway = w.gateway AND e.tick = w.tick AND e.node = ahead
    WHERE ahead > first_node AND NOT list_contains(members, ahead)
)
SELECT gateway, tick, first_node, members, len(members)::INT AS loop_size FROM walks WHERE ahead = first_node"""

_WITH_WALKS = f"""{_WITH_SWEEPS},
walks AS (
    SELECT gateway, node, [node] AS visited, parent AS ahead FROM latest
    UNION ALL
    SELECT w.gateway, w.node, list_append(visited, ahead), latest.parent
    FROM walks w JOIN latest ON latest.gateway = w.gateway AND latest.node = ahead
    WHERE ahead != w.gateway AND NOT list_contains(visited, ahead)
)
"""

ROUTES = f"""{_WITH_WALKS}
SELECT DISTINCT ON (gateway, node) gateway, node,
       CASE WHEN ahead = gateway THEN 'rooted'
            WHEN list_contains(visited, ahead) THEN 'loop' ELSE 'broken' END AS status,
       if(ahead = gateway, len(visited), NULL)::INT AS hops,
       if(ahead = gateway, list_append(visited[2:], ahead), NULL) AS route
FROM walks ORDER BY len(visited) DESC"""

RELAY_LOAD = f"""{_WITH_WALKS}
SELECT latest.gateway, latest.node, count(*) FILTER (len(visited) = 1) AS children,
       count(DISTINCT walks.node) AS descendants
FROM latest LEFT JOIN walks ON walks.gateway = latest.gateway AND ahead = latest.node AND walks.node != latest.node
GROUP BY ALL"""

HOURLY_SUMMARY = """
SELECT gateway, make_timestamptz(floor(epoch_us(ts) / 36e8)::BIGINT * 3600000000) AS hour_start, count(*) AS beats,
       count(DISTINCT node) AS nodes, count(*) - count(parent) AS without_parent,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(ts) > 6e8) AS late_beats
FROM (SELECT DISTINCT * FROM heartbeats) GROUP BY ALL"""

MERGED_REGISTRY = f"""{_WITH_SWEEPS}
SELECT gateway, node, if(wins, reported, stored) AS parent, if(wins, ts, last_seen) AS last_seen,
       CASE WHEN last_seen IS NULL THEN 'inserted' WHEN wins THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT gateway, node, latest.parent AS reported, node_registry.parent AS stored, ts, last_seen,
           last_seen IS NULL OR ts >= last_seen AS wins
    FROM latest FULL JOIN node_registry USING (gateway, node)
)"""
