"""Batch analytics on the state and history of mesh nodes, derived from a heartbeat log.

``heartbeats`` follows the schema of the table of that name. Rows are deduplicated by ``beat_id``, and
nodes are tracked separately per gateway. Ticks run through the first one after the log's latest timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
)

from tickloom.functions.clock import period_no, period_start, seconds_between
from tickloom.functions.numbers import quantile_aggregates
from tickloom.operators.admission import (
    DEFAULT_CAPACITY,
    admit_heartbeats,
    slot_assignment,
    timeline_ordering,
    with_slot_assignments,
)
from tickloom.operators.liveness import (
    HEARTBEAT_COLUMNS,
    HEARTBEAT_ORDER,
    NODE_KEY,
    NODE_ORDERING,
    LivenessSweep,
)
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import last_row
from tickloom.operators.running import (
    next_row,
    previous_row,
    running_sum,
    with_running_columns,
)
from tickloom.operators.ticks import closing_tick

_PARENT_CHANGED = "before IS NOT NULL AND NOT parent <=> before.parent"


def get_latest_parent(heartbeats: DataFrame) -> DataFrame:
    """Return each node's latest ``parent``, ``last_seen`` timestamp and heartbeat count (``beats``)."""
    latest_df = last_row(
        heartbeats.select(*HEARTBEAT_COLUMNS).distinct(),
        HEARTBEAT_ORDER,
        NODE_KEY,
        count("*").alias("beats"),
    )
    return latest_df.selectExpr(*NODE_KEY, "parent", "ts AS last_seen", "beats")


def detect_parent_changes(
    heartbeats: DataFrame, ordering: Ordering = NODE_ORDERING
) -> DataFrame:
    """Return each heartbeat with its ``previous_parent`` and change ``kind``: registered, updated or unchanged."""
    with_previous = with_running_columns(
        heartbeats.select(*HEARTBEAT_COLUMNS), ordering, before=previous_row("parent")
    )
    kind_expr = f"CASE WHEN before IS NULL THEN 'registered' WHEN {_PARENT_CHANGED} THEN 'updated' ELSE 'unchanged' END"
    return with_previous.selectExpr(
        "beat_id",
        *NODE_KEY,
        "ts",
        "parent",
        "before.parent AS previous_parent",
        f"{kind_expr} AS kind",
    )


def build_parent_intervals(
    heartbeats: DataFrame, open_intervals: DataFrame | None = None
) -> DataFrame:
    """Collapse consecutive heartbeats with the same parent into SCD Type 2 intervals.

    ``spell_no`` numbers each node's intervals from 1. For incremental runs, ``open_intervals`` holds
    each node's interval that was open before these heartbeats. The second pass only processes rows
    that start an interval or end a node's history.
    """
    ordering = NODE_ORDERING.balanced_on(heartbeats)
    runs = heartbeats.selectExpr(*HEARTBEAT_COLUMNS, "1L AS beats", "1L AS spells")
    if open_intervals is not None:
        seed_rows = open_intervals.selectExpr(
            *NODE_KEY, "valid_from AS ts", "parent", "beats", "spell_no AS spells"
        )
        runs = runs.unionByName(seed_rows, allowMissingColumns=True)
    boundaries = (
        with_running_columns(
            runs,
            ordering,
            before=previous_row("parent"),
            after=next_row("ts"),
            through=running_sum("beats"),
        )
        .withColumn("opens", expr(f"before IS NULL OR {_PARENT_CHANGED}"))
        .filter("opens OR after IS NULL")
        .selectExpr(
            *HEARTBEAT_COLUMNS,
            "opens",
            "spells",
            "through",
            "if(opens, through - beats, through) AS earlier",
        )
    )
    numbered_boundaries = with_running_columns(
        boundaries,
        ordering.without_copies(),
        spell_no=running_sum("spells"),
        end=next_row("ts", "opens", "earlier"),
    )
    return numbered_boundaries.filter("opens").selectExpr(
        *NODE_KEY,
        "spell_no",
        "parent",
        "ts AS valid_from",
        "if(end.opens, end.ts, NULL) AS valid_to",
        "coalesce(end.earlier, through) - earlier AS beats",
    )


def _expand_to_ticks(
    heartbeats: DataFrame, sweep: LivenessSweep, alive: bool | None = None
) -> DataFrame:
    return sweep.ticks(
        sweep.spans(heartbeats), closing_tick(heartbeats, sweep.period), alive=alive
    )


def compute_liveness(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Return each node's parent, missed periods and liveness at every tick after its first heartbeat."""
    return _expand_to_ticks(heartbeats.select(*HEARTBEAT_COLUMNS), sweep).select(
        *NODE_KEY, "tick", "parent", "missed", "alive"
    )


def find_missing_nodes(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Return the dead nodes at every tick, not just at the first tick of an outage."""
    dead_nodes = _expand_to_ticks(
        heartbeats.select(*NODE_KEY, *HEARTBEAT_ORDER), sweep, alive=False
    )
    return dead_nodes.selectExpr(*NODE_KEY, "tick", "missed", "ts AS last_seen")


def build_live_topology(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Return the edge from each live node to its parent at every tick, whether or not the parent is alive."""
    return _expand_to_ticks(
        heartbeats.select(*HEARTBEAT_COLUMNS), sweep, alive=True
    ).select("gateway", "tick", "node", "parent")


def find_outage_episodes(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Find each run of consecutive ticks at which a node was dead, without exploding to one row per tick."""
    last_tick = least("next_period", lit(closing_tick(heartbeats, sweep.period)))
    return (
        sweep.spans(heartbeats.select(*NODE_KEY, *HEARTBEAT_ORDER))
        .withColumn("dead_at", period_start(sweep.death(), sweep.period))
        .withColumn("dead_ticks", last_tick - sweep.death() + 1)
        .filter("dead_ticks > 0")
        .selectExpr(
            *NODE_KEY,
            "dead_at",
            "dead_ticks",
            "ts AS last_seen",
            "next_ts AS revived_at",
        )
    )


def compute_availability(
    heartbeats: DataFrame, sweep: LivenessSweep = LivenessSweep()
) -> DataFrame:
    """Compute each node's availability (fraction of live ticks), outage statistics and parent update count."""
    with_adjacent = with_running_columns(
        heartbeats.select(*HEARTBEAT_COLUMNS),
        NODE_ORDERING,
        before=previous_row("parent"),
        after=next_row("ts"),
    )
    last_tick = coalesce(
        period_no("after.ts", sweep.period), lit(closing_tick(heartbeats, sweep.period))
    )
    return (
        with_adjacent.withColumn("covered", last_tick - period_no("ts", sweep.period))
        .withColumn("dead", expr(f"greatest(covered - {sweep.max_missed}, 0)"))
        .groupBy(*NODE_KEY)
        .agg(
            expr("sum(covered) AS watched_ticks"),
            expr("sum(covered - dead) AS live_ticks"),
            expr("sum(covered - dead) / sum(covered) AS availability"),
            expr("count_if(dead > 0) AS outages"),
            expr("max(dead) AS longest_outage"),
            expr(f"count_if({_PARENT_CHANGED}) AS parent_updates"),
        )
    )


def compute_gap_quantiles(heartbeats: DataFrame) -> DataFrame:
    """Compute the per-gateway maximum and approximate quantiles of the gaps between a node's heartbeats, in seconds."""
    return (
        with_running_columns(
            heartbeats.select(*NODE_KEY, *HEARTBEAT_ORDER),
            NODE_ORDERING,
            before=previous_row("ts"),
        )
        .filter("before IS NOT NULL")
        .withColumn("gap", seconds_between("before.ts", "ts"))
        .groupBy("gateway")
        .agg(
            count("*").alias("gaps"),
            F.max("gap").alias("longest"),
            *quantile_aggregates("gap"),
        )
    )


def compute_admissions(
    heartbeats: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    sweep: LivenessSweep = LivenessSweep(),
) -> DataFrame:
    """Return each heartbeat's admission outcome for a registry with ``capacity`` slots per gateway."""
    heartbeat_keys = heartbeats.select(*NODE_KEY, *HEARTBEAT_ORDER)
    admissions = admit_heartbeats(
        heartbeat_keys, timeline_ordering(heartbeats), capacity, sweep
    )
    return admissions.select("beat_id", *NODE_KEY, "outcome", "slot", "evicted")


def build_registry_log(
    heartbeats: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    sweep: LivenessSweep = LivenessSweep(),
) -> DataFrame:
    """Build the registry event log from a batch of heartbeats. See :func:`extract_registry_events`."""
    ordering = timeline_ordering(heartbeats)
    return extract_registry_events(
        admit_heartbeats(
            heartbeats.select(*HEARTBEAT_COLUMNS),
            ordering,
            capacity,
            sweep,
            before=previous_row("parent"),
        )
    )


def extract_registry_events(admissions: DataFrame) -> DataFrame:
    """Return the heartbeats that produce a registry ``event``: registered, replaced, rejected or parent_updated.

    ``admissions`` has each heartbeat's admission outcome and, in ``before``, the node's previous parent.
    """
    event_expr = "if(outcome = 'known', 'parent_updated', outcome) AS event"
    return admissions.filter(f"outcome != 'known' OR {_PARENT_CHANGED}").selectExpr(
        *HEARTBEAT_COLUMNS, event_expr, "slot", "evicted"
    )


def build_capacity_report(
    heartbeats: DataFrame,
    capacities: Sequence[int] = (10, 20, 50),
    sweep: LivenessSweep = LivenessSweep(),
) -> DataFrame:
    """Count the rejections and evictions per gateway for each candidate registry capacity."""

    def aggregate_node_stats(capacity: int) -> Column:
        assignment = slot_assignment(capacity)
        return struct(
            lit(capacity).alias("capacity"),
            count_if(assignment["slot"].isNull()).alias("rejected"),
            count_if(
                (assignment["beat_id"] == col("beat_id"))
                & assignment["evicted"].isNotNull()
            ).alias("evictions"),
        )

    return (
        with_slot_assignments(
            heartbeats.select(*NODE_KEY, *HEARTBEAT_ORDER),
            timeline_ordering(heartbeats),
            capacities,
            sweep,
        )
        .groupBy(*NODE_KEY)
        .agg(
            count("*").alias("beats"),
            array(*map(aggregate_node_stats, capacities)).alias("results"),
        )
        .select("gateway", "beats", inline("results"))
        .groupBy("gateway", "capacity")
        .agg(
            expr("count(*) AS nodes"),
            expr("sum(rejected) AS rejected"),
            expr("sum(evictions) AS evictions"),
            expr("count_if(rejected = beats) AS never_admitted"),
        )
    )
