"""Admission of nodes to a gateway's fixed number of registry slots.

A registered node keeps its slot. Any other sender takes the lowest unused slot. If there is none, it
evicts the expired node with the lowest slot, and if no node has expired it is rejected.

The rule is sequential, but few heartbeats can affect it. Nodes never expire mid-period, so only a
node's first heartbeat in each period matters. After ``capacity`` distinct senders, every slot holds
a live node, so later senders can be ignored. Spark selects these *candidates* and computes when each
would expire. The sequential pass therefore reads at most ``capacity`` rows per gateway and period,
regardless of traffic, and skips directly from one slot change to the next. An as-of lookup per node
then labels all heartbeats in parallel.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, when

from tickloom.functions.clock import period_no
from tickloom.operators.grouped import (
    iter_group_ranges,
    extend_schema,
    repartition_and_sort,
    with_group_starts,
)
from tickloom.operators.liveness import HEARTBEAT_ORDER, NODE_KEY, LivenessSweep
from tickloom.operators.ordering import Ordering
from tickloom.operators.ranking import top_rows
from tickloom.operators.running import (
    RunningFunction,
    latest,
    previous_row,
    with_running_columns,
)

DEFAULT_CAPACITY = 10

_CHANGE, _HEARTBEAT = range(2)
_MIN_TICK = -(2**62)


def timeline_ordering(beats: DataFrame, num_rows: int | None = None) -> Ordering:
    """Return the ordering of each node's heartbeats and slot changes, balanced on the heartbeat distribution."""
    ordering = Ordering(NODE_KEY, (*HEARTBEAT_ORDER, "_side"), copies=True)
    return ordering.balanced_on(beats.withColumn("_side", lit(_HEARTBEAT)), num_rows)


def admit_heartbeats(
    beats: DataFrame,
    ordering: Ordering,
    capacity: int = DEFAULT_CAPACITY,
    sweep: LivenessSweep = LivenessSweep(),
    **extra_columns: RunningFunction,
) -> DataFrame:
    """Return each distinct heartbeat with its ``outcome``, its ``slot`` and the node it ``evicted``.

    The outcome is ``known``, ``registered``, ``replaced`` or ``rejected``. To resume from a stored
    registry, include each registered node's last heartbeat with its slot in a ``held_slot`` column.
    """
    assignment = slot_assignment(capacity)
    is_new_assignment = assignment["beat_id"] == col("beat_id")
    outcome = (
        when(assignment["slot"].isNull(), "rejected")
        .when(~is_new_assignment, "known")
        .when(assignment["evicted"].isNull(), "registered")
        .otherwise("replaced")
    )
    return with_slot_assignments(
        beats, ordering, [capacity], sweep, **extra_columns
    ).select(
        *beats.columns,
        *extra_columns,
        outcome.alias("outcome"),
        assignment["slot"].alias("slot"),
        when(is_new_assignment, assignment["evicted"]).alias("evicted"),
    )


def slot_assignment(capacity: int) -> Column:
    """Return a struct of the sender's ``slot`` (null if none), the ``beat_id`` that acquired it and the ``evicted`` node."""
    return col(f"_seat_{capacity}")


def with_slot_assignments(
    beats: DataFrame,
    ordering: Ordering,
    capacities: Sequence[int],
    sweep: LivenessSweep = LivenessSweep(),
    **extra_columns: RunningFunction,
) -> DataFrame:
    """Add a :func:`slot_assignment` column per capacity, plus the running ``extra_columns``, in one pass."""
    if min(capacities) < 1:
        raise ValueError("A registry has at least one slot")
    beats = beats.withColumn("_side", lit(_HEARTBEAT))
    admissions = _compute_admissions(
        _admission_candidates(beats, ordering, max(capacities), sweep), capacities
    )
    admitted_and_evicted_expr = "array(struct(node, slot, evicted), struct(evicted AS node, NULL AS slot, NULL AS evicted))"
    slot_changes = (
        admissions.selectExpr(
            "gateway",
            *HEARTBEAT_ORDER,
            "_capacity",
            f"inline({admitted_and_evicted_expr})",
        )
        .filter("node IS NOT NULL")
        .selectExpr(
            *NODE_KEY,
            *HEARTBEAT_ORDER,
            "_capacity",
            "struct(slot, beat_id, evicted) AS _seat",
            f"{_CHANGE} AS _side",
        )
    )
    timeline = beats.unionByName(slot_changes, allowMissingColumns=True)
    assignment_columns = {
        f"_seat_{capacity}": latest(expr(f"if(_capacity = {capacity}, _seat, NULL)"))
        for capacity in capacities
    }
    return (
        with_running_columns(timeline, ordering, **assignment_columns, **extra_columns)
        .filter(f"_side = {_HEARTBEAT}")
        .drop("_side", "_seat", "_capacity")
    )


def _admission_candidates(
    beats: DataFrame, ordering: Ordering, capacity: int, sweep: LivenessSweep
) -> DataFrame:
    """Return the first ``capacity`` senders per gateway and period, with each one's next expiry tick in ``dies``."""
    if "held_slot" not in beats.columns:
        beats = beats.withColumn("held_slot", lit(None).cast("int"))
    latest_first_window = Window.partitionBy(*NODE_KEY).orderBy(
        desc("period"), "held_slot"
    )
    renewed_before_expiry = lag("period").over(latest_first_window) < sweep.death()
    beats_with_period = beats.select(
        *NODE_KEY,
        *ordering.order,
        "held_slot",
        period_no("ts", sweep.period).alias("period"),
    )
    first_beats = (
        with_running_columns(
            beats_with_period, ordering, before=previous_row("period", "held_slot")
        )
        .filter("NOT before <=> struct(period, held_slot)")
        .withColumn("dies", when(renewed_before_expiry, None).otherwise(sweep.death()))
        .withColumn(
            "dies",
            F.min("dies").over(
                latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        # Nodes from the stored registry sort first and in slot order, so they get their previous slots back.
        .selectExpr(
            *NODE_KEY,
            "held_slot",
            "if(held_slot IS NULL, period, NULL) AS period",
            *HEARTBEAT_ORDER,
            "dies",
        )
    )
    return top_rows(first_beats, capacity, HEARTBEAT_ORDER, by=("gateway", "period"))


class _SlotRegistry:
    """Tracks the slot assignments of one gateway."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._occupants: list[str] = []
        self._deaths = np.full(capacity, _MIN_TICK)

    def winners(
        self, nodes: pa.DictionaryArray, periods: np.ndarray, expiry_ticks: np.ndarray
    ) -> Iterator[tuple]:
        """Process candidates in order and yield ``(row index, slot, evicted node)`` for each admission.

        Nothing changes until a slot is free or expired, or while all senders are registered with unchanged expiry.
        Both kinds of rows are skipped, so every iteration assigns a slot or renews an existing assignment.
        """
        node_codes = nodes.indices.to_numpy()
        node_names = nodes.dictionary
        slot_by_node = (
            pc.index_in(node_names, pa.array(self._occupants, node_names.type))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        row = 0
        while (row := max(row, periods.searchsorted(self._deaths.min()))) < len(
            node_codes
        ):
            slots = slot_by_node[node_codes[row:]]
            needs_update = (slots < 0) | (self._deaths[slots] != expiry_ticks[row:])
            if not needs_update.any():
                return
            row += needs_update.argmax()
            if slot_by_node[node_codes[row]] < 0:
                slot, evicted = self._seat(
                    node_names[node_codes[row]].as_py(), periods[row]
                )
                slot_by_node[slot_by_node == slot], slot_by_node[node_codes[row]] = (
                    -1,
                    slot,
                )
                yield row, slot, evicted
            self._deaths[slot_by_node[node_codes[row]]] = expiry_ticks[row]

    def _seat(self, node: str, period: int) -> tuple[int, str | None]:
        if len(self._occupants) < self.capacity:
            self._occupants.append(node)
            return len(self._occupants) - 1, None
        slot = int((self._deaths <= period).argmax())
        evicted, self._occupants[slot] = self._occupants[slot], node
        return slot, evicted


def _compute_admissions(candidates: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Return the heartbeats that acquire a slot. Rows are streamed; only the registries are kept in memory."""
    key_columns = [*NODE_KEY, *HEARTBEAT_ORDER]

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        registries = []
        for batch, starts in with_group_starts(batches, ["gateway"]):
            admissions = []
            periods = batch["period"].fill_null(_MIN_TICK).to_numpy()
            expiry_ticks = batch["dies"].to_numpy()
            for start, end in iter_group_ranges(starts):
                if starts[start]:
                    registries = [_SlotRegistry(capacity) for capacity in capacities]
                candidate_arrays = (
                    batch["node"][start:end].dictionary_encode(),
                    periods[start:end],
                    expiry_ticks[start:end],
                )
                for registry in registries:
                    admissions += [
                        (start + row, registry.capacity, *assignment)
                        for row, *assignment in registry.winners(*candidate_arrays)
                    ]
            if admissions:
                row_indices, capacity, slot, evicted = map(list, zip(*admissions))
                yield (
                    batch.select(key_columns)
                    .take(row_indices)
                    .append_column("_capacity", pa.array(capacity, pa.int32()))
                    .append_column("slot", pa.array(slot, pa.int32()))
                    .append_column("evicted", pa.array(evicted, batch["node"].type))
                )

    sorted_candidates = repartition_and_sort(
        candidates, ["gateway"], ["period", "held_slot", *HEARTBEAT_ORDER]
    )
    schema = extend_schema(
        candidates, key_columns, "_capacity int, slot int, evicted string"
    )
    return sorted_candidates.mapInArrow(assign_slots, schema)
