"""Apply the :mod:`throttle state machine <tickloom.operators.gate>` per key to a DataFrame of events.

Each decision depends on the previous one, but hot keys are still processed in parallel. Every slice
builds a transition table that maps each possible entry state to its exit state. Chaining these small
tables gives the actual entry state of every slice, and the slices are then replayed independently.

Very large limits would make the transition tables bigger than a slice, but such a throttle rarely
changes mode. Its slices are summarised by event counts and skipped arithmetically. Events are only
replayed in order where the mode may change, a few slices per task. No stage holds more than one Arrow
batch in memory.
"""

import math
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from tickloom.operators.gate import (
    COUNTED,
    PASS,
    SETTING,
    ThrottleState,
    EventSummary,
    EventTrace,
    enumerate_states,
)
from tickloom.operators.grouped import (
    iter_group_batches,
    iter_group_ranges,
    extend_schema,
    repartition_and_sort,
    with_group_starts,
)
from tickloom.operators.ordering import SLICE_COLUMN, Ordering
from tickloom.session import materialize, release

STATE_TYPE = (
    f"struct<{', '.join(f'{field}: bigint' for field in ThrottleState._fields)}>"
)

_ARROW_STATE_TYPE = pa.struct([(field, pa.int64()) for field in ThrottleState._fields])
_MAX_TABULATED_STATES = 65_536

StateSpaces = dict[int, tuple[list[tuple[int, int]], int]]
"""Maps the hash of each key that uses transition tables to its ``enumerate_states`` arguments."""


def limits_setting(pass_limit: Column | str, hold_limit: Column | str) -> Column:
    """Build the ``setting`` struct for an event that updates the limits without resetting the count."""
    return struct(pass_limit, hold_limit, lit(0), lit(0)).cast(STATE_TYPE)


def apply_throttle(
    events_df: DataFrame, ordering: Ordering, initial: ThrottleState = ThrottleState()
) -> DataFrame:
    """Add an ``action`` column to each event: ``PASS``, ``HOLD`` or ``RELEASE``.

    ``events_df`` must have a ``kind`` column (``EXEMPT``, ``COUNTED`` or ``SETTING``) and, for
    ``SETTING`` events, a ``setting`` of ``STATE_TYPE``. Also adds ``gate``, the throttle state after
    the event, which is null on most rows but always set on the last row of each key.
    """
    ordering = ordering.balanced_on(events_df)
    columns = events_df.columns
    slice_key = (*ordering.by, SLICE_COLUMN)
    sliced_df = ordering.with_slice(events_df).withColumn("_is_event", lit(True))
    if ordering.splits_keys:
        split_df = sliced_df.filter(ordering.is_split()).withColumn(
            "_hash", ordering.key_hash()
        )
        for entry_states_df in _entry_states(split_df, ordering, initial):
            entry_states_df = entry_states_df.withColumns(
                {"kind": lit(SETTING), "_is_event": lit(False)}
            )
            sliced_df = sliced_df.unionByName(entry_states_df, allowMissingColumns=True)

    def replay_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial
        for batch, group_starts in with_group_starts(batches, slice_key):
            trace = _build_trace(batch)
            actions = np.full(len(batch), PASS, np.int8)
            states = [None] * len(batch)
            for start, end in iter_group_ranges(group_starts):
                state = states[end - 1] = trace.run(
                    initial if group_starts[start] else state, start, end, actions
                )
            output_batch = batch.select(columns).append_column(
                "action", pa.array(actions)
            )
            yield output_batch.append_column(
                "gate", pa.array(states, _ARROW_STATE_TYPE)
            ).filter(batch["_is_event"])

    schema = extend_schema(sliced_df, columns, f"action tinyint, gate {STATE_TYPE}")
    return repartition_and_sort(sliced_df, slice_key, ordering.order).mapInArrow(
        replay_events, schema
    )


def _build_trace(batch: pa.RecordBatch) -> EventTrace:
    return EventTrace(
        batch["kind"].to_numpy(),
        [
            ThrottleState(**setting)
            for setting in batch["setting"].drop_null().to_pylist()
        ],
    )


def _entry_states(
    split_df: DataFrame, ordering: Ordering, initial: ThrottleState
) -> Iterator[DataFrame]:
    """Yield DataFrames whose ``setting`` column holds the entry state of each slice of a split key."""
    state_spaces = _small_state_spaces(split_df, ordering, initial)
    is_tabulated = (
        expr(f"_hash IN ({', '.join(f'{key_hash}L' for key_hash in state_spaces)})")
        if state_spaces
        else lit(False)
    )
    if state_spaces:
        yield _chain_transition_tables(
            _build_transition_tables(
                split_df.filter(is_tabulated), ordering, state_spaces
            ),
            ordering,
            state_spaces,
            initial,
        )
    if len(state_spaces) < len(ordering.cuts.key_hashes):
        yield _propagate_states(split_df.filter(~is_tabulated), ordering, initial)


def _small_state_spaces(
    split_df: DataFrame, ordering: Ordering, initial: ThrottleState
) -> StateSpaces:
    """Return the state spaces that are small enough to tabulate, with no more states than a slice has rows."""
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash in ordering.cuts.key_hashes)
    initial_df = split_df.sparkSession.sql(
        f"SELECT explode(array({hashes_sql})), CAST({tuple(initial)} AS {STATE_TYPE})"
    )
    limits_df = (
        split_df.filter("setting IS NOT NULL")
        .select("_hash", "setting")
        .union(initial_df)
        .groupBy("_hash", "setting.pass_limit", "setting.hold_limit")
        .agg(expr("max(greatest(setting.pass_limit, setting.passed)) AS most"))
    )
    state_count_sql = (
        "sum(double(greatest(hold_limit, 2))) + count(*) * double(max(most))"
    )
    state_counts_df = limits_df.groupBy("_hash").agg(
        expr(f"{state_count_sql} AS states")
    )
    eligible_df = state_counts_df.filter(
        col("states") <= min(ordering.cuts.slice_rows, _MAX_TABULATED_STATES)
    )
    sorted_limits = sort_array(collect_list(struct("pass_limit", "hold_limit")))
    rows = (
        limits_df.join(eligible_df, "_hash")
        .groupBy("_hash")
        .agg(sorted_limits, F.max("most"))
        .collect()
    )
    return {
        key_hash: (list(map(tuple, limit_pairs)), max_passed)
        for key_hash, limit_pairs, max_passed in rows
    }


def _build_transition_tables(
    split_df: DataFrame, ordering: Ordering, state_spaces: StateSpaces
) -> DataFrame:
    """Build an ``exits`` array per slice that maps each entry state index to its exit state index."""
    slice_key = ordering.group
    key_cols = [*ordering.group, "_hash"]

    def tabulate_transitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_batches in iter_group_batches(batches, slice_key):
            first_batch = next(slice_batches)
            state_to_index = {
                state: i
                for i, state in enumerate(
                    enumerate_states(*state_spaces[first_batch["_hash"][0].as_py()])
                )
            }
            entries_by_state = {state: [i] for state, i in state_to_index.items()}
            for batch in chain([first_batch], slice_batches):
                entries_by_state = _build_trace(batch).run_all(
                    entries_by_state, 0, len(batch)
                )
            exit_indices = np.empty(len(state_to_index), np.int32)
            for state, entry_indices in entries_by_state.items():
                exit_indices[entry_indices] = state_to_index[state]
            yield first_batch.select(key_cols)[:1].append_column(
                "exits", pa.array([exit_indices])
            )

    sorted_df = repartition_and_sort(split_df, slice_key, ordering.order).select(
        *key_cols, "kind", "setting"
    )
    return sorted_df.mapInArrow(
        tabulate_transitions, extend_schema(split_df, key_cols, "exits array<int>")
    )


def _chain_transition_tables(
    tables: DataFrame,
    ordering: Ordering,
    state_spaces: StateSpaces,
    initial: ThrottleState,
) -> DataFrame:
    by, slice_key = ordering.by, list(ordering.group)

    def resolve_entry_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state_idx, states = 0, []
        for batch, group_starts in with_group_starts(batches, by):
            entry_states = []
            for i, is_new_key in enumerate(group_starts):
                if is_new_key:
                    states = enumerate_states(*state_spaces[batch["_hash"][i].as_py()])
                    state_idx = states.index(initial)
                entry_states.append(None if is_new_key else states[state_idx])
                state_idx = batch["exits"][i][state_idx].as_py()
            yield batch.select(slice_key).append_column(
                "setting", pa.array(entry_states, _ARROW_STATE_TYPE)
            )

    schema = extend_schema(tables, slice_key, f"setting {STATE_TYPE}")
    return (
        repartition_and_sort(tables, by, [SLICE_COLUMN])
        .mapInArrow(resolve_entry_states, schema)
        .filter("setting IS NOT NULL")
    )


def _propagate_states(
    split_df: DataFrame, ordering: Ordering, initial: ThrottleState
) -> DataFrame:
    """Compute entry states by advancing each key's state through its slice summaries on the driver.

    Collecting the summaries is safe because an ordering has a bounded number of slices. Where a
    summary is insufficient, a task replays a *leg*, a range of consecutive slices. The leg length is the
    square root of the key's slice count, which bounds both the work per task and the number of iterations.
    """
    keyed = split_df.withColumn("_key", to_json(struct("_hash", *ordering.by)))
    summaries_df = materialize(_summarize_slices(keyed, ordering))
    packed = None
    pending_slices = defaultdict(deque)
    for key, slice_id, *summary_values in (
        summaries_df.select("_key", SLICE_COLUMN, *EventSummary._fields)
        .orderBy(SLICE_COLUMN)
        .collect()
    ):
        pending_slices[key].append((slice_id, EventSummary(*summary_values)))
    leg_lengths = {
        key: math.isqrt(len(slices)) for key, slices in pending_slices.items()
    }
    states = dict.fromkeys(pending_slices, initial)
    entry_rows = []

    def advance_slice(key: str, state: ThrottleState) -> None:
        pending_slices[key].popleft()
        states[key] = state
        entry_rows.append(
            {"_key": key, SLICE_COLUMN: pending_slices[key][0][0], "setting": state}
        )

    while True:
        legs = {}
        for key, slices in pending_slices.items():
            while len(slices) > 1 and (state := slices[0][1].skip(states[key])):
                advance_slice(key, state)
            if len(slices) > 1:
                legs[key] = states[key], range(
                    slices[0][0], slices[min(leg_lengths[key], len(slices) - 1)][0]
                )
        if not legs:
            break
        packed = packed or materialize(_pack_event_kinds(keyed, ordering))
        for key, _, state in sorted(_walk_legs(packed, legs).collect()):
            advance_slice(key, ThrottleState(*state))
    if packed:
        release(packed)
    schema = pa.schema(
        {"_key": pa.string(), SLICE_COLUMN: pa.int32(), "setting": _ARROW_STATE_TYPE}
    )
    entry_states_df = split_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(entry_rows, schema)
    )
    return summaries_df.join(entry_states_df, ["_key", SLICE_COLUMN]).select(
        *ordering.group, "setting"
    )


def _summarize_slices(keyed: DataFrame, ordering: Ordering) -> DataFrame:
    return keyed.groupBy("_key", *ordering.group).agg(
        expr(f"count_if(kind != {SETTING}) AS messages"),
        expr(f"count_if(kind = {COUNTED}) AS counted"),
        expr(
            "min(if(setting.passed + setting.held > 0, -1, setting.pass_limit)) AS headroom"
        ),
        max_by("setting", when(isnotnull("setting"), struct(*ordering.order))).alias(
            "last_setting"
        ),
    )


def _pack_event_kinds(keyed: DataFrame, ordering: Ordering) -> DataFrame:
    """Pack each slice into one numbered row per batch, with compressed event ``kinds`` and setting ``changes``."""
    key_cols = ["_key", SLICE_COLUMN]

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_batches in iter_group_batches(batches, key_cols):
            for batch_idx, batch in enumerate(slice_batches):
                changes = batch["setting"].drop_null()
                yield (
                    batch.select(key_cols)[:1]
                    .append_column("piece", pa.array([batch_idx], pa.int32()))
                    .append_column(
                        "kinds",
                        pa.array(
                            [zlib.compress(batch["kind"].to_numpy().astype(np.int8))]
                        ),
                    )
                    .append_column(
                        "changes", pa.ListArray.from_arrays([0, len(changes)], changes)
                    )
                )

    sorted_df = repartition_and_sort(keyed, key_cols, ordering.order).select(
        *key_cols, "kind", "setting"
    )
    return sorted_df.mapInArrow(
        pack_batches,
        extend_schema(
            keyed, key_cols, f"piece int, kinds binary, changes array<{STATE_TYPE}>"
        ),
    )


def _walk_legs(
    packed: DataFrame, legs: dict[str, tuple[ThrottleState, range]]
) -> DataFrame:
    """Replay the requested slices and return the exit state of each in the ``gate`` column.

    ``legs`` maps each key to its entry state and the range of slices to replay.
    """

    def replay_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {key: state for key, (state, _) in legs.items()}
        for slice_batches in iter_group_batches(batches, ["_key", SLICE_COLUMN]):
            first_batch = next(slice_batches)
            key = first_batch["_key"][0].as_py()
            if key in legs and first_batch[SLICE_COLUMN][0].as_py() in legs[key][1]:
                for packed_row in (
                    row
                    for batch in chain([first_batch], slice_batches)
                    for row in batch.to_pylist()
                ):
                    kinds = np.frombuffer(zlib.decompress(packed_row["kinds"]), np.int8)
                    trace = EventTrace(
                        kinds,
                        [ThrottleState(**setting) for setting in packed_row["changes"]],
                    )
                    states[key] = trace.run(states[key], 0, len(kinds))
                yield first_batch.select(["_key", SLICE_COLUMN])[:1].append_column(
                    "gate", pa.array([states[key]], _ARROW_STATE_TYPE)
                )

    slice_ids_sql = ", ".join(
        str(slice_id) for _, slices in legs.values() for slice_id in slices
    )
    selected_df = repartition_and_sort(
        packed.filter(f"{SLICE_COLUMN} IN ({slice_ids_sql})"),
        ["_key"],
        [SLICE_COLUMN, "piece"],
    )
    return selected_df.mapInArrow(
        replay_slices,
        extend_schema(packed, ["_key", SLICE_COLUMN], f"gate {STATE_TYPE}"),
    )
