"""Tests for grouping a stream of Arrow record batches across arbitrary batch boundaries."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows
from tickloom.operators.grouped import iter_group_batches, map_groups, extend_schema

KEYS = st.lists(st.tuples(st.sampled_from([None, "", "a"]), st.sampled_from([None, 0])))


@settings(database=None, deadline=None, derandomize=True)
@given(KEYS, st.lists(st.integers(0, 20)))
def test_group_sizes_are_independent_of_batch_boundaries(keys, split_points):
    schema = pa.schema({"name": pa.string(), "number": pa.int64()})
    batch = pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, key)) for key in keys], schema
    )
    bounds = [0, *sorted(min(point, len(keys)) for point in split_points), len(keys)]
    groups = iter_group_batches(
        (batch[start:end] for start, end in pairwise(bounds)), schema.names
    )
    assert [sum(map(len, batches)) for batches in groups] == [
        len(list(group)) for _, group in groupby(keys)
    ]


def test_map_groups_passes_complete_groups_across_batches(slicing_spark):
    def count_group_rows(table: pa.Table, bounds: np.ndarray):
        yield table.select(["key"]).take(bounds[:-1]).append_column(
            "count", pa.array(np.diff(bounds))
        )

    df = slicing_spark.range(900).selectExpr("nullif(int(sqrt(id)), 20) AS key", "id")
    counts_df = map_groups(
        df,
        ["key"],
        ["id"],
        count_group_rows,
        extend_schema(df, ["key"], "count bigint"),
    )
    assert_same_rows(counts_df, df.groupBy("key").count())
