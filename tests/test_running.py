"""Tests for orderings and for window functions over skewed keys split into slices."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.inputs import at, create_df
from tickloom.operators import running
from tickloom.operators.count_windows import sum_count_windows, window_progress
from tickloom.operators.ordering import Ordering
from tickloom.operators.ticks import explode_range

SCHEMA = "id bigint, key string, ts timestamp, value bigint"


def generate_skewed_events() -> list[tuple]:
    """Generate events with a hot key, a hot null key, a hot timestamp and long runs of null values."""
    rng = random.Random(1)
    times = [rng.choice([50, rng.randrange(100)]) for _ in range(600)]
    return [
        (
            i,
            rng.choice(["busy", "busy", None, f"k{i % 40}"]),
            at(t),
            i % 17 if t < 25 or i % 23 == 0 else None,
        )
        for i, t in enumerate(times)
    ]


@pytest.mark.parametrize("by", [("key",), ()], ids=["per_key", "whole_table"])
def test_running_columns_match_reference_loop(either_spark, by):
    def get_group_key(row):
        return str(row[1]) if by else ""

    expected = []
    for _, group_rows in groupby(
        sorted(
            generate_skewed_events(),
            key=lambda row: (get_group_key(row), row[2], row[0]),
        ),
        get_group_key,
    ):
        ids, _, _, values = zip(*group_rows)
        for i, row_id in enumerate(ids):
            preceding, following = (
                [v for v in frame if v is not None]
                for frame in (values[: i + 1], values[i:])
            )
            previous_row, next_row = (
                {"value": values[j]} if 0 <= j < len(ids) else None
                for j in (i - 1, i + 1)
            )
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append(
                (
                    row_id,
                    i,
                    sum(preceding),
                    max(preceding, default=None),
                    *nearest,
                    previous_row,
                    next_row,
                    preceding[-4:],
                )
            )

    result_df = running.with_running_columns(
        create_df(either_spark, SCHEMA, generate_skewed_events()),
        Ordering(by, ("ts", "id")),
        index=running.row_index(),
        total=running.running_sum(zeroifnull("value")),
        high=running.running_max("value"),
        last=running.latest("value"),
        coming=running.next_non_null("value"),
        before=running.previous_row("value"),
        after=running.next_row("value"),
        recent=running.last_n_values("value", 4),
    )
    assert_same_rows(result_df.drop("key", "ts", "value"), expected)


def test_hot_key_with_identical_timestamps_is_split(spark):
    df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key", "timestamp_seconds(0) AS ts"
    )
    ordering = Ordering(("key",), ("ts", "id")).balanced_on(df)
    group_sizes_df = ordering.arrange(df).groupBy(*ordering.group).count()
    assert len(ordering.cuts.key_hashes) == 1
    assert group_sizes_df.agg(F.max("count")).first()[0] < 45_000


def test_heavily_duplicated_row_is_detected_and_deduplicated(spark):
    df = (
        spark.range(300_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS id")
        .selectExpr("id", "id % 1000 AS key")
    )
    ordering = Ordering(("key",), ("id",), copies=True).balanced_on(df)
    assert ordering.cuts.flooded and not ordering.splits_keys
    assert (
        running.with_running_columns(df, ordering, index=running.row_index()).count()
        == 200_001
    )


def test_evenly_distributed_keys_are_not_split(spark):
    df = spark.range(900_000).selectExpr("id", "id % 1000 AS key")
    assert not Ordering(("key",), ("id",)).balanced_on(df).splits_keys


def test_slice_boundaries_from_other_data_do_not_change_results(slicing_spark):
    df = create_df(slicing_spark, SCHEMA, generate_skewed_events())
    ordering = Ordering(("key",), ("ts", "id"))
    subset_ordering = ordering.balanced_on(df.filter("id < 90"))
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY ts, id) - 1 AS index"
    )
    assert subset_ordering.splits_keys
    assert_same_rows(
        running.with_running_columns(df, subset_ordering, index=running.row_index()),
        expected_df,
    )


def test_attach_joins_each_row_once(either_spark):
    df = create_df(either_spark, SCHEMA, generate_skewed_events())
    joined_df = (
        Ordering(("key",), ("ts", "id"))
        .balanced_on(df)
        .attach(df, df.groupBy("key").count())
    )
    assert_same_rows(joined_df, df.selectExpr("*", "count(*) OVER (PARTITION BY key)"))


@pytest.mark.parametrize(
    ("update_side", "at_equal_time"),
    [(0, 7), (2, 5)],
    ids=["at_or_before", "strictly_before"],
)
def test_as_of_join_breaks_timestamp_ties_by_side(
    either_spark, update_side, at_equal_time
):
    schema = "key string, ts timestamp, side int"
    probes_df = create_df(
        either_spark,
        schema,
        [("other", at(50), 1), *(("k", at(second), 1) for second in range(60))],
    )
    updates_df = create_df(
        either_spark,
        f"{schema}, k int",
        [("k", at(9.5), update_side, 5), ("k", at(40), update_side, 7)],
    )
    joined_df = running.as_of_join(
        probes_df, updates_df, Ordering(("key",), ("ts", "side")), "update"
    ).select("key", "ts", "update.k")
    assert [k for *_, k in to_sorted_tuples(joined_df)] == [
        *[None] * 10,
        *[5] * 30,
        at_equal_time,
        *[7] * 19,
        None,
    ]


def test_running_columns_reject_existing_column_name(spark):
    with pytest.raises(ValueError, match="value"):
        running.with_running_columns(
            create_df(spark, SCHEMA, []),
            Ordering((), ("id",)),
            value=running.row_index(),
        )


def test_count_windows_resume_from_previous_progress(either_spark):
    ordering = Ordering((), ("id",))
    first_df = sum_count_windows(either_spark.range(1, 26), "id", ordering, 10)
    progress_df = window_progress(first_df, (), 10)
    second_df = sum_count_windows(
        either_spark.range(26, 31), "id", ordering, 10, progress_df
    )
    third_df = sum_count_windows(
        either_spark.range(31, 33),
        "id",
        ordering,
        10,
        window_progress(second_df, (), 10),
    )
    completed = [
        to_sorted_tuples(df.filter("completed").select("window_no", "total"))
        for df in (first_df, second_df, third_df)
    ]
    assert completed == [[(0, 55), (1, 155)], [(2, 255)], []]
    assert to_sorted_tuples(progress_df) == [(25, 115)]


def test_explode_range_handles_empty_and_long_ranges(spark):
    ranges_df = create_df(
        spark, "low bigint, high bigint", [(3, 2), (5, 5), (None, 1), (-1, 9999)]
    )
    exploded_df = explode_range(ranges_df, "n", col("low"), col("high")).select(
        "low", "n"
    )
    assert_same_rows(exploded_df, [(5, 5), *((-1, n) for n in range(-1, 10_000))])
