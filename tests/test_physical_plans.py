"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tickloom.operators.ordering import SLICE_ROWS_SETTING, Ordering
from tickloom.operators.running import row_index, with_running_columns
from tickloom.plans import mailbox, mesh, records, sensors, series, traffic


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        traffic.all_page_sliding_counts,
        records.keyed_count_sums,
        mailbox.throttle_waits,
        sensors.moving_average,
        sensors.alarm_episodes,
        sensors.sensor_deviation,
        sensors.threshold_backtest,
        mesh.node_liveness,
        mesh.node_availability,
        series.smooth_once,
    ],
    ids=lambda query: query.__name__,
)
def test_unskewed_keys_use_one_shuffle_and_no_python_udfs_or_joins(
    query, spark, sample, explained
):
    operators = extract_operators(explained(query(spark, sample)))
    assert operators.count("Exchange") == 1
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Pandas|Join|Cartesian", name)
    ]


def test_scans_push_down_filters_prune_columns_and_parse_payloads_once(
    spark, sample, explained
):
    plan = explained(sensors.moving_average(spark, sample))
    assert "EqualTo(topic,sensors)" in plan and "landed_at" not in plan
    assert plan.count("parseJson") == 1
    assert "payload:struct<tempk:double>" in explained(
        sensors.sample_latest_observation(spark, sample)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample, explained):
    assert "TakeOrderedAndProject" in extract_operators(
        explained(traffic.top_pages(spark, sample))
    )
    assert "row_number(), 5, Partial" in explained(
        traffic.window_top_pages(spark, sample)
    )


def test_global_ordering_shuffles_only_slice_aggregates_to_single_partition(
    slicing_spark, sample, explained
):
    sums_df = records.global_count_sums(slicing_spark, sample)
    plan = explained(sums_df)
    assert plan.count("SinglePartition") == 1 and plan.index(
        "partial_sum"
    ) < plan.index("SinglePartition")
    assert "from_json" not in plan
    sums_df.collect()
    assert "ReusedExchange" in extract_operators(explained(sums_df))


def test_sliced_keys_scan_input_once_and_reuse_exchange(
    slicing_spark, sample, explained
):
    averages_df = sensors.moving_average(slicing_spark, sample)
    averages_df.collect()
    final_plan = explained(averages_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_row_index_scales_to_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 10)
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    df = session.range(200_000)
    ordering = Ordering((), ("id",)).balanced_on(df)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(ordering.cuts.positions) > 16_000
    assert (
        with_running_columns(df, ordering, index=row_index())
        .where("index = id")
        .count()
        == 200_000
    )
