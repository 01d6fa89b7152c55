"""Tests for batch job outputs and rerun behavior. The malformed input files are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, substring_index

from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.inputs import at, read_table_rows, write_tables
from tickloom import jobs
from tickloom.analytics import calibration, coherence, sensors
from tickloom.jobs.sensors import read_feed
from tickloom.plans import sensors_sql, traffic_sql
from tickloom.sinks.journal import Entry, Journal
from tickloom.sources.access_csv import HEADER, read_history, read_lines
from tickloom.sources.tables import table_path


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def landed(tmp_path) -> Path:
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        f"{HEADER}\r\n1,7,\r\n1,7,\r\n\r\nguest,7,\r\n".encode()
    )
    return landing_dir


def traffic_inputs(tables_dir: str) -> dict[str, str]:
    return {
        "history": table_path(tables_dir, "access_log"),
        "visits": table_path(tables_dir, "page_visits"),
    }


def sensor_inputs(tables_dir: str) -> dict[str, str]:
    return {
        "messages": table_path(tables_dir, "sensor_messages"),
        "polls": table_path(tables_dir, "weather_polls"),
    }


def test_ingest_records_file_stats_quarantines_bad_lines_and_skips_loaded_files(
    spark, landed, output
):
    jobs.ingest_files(spark, lines=str(landed), output=output, raw=True)
    (landed / "b.csv").write_text(f"2,8,\n{HEADER}\n")
    snapshot = jobs.ingest_files(spark, lines=str(landed), output=output, raw=True)
    basename = substring_index("file_name", "/", -1)
    assert to_sorted_tuples(snapshot.read("accesses").select("user_id", "page")) == [
        (1, 7),
        (1, 7),
        (2, 8),
    ]
    assert to_sorted_tuples(
        snapshot.read("files").select(basename, "lines", "has_header")
    ) == [("a.csv", 5, True), ("b.csv", 2, False)]
    assert to_sorted_tuples(
        snapshot.read("quarantine").select(basename, "line_no", "raw_line", "reason")
    ) == [("a.csv", 5, "guest,7,\r", "user is not a 64-bit integer")]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = read_lines(session, str(tmp_path)).select("line_no", "raw_line")
    assert to_sorted_tuples(lines_df) == [
        (line_no, str(line_no)) for line_no in range(1, 3001)
    ]


def test_merge_recovers_from_failed_commit_without_rereading_history(
    spark, landed, output, tmp_path, monkeypatch
):
    history_path = table_path(
        write_tables(tmp_path / "tables", access_log=[(1, 7, None), (1, None, None)]),
        "access_log",
    )
    jobs.merge_counts(
        spark, history=history_path, lines=str(landed), output=output, raw=True
    )
    (landed / "b.csv").write_text("2,8,\n2,,\n")
    rerun_kwargs = {
        "history": str(tmp_path / "no longer there"),
        "lines": str(landed),
        "output": output,
        "raw": True,
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Entry, "commit", lambda entry: 1 / 0)
        jobs.merge_counts(spark, **rerun_kwargs)
    assert to_sorted_tuples(Journal(spark, output).read("counts")) == [
        (None, 1, 0, 1),
        (7, 1, 2, 3),
    ]
    for _ in range(2):
        assert to_sorted_tuples(
            jobs.merge_counts(spark, **rerun_kwargs).read("counts")
        ) == [(None, 1, 1, 2), (7, 1, 2, 3), (8, 0, 1, 1)]


def test_history_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "history.csv").write_text("Agent,PageURL,UserID\nx,/home,1\n")
    assert to_sorted_tuples(read_history(spark, str(tmp_path), infer_types=True)) == [
        (1, "/home")
    ]


def test_user_report_is_sorted_on_disk(spark, sample, output):
    jobs.report_users(spark, history=table_path(sample, "access_log"), output=output)
    files = sorted(Path(output).glob("entry-*/user_counts/*.parquet"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == to_sorted_tuples(
        run_sql(traffic_sql.USER_TOP_PAGE_COUNTS, sample)
    )


def test_backfill_overwrites_only_dates_in_input(spark, tmp_path, output):
    for name, seconds in {"both days": [2, 4002], "second day": [4002, 4003]}.items():
        visits = [(i, at(s), 7, at(s)) for i, s in enumerate(seconds)]
        tables_dir = write_tables(
            tmp_path / name, access_log=[(1, 7, None)], page_visits=visits
        )
        snapshot = jobs.backfill_differences(
            spark, output=output, **traffic_inputs(tables_dir)
        )
    differences = to_sorted_tuples(
        snapshot.read("differences").select("window_start", "difference")
    )
    assert differences == [(at(-4), 0), (at(0), 0), (at(3996), -1), (at(4000), -1)]


@pytest.mark.parametrize(
    "landed", [1800, 1900], ids=["between batches", "inside a batch"]
)
def test_rerun_completes_partial_update_log(spark, awkward, tmp_path, output, landed):
    partial_visits = [
        visit
        for visit in read_table_rows(awkward, "page_visits")
        if visit[3] < at(landed)
    ]
    partial_dir = write_tables(
        tmp_path / "earlier",
        access_log=read_table_rows(awkward, "access_log"),
        page_visits=partial_visits,
    )
    for tables_dir in (partial_dir, awkward, awkward):
        snapshot = jobs.log_window_updates(
            spark, output=output, **traffic_inputs(tables_dir)
        )
    assert_same_rows(
        snapshot.read("updates"), run_sql(traffic_sql.WINDOW_UPDATES, awkward)
    )


def test_invalid_sensor_messages_are_quarantined(spark, awkward, output):
    snapshot = jobs.extract_readings(
        spark, messages=table_path(awkward, "sensor_messages"), output=output
    )
    kind_counts = to_sorted_tuples(run_sql(sensors_sql.PAYLOAD_KINDS, awkward))
    expected = [
        (site, kind, count)
        for site, kind, count, _ in kind_counts
        if kind not in ("reading", "no_temperature")
    ]
    assert_same_rows(
        snapshot.read("quarantine").groupBy("site", "kind").count(), expected
    )
    input_messages = {
        (message[0], message[4])
        for message in read_table_rows(awkward, "sensor_messages")
    }
    assert (
        set(to_sorted_tuples(snapshot.read("quarantine").select("msg_id", "payload")))
        <= input_messages
    )


def test_coherence_rerun_overwrites_both_outputs(spark, awkward, tmp_path, output):
    jobs.backfill_coherence(spark, output=output, **sensor_inputs(awkward))
    single_poll_dir = write_tables(
        tmp_path / "tables", weather_polls=[(1, "s", at(0), {"tempk": 280.0})]
    )
    snapshot = jobs.backfill_coherence(
        spark, output=output, **sensor_inputs(single_poll_dir)
    )
    assert (snapshot.read("alarms").count(), snapshot.read("passed").count()) == (1, 0)


def test_applying_saved_calibration_reproduces_rmse(spark, sample, output):
    calibration_df = jobs.calibrate_sites(
        spark, output=output, **sensor_inputs(sample)
    ).read("lines")
    pairs_df = coherence.pair_polls_with_readings(
        read_feed(spark, **sensor_inputs(sample))
    )
    rmse = expr("sqrt(avg(pow(calibrated - observed, 2)))")
    errors_df = (
        calibration.apply_calibration(pairs_df, calibration_df)
        .groupBy("site")
        .agg(rmse)
    )
    fitted_df = calibration_df.filter("rmse IS NOT NULL").select("site", "rmse")
    assert_same_rows(errors_df.join(fitted_df, "site", "left_semi"), fitted_df)


def test_exact_fit_has_zero_rmse_and_constant_sensor_has_null_fit(
    spark, tmp_path, output
):
    readings = [
        ("exact", 280.1),
        ("exact", 280.7),
        ("exact", 283.5),
        *[("stuck", 280.0)] * 3,
    ]
    messages = [
        (i, s, "sensors", at(i), f'{{"fields":{{"temperature":{k}}}}}', at(i))
        for i, (s, k) in enumerate(readings)
    ]
    polls = [
        (i, readings[i][0], at(i), {"tempk": k})
        for i, k in enumerate([281.1, 281.4, 844.3 / 3 + 1, 1, 2, 3])
    ]
    tables_dir = write_tables(
        tmp_path / "tables", sensor_messages=messages, weather_polls=polls
    )
    calibration_df = jobs.calibrate_sites(
        spark, output=output, **sensor_inputs(tables_dir)
    ).read("lines")
    assert_same_rows(
        calibration_df, [("exact", 3, 1.0, 1.0, 0.0), ("stuck", 3, None, None, None)]
    )


def test_learned_thresholds_are_valid_messages(spark, sample, output):
    snapshot = jobs.learn_thresholds(spark, output=output, **sensor_inputs(sample))
    parsed_thresholds = to_sorted_tuples(
        sensors.thresholds(snapshot.read("messages")).select("site", "k")
    )
    assert parsed_thresholds and parsed_thresholds == to_sorted_tuples(
        snapshot.read("thresholds").select("site", "k")
    )
