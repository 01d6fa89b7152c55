"""Tests for the CLI and the console preview sink."""

import pytest

from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.inputs import Inbox, at, write_tables
from tickloom import cli
from tickloom.plans import traffic_sql
from tickloom.sinks.console import preview
from tickloom.sinks.journal import Journal
from tickloom.sources.tables import read_stream, table_path


@pytest.mark.parametrize(
    "command", [*cli.BATCH_JOBS, *cli.STREAM_JOBS, "query", "show"]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"tickloom {command}" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, sample, tmp_path):
    cli.main(
        ["query", "top_pages", "--tables", sample, "--output", str(tmp_path / "top")],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top")),
        run_sql(traffic_sql.TOP_PAGES, sample),
    )


def test_batch_job_accepts_cli_options(spark, awkward, tmp_path, capsys):
    points_path = table_path(awkward, "series_points")
    cli.main(
        [
            "smooth",
            "--points",
            points_path,
            "--output",
            str(tmp_path),
            "--steps-per-round=3",
            "--max-rounds=2",
        ],
        spark,
    )
    assert (
        Journal(spark, str(tmp_path))
        .read("rounds")
        .selectExpr("max(round_no)")
        .first()[0]
        == 2
    )
    cli.main(["show", str(tmp_path)], spark)
    assert capsys.readouterr().out.split() == [
        "points",
        "rounds",
        "set_aside",
        "unconverged",
    ]


def test_stream_job_accepts_cli_options_and_show_does_not_truncate(
    spark, tmp_path, capsys
):
    source = Inbox(tmp_path, "heartbeats")
    output = str(tmp_path / "out")
    node = "a long address " * 5
    source.land(
        [(1, "g", node, "g", at(1), at(1)), (2, "g", "other", "g", at(9), at(9))]
    )
    options = [
        "--heartbeats",
        source.path,
        "--output",
        output,
        "--period=10",
        "--capacity=1",
        "--until=finished",
    ]
    cli.main(["gateway-monitor", *options], spark)
    assert to_sorted_tuples(
        Journal(spark, output).read("live").select("tick", "node")
    ) == [(at(10), node)]
    cli.main(["show", output, "live"], spark)
    assert node in capsys.readouterr().out


def test_watch_prints_updated_windows_per_micro_batch(spark, tmp_path, capsys):
    history_path = table_path(
        write_tables(tmp_path / "tables", access_log=[(1, 7, None)]), "access_log"
    )
    source = Inbox(tmp_path, "page_visits")
    output = str(tmp_path / "out")
    for visit_id in (1, 2):
        source.land([(visit_id, at(3), 7, at(3))])
    options = [
        "--history",
        history_path,
        "--visits",
        source.path,
        "--output",
        output,
        "--until=drained",
    ]
    cli.main(
        ["traffic-monitor", *options, "--max-files=1", "--watch", "windows"], spark
    )

    def read_printed_counts() -> list[str]:
        return [
            line.split("|")[5].strip()
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|7")
        ]

    assert read_printed_counts() == ["1", "1", "2", "2"]
    cli.main(["show", output, "windows"], spark)
    assert read_printed_counts() == ["2", "2"]


def test_preview_supports_streaming_dataframes(spark, tmp_path):
    source = Inbox(tmp_path, "page_visits")
    source.land([(1, at(0), 7, at(0)), (2, at(1), 7, at(1))])
    query = preview(
        read_stream(spark, source.path, "page_visits").groupBy("page").count()
    )
    try:
        query.processAllAvailable()
        assert (
            sum(progress.sink.numOutputRows for progress in query.recentProgress) == 1
        )
    finally:
        query.stop()
