"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from tickloom import jobs, plans, streaming
from tickloom.functions.clock import to_interval_string
from tickloom.session import build_session
from tickloom.sinks.console import preview
from tickloom.sinks.journal import Journal
from tickloom.streaming.job import StreamJob

STREAM_JOBS = {
    "traffic-reports": streaming.TrafficReports,
    "traffic-monitor": streaming.TrafficMonitor,
    "traffic-load-test": streaming.TrafficLoadTest,
    "final-windows": streaming.FinalWindows,
    "running-top-pages": streaming.RunningTopPages,
    "popular-pages": streaming.PopularPages,
    "global-sums": streaming.GlobalSumForwarder,
    "keyed-sums": streaming.KeyedSumForwarder,
    "archive-topic": streaming.TopicArchive,
    "throttle": streaming.MailboxThrottle,
    "route-messages": streaming.MessageRouter,
    "coherence-monitor": streaming.CoherenceMonitor,
    "shared-threshold-monitor": streaming.SharedThresholdMonitor,
    "moving-average": streaming.OrderedMovingAverage,
    "site-state": streaming.SiteState,
    "ingest-heartbeats": streaming.HeartbeatIngest,
    "upsert-registry": streaming.RegistryUpsert,
    "parent-changes": streaming.ParentChangeFeed,
    "parent-history": streaming.ParentHistory,
    "gateway-monitor": streaming.GatewayMonitor,
    "missing-nodes": streaming.MissingNodeMonitor,
    "live-topology": streaming.TopologyPublisher,
    "wall-clock-monitor": streaming.WallClockMonitor,
}

BATCH_JOBS = {
    "ingest-access-files": jobs.ingest_files,
    "merge-access-counts": jobs.merge_counts,
    "report-users": jobs.report_users,
    "backfill-differences": jobs.backfill_differences,
    "log-window-updates": jobs.log_window_updates,
    "summarize-audiences": jobs.summarize_audiences,
    "forecast-visits": jobs.forecast_visits,
    "send-keyed-sums": jobs.send_keyed_sums,
    "extract-readings": jobs.extract_readings,
    "backfill-coherence": jobs.backfill_coherence,
    "calibrate-sites": jobs.calibrate_sites,
    "learn-thresholds": jobs.learn_thresholds,
    "score-death-risk": jobs.score_death_risk,
    "smooth": jobs.smooth_until_converged,
}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    tuple[str, ...]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Event, sensor and heartbeat analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of the standard tables."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(plans.all_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query_parser.add_argument("--tables", required=True)
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )

    show_parser = subparsers.add_parser(
        "show", help="List the tables in a job's output, or show the first rows of one."
    )
    show_parser.add_argument("output")
    show_parser.add_argument("table", nargs="?")

    for name, job in BATCH_JOBS.items():
        _add_job_parser(subparsers, name, job)
    for name, job in STREAM_JOBS.items():
        job_parser = _add_job_parser(subparsers, name, job)
        job_parser.add_argument(
            "--every",
            **_ARGPARSE_KWARGS_BY_TYPE[timedelta],
            help="the least time between batches",
        )
        job_parser.add_argument(
            "--until",
            choices=("stopped", "drained", "finished"),
            default="stopped",
            help="run until stopped (default); until all that has arrived is processed; or also end the input then",
        )
    return parser


def _add_job_parser(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY and not inspect.isroutine(
            parameter.default
        ):
            kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}))
            if parameter.default is parameter.empty:
                kwargs.update(required=True)
            else:
                kwargs.update(default=parameter.default, help="default: %(default)s")
            job_parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    return job_parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session(f"tickloom {command}")
    if command == "query":
        _run_query(spark, **options)
    elif command == "show":
        _show_output(spark, **options)
    elif command in BATCH_JOBS:
        BATCH_JOBS[command](spark, **options)
    else:
        until = options.pop("until")
        trigger_interval = options.pop("every")
        _run_stream(STREAM_JOBS[command](spark, **options), until, trigger_interval)


def _run_query(spark: SparkSession, name: str, tables: str, output: str | None) -> None:
    result = plans.all_queries()[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        preview(result)


def _show_output(spark: SparkSession, output: str, table: str | None) -> None:
    snapshot = Journal(spark, output).snapshot()
    if table:
        preview(snapshot.read(table))
    else:
        print("\n".join(sorted(snapshot.tables)))


def _run_stream(job: StreamJob, until: str, trigger_interval: timedelta | None) -> None:
    if until == "stopped":
        job.start(
            **(
                {"processingTime": to_interval_string(trigger_interval)}
                if trigger_interval
                else {}
            )
        ).awaitTermination()
        return
    job.drain()
    if until == "finished":
        job.finish()
