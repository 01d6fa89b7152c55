"""Run a built-in corpus report: ``python -m tickloom.llm NAME --tables FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm.queries import REPORTS
from tickloom.session import build_session
from tickloom.sinks.console import preview


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Reports on a training corpus."
    )
    parser.add_argument(
        "name", choices=sorted(reports), metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--tables", required=True, help="a folder of the standard corpus tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = reports[args.name](
        spark or build_session(f"tickloom {args.name}"), args.tables
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        preview(result_df)


if __name__ == "__main__":
    main()
