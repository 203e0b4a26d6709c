"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellreel.session import build_session
from cellreel.sources.sinks import require_path_absent, write_table

Job = Callable[[SparkSession, str], DataFrame]


def run_command(jobs: Sequence[Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line on a data folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Spark jobs that prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in jobs:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="a folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"cellreel {args.job.__name__}"
    )
    require_path_absent(spark, args.output)
    write_table(args.job(spark, args.data), args.output)
