"""Command-line interface: one subcommand per file-based job, plus ``report``."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cellreel.functions.text import trim
from cellreel.operators.centroids import Centroids
from cellreel.operators.selection import exact_share
from cellreel.plans.clustering import comparisons
from cellreel.plans.clustering import jobs as clustering_jobs
from cellreel.plans.clustering.common import (
    N_CLUSTERS,
    N_ITERATIONS,
    DEFAULT_KEEP_FRACTION,
    SEED,
)
from cellreel.plans.cytometry import researchers
from cellreel.plans.cytometry.common import FEATURES, to_points
from cellreel.plans.ingest import audits, loaders, merges, refreshes, yields
from cellreel.plans.movies import jobs as movie_jobs
from cellreel.plans.movies.common import TOP_K
from cellreel.plans.reports import REPORTS
from cellreel.session import build_session
from cellreel.sources.deliveries import Delivery, read_line_stream
from cellreel.sources.sinks import require_path_absent, write_table
from cellreel.sources.tables import SCHEMAS, stream_parquet
from cellreel.sources.versioned import VersionedTables
from cellreel.streaming import cells, ratings


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _path_option(description: str, required: bool = True) -> dict:
    return {"required": required, "metavar": "PATH", "help": description}


def _count_option(default: int, description: str) -> dict:
    return {
        "type": _positive,
        "default": default,
        "help": f"{description} (default {default})",
    }


def _flag_option(description: str) -> dict:
    return {"action": "store_true", "help": description}


OPTIONS = {
    "--movies": _path_option("movie CSV files: a file, a folder or a pattern"),
    "--ratings": _path_option("rating CSV files: a file, a folder or a pattern"),
    "--experiments": _path_option(
        "experiment CSV files: a file, a folder or a pattern"
    ),
    "--measurements": _path_option(
        "measurement CSV shards: a file, a folder or a pattern"
    ),
    "--files": _path_option("CSV files: a file, a folder or a pattern"),
    "--movie-table": _path_option("the stored catalog, as Parquet"),
    "--rating-table": _path_option("the stored ratings, as Parquet"),
    "--experiment-table": _path_option("the stored experiment sheet, as Parquet"),
    "--measurement-table": _path_option("the stored measurements, as Parquet"),
    "--centroids": _path_option("a Parquet table of cluster_id, ly6c, cd11b and sca1"),
    "--data": _path_option("a folder that holds the stored tables as <name>.parquet"),
    "--output": _path_option("the folder to write, which must not exist"),
    "--state": _path_option(
        "the folder in which the job keeps its tables from run to run"
    ),
    "--start": _path_option(
        "a Parquet table of centroids to start from", required=False
    ),
    "--resume": _path_option(
        "the output of an earlier clustering job to start from", required=False
    ),
    "--top": _count_option(TOP_K, "movies per genre"),
    "--clusters": _count_option(N_CLUSTERS, "clusters in a random start"),
    "--iterations": _count_option(N_ITERATIONS, "iterations per fit"),
    "--seed": {
        "type": int,
        "default": SEED,
        "help": f"seed of a random start (default {SEED})",
    },
    "--keep": {
        "type": exact_share,
        "default": DEFAULT_KEEP_FRACTION,
        "help": f"the share of each cluster to keep (default {DEFAULT_KEEP_FRACTION})",
    },
    "--strict": _flag_option("fail, writing nothing, on a malformed measurement line"),
    "--no-header": _flag_option("the files have no header line"),
    "--no-quotes": _flag_option("split at every comma, and take quotes as plain text"),
    "--quotes": _flag_option("read quoted fields as in RFC 4180"),
    "--interval": {
        "help": "keep running with a batch every, say, '1 minute'; else end when done"
    },
    "--files-per-batch": {
        "type": _positive,
        "help": "the most files to take into one batch",
    },
    "--table": {"required": True, "help": "the name of a table in the state folder"},
    "--layout": {
        "required": True,
        "choices": audits.LAYOUTS,
        "help": "what the files hold",
    },
    "name": {"choices": REPORTS, "metavar": "NAME", "help": ", ".join(sorted(REPORTS))},
    "--set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the report, such as k=10 or state_dir=PATH; may be repeated",
    },
}

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("--movies", "--ratings", "--output", "--no-header", "--no-quotes")
def average_rating_per_genre(spark: SparkSession, args: Namespace) -> None:
    """Write the mean rating of each genre."""
    files = _read_input_files(spark, args, "movies", "ratings")
    movie_jobs.write_genre_averages(*files, args.output, not args.no_quotes)


@command("--movies", "--ratings", "--output", "--no-header", "--quotes")
def rating_totals_per_title_genre(spark: SparkSession, args: Namespace) -> None:
    """Write the sum and count of ratings per title and genre."""
    files = _read_input_files(spark, args, "movies", "ratings")
    movie_jobs.write_title_totals(*files, args.output, args.quotes)


@command("--movies", "--ratings", "--output", "--top", "--no-header", "--no-quotes")
def top_movies_per_genre(spark: SparkSession, args: Namespace) -> None:
    """Write the most-rated movies in each genre."""
    files = _read_input_files(spark, args, "movies", "ratings")
    movie_jobs.write_top_movies(*files, args.output, not args.no_quotes, args.top)


@command(
    "--measurements",
    "--experiments",
    "--output",
    "--strict",
    "--no-header",
    "--no-quotes",
)
def valid_measurements_per_researcher(spark: SparkSession, args: Namespace) -> None:
    """Write the valid measurement count per researcher, in descending order."""
    files = _read_input_files(spark, args, "measurements", "experiments")
    researchers.write_researcher_counts(
        *files, args.output, args.strict, not args.no_quotes
    )


_FIT_OPTIONS = (
    "--clusters",
    "--iterations",
    "--seed",
    "--start",
    "--resume",
    "--strict",
    "--no-header",
)


@command("--measurements", "--output", *_FIT_OPTIONS)
def cluster_measurements(spark: SparkSession, args: Namespace) -> None:
    """Write k-means clusters of the valid cells, and log the centroids after each iteration."""
    [shards], centroids = _read_input_files(
        spark, args, "measurements"
    ), _initial_centroids(spark, args)
    clustering_jobs.write_clusters(
        shards, centroids, args.output, args.iterations, strict=args.strict
    )


@command("--measurements", "--output", "--keep", *_FIT_OPTIONS)
def cluster_measurements_trimmed(spark: SparkSession, args: Namespace) -> None:
    """Cluster the valid cells, drop each cluster's outliers by centroid distance, and refit."""
    [shards], centroids = _read_input_files(
        spark, args, "measurements"
    ), _initial_centroids(spark, args)
    clustering_jobs.write_clusters(
        shards, centroids, args.output, args.iterations, args.keep, args.strict
    )


@command("--measurements", "--output")
def sample_yield_by_delivery(spark: SparkSession, args: Namespace) -> None:
    """Write daily and cumulative valid measurement counts per sample from day=N partitions."""
    shards = Delivery.from_files(spark, args.measurements, has_header=False)
    yields.write_daily_yields(shards, args.output)


@command("--data", "--output")
def compare_tissue_populations(spark: SparkSession, args: Namespace) -> None:
    """Test populations for differential abundance in each tissue and write a single CSV file."""
    comparisons.compare_tissue_populations(spark, args.data, args.output)


@command("--files", "--layout", "--output", "--no-header")
def audit_files(spark: SparkSession, args: Namespace) -> None:
    """Write per-file counts of the lines that the jobs would drop or fail on."""
    [files] = _read_input_files(spark, args, "files")
    write_table(audits.audit(files, audits.LAYOUTS[args.layout]), args.output)


@command("--files", "--output")
def load_lines(spark: SparkSession, args: Namespace) -> None:
    """Load raw text files into a table of file_name, line_no and line."""
    write_table(
        Delivery.from_files(spark, args.files, False).numbered().lines, args.output
    )


@command("--measurements", "--state", "--no-header")
def load_measurement_shards(spark: SparkSession, args: Namespace) -> None:
    """Load each well-formed shard once into a typed table, and list the rejected shards."""
    [shards] = _read_input_files(spark, args, "measurements")
    loaders.add_measurement_shards(shards, VersionedTables(spark, args.state))


@command("--ratings", "--output", "--no-header")
def load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load ratings into a typed table and quarantine malformed lines."""
    loaders.write_ratings(*_read_input_files(spark, args, "ratings"), args.output)


@command("--movies", "--output", "--no-header")
def load_movie_genres(spark: SparkSession, args: Namespace) -> None:
    """Load the catalog into a table with one row per movie and genre."""
    loaders.write_movie_genres(*_read_input_files(spark, args, "movies"), args.output)


@command("--experiments", "--output", "--no-header")
def load_sample_researchers(spark: SparkSession, args: Namespace) -> None:
    """Load the experiment sheet into a table with one row per sample and researcher."""
    loaders.write_sample_researchers(
        *_read_input_files(spark, args, "experiments"), args.output
    )


@command("--rating-table", "--ratings", "--state")
def upsert_ratings(spark: SparkSession, args: Namespace) -> None:
    """Upsert rating files, keeping the latest rating per user and movie."""
    files = Delivery.from_files(spark, args.ratings, has_header=False)
    merges.merge_ratings(
        _table(spark, args, "rating"), files, VersionedTables(spark, args.state)
    )


@command("--movie-table", "--movies", "--state", "--no-header")
def merge_movie_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge a new version of the movie CSV into the catalog."""
    [movie_files] = _read_input_files(spark, args, "movies")
    merges.merge_catalog(
        _table(spark, args, "movie"), movie_files, VersionedTables(spark, args.state)
    )


@command("--movie-table", "--rating-table", "--ratings", "--state")
def refresh_genre_averages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored per-genre totals from new rating files."""
    refreshes.update_genre_averages(
        _table(spark, args, "movie"),
        _table(spark, args, "rating"),
        Delivery.from_files(spark, args.ratings, has_header=False),
        VersionedTables(spark, args.state),
    )


@command(
    "--measurement-table",
    "--experiment-table",
    "--measurements",
    "--experiments",
    "--state",
)
def refresh_researcher_counts(spark: SparkSession, args: Namespace) -> None:
    """Update the stored per-researcher counts from new shards and a corrected experiment sheet."""
    refreshes.update_researcher_counts(
        _table(spark, args, "measurement").withColumn("sample_id", trim("sample_id")),
        _table(spark, args, "experiment"),
        Delivery.from_files(spark, args.measurements, has_header=False),
        Delivery.from_files(spark, args.experiments),
        VersionedTables(spark, args.state),
    )


_STREAM_OPTIONS = ("--state", "--interval", "--files-per-batch")


@command("--rating-table", "--movie-table", *_STREAM_OPTIONS)
def stream_current_genre_averages(spark: SparkSession, args: Namespace) -> None:
    """Update genre averages over each user's latest ratings as Parquet files arrive."""
    rating_stream = stream_parquet(
        spark, args.rating_table, "ratings", args.files_per_batch
    )
    movies = _table(spark, args, "movie")
    ratings.maintain_genre_averages(
        rating_stream, movies, args.state, args.interval
    ).awaitTermination()


@command("--rating-table", "--movie-table", *_STREAM_OPTIONS)
def stream_weekly_genre_activity(spark: SparkSession, args: Namespace) -> None:
    """Update weekly rating activity per genre as Parquet files arrive."""
    rating_stream = stream_parquet(
        spark, args.rating_table, "ratings", args.files_per_batch
    )
    movies = _table(spark, args, "movie")
    ratings.maintain_weekly_activity(
        rating_stream, movies, args.state, args.interval
    ).awaitTermination()


@command("--ratings", "--movie-table", *_STREAM_OPTIONS)
def stream_top_movies_per_genre(spark: SparkSession, args: Namespace) -> None:
    """Update each genre's most-rated movies as rating CSV files arrive."""
    lines = read_line_stream(spark, args.ratings, args.files_per_batch)
    movies = _table(spark, args, "movie")
    ratings.maintain_top_movies(
        lines, movies, args.state, args.interval
    ).awaitTermination()


@command("--measurements", "--experiment-table", *_STREAM_OPTIONS)
def stream_researcher_counts(spark: SparkSession, args: Namespace) -> None:
    """Update valid measurement counts per researcher as shards arrive."""
    lines = read_line_stream(spark, args.measurements, args.files_per_batch)
    experiments = _table(spark, args, "experiment")
    cells.maintain_researcher_counts(
        lines, experiments, args.state, args.interval
    ).awaitTermination()


@command("--measurements", "--measurement-table", "--centroids", *_STREAM_OPTIONS)
def stream_label_cells(spark: SparkSession, args: Namespace) -> None:
    """Label incoming cells with their population and flag outliers."""
    lines = read_line_stream(spark, args.measurements, args.files_per_batch)
    stored_points = to_points(_table(spark, args, "measurement"))
    centroids = Centroids.from_frame(spark.read.parquet(args.centroids), FEATURES)
    cells.maintain_labeled_cells(
        lines, stored_points, centroids, args.state, args.interval
    ).awaitTermination()


@command("--measurements", "--centroids", *_STREAM_OPTIONS)
def stream_kmeans(spark: SparkSession, args: Namespace) -> None:
    """Update the centroids for each incoming shard. Pending shards are processed in name order."""
    lines = read_line_stream(spark, args.measurements)
    centroids = Centroids.from_frame(spark.read.parquet(args.centroids), FEATURES)
    query = cells.maintain_centroids(
        lines, centroids, args.state, args.interval, args.files_per_batch
    )
    query.awaitTermination()


@command("--state", "--table", "--output")
def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export the current version of a state table as a plain Parquet directory."""
    write_table(VersionedTables(spark, args.state).read(args.table), args.output)


@command("name", "--data", "--output", "--set")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a job, report or model on a data folder. Output is Parquet unless it writes its own."""
    report_fn = REPORTS[args.name]
    overrides = dict(args.set)
    parameters = list(inspect.signature(report_fn).parameters)[2:]
    if unknown := overrides.keys() - parameters:
        raise ValueError(
            f"{args.name} has no parameter {unknown.pop()}, only {parameters}"
        )
    if "output" in parameters:
        report_fn(spark, args.data, **overrides | {"output": args.output})
    else:
        write_table(report_fn(spark, args.data, **overrides), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    description = "Spark jobs for movie ratings and flow-cytometry measurements."
    parser = argparse.ArgumentParser(prog="cellreel", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellreel").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(f"cellreel {args.run.__name__}")
    try:
        if "output" in args:
            require_path_absent(spark, args.output)
        args.run(spark, args)
    except (OSError, ValueError, PySparkException) as error:
        print(f"cellreel: {error}", file=sys.stderr)
        return 1
    finally:
        if not active_session:
            spark.stop()
    return 0


def _read_input_files(
    spark: SparkSession, args: Namespace, *options: str
) -> list[Delivery]:
    return [
        Delivery.from_files(spark, getattr(args, name), not args.no_header)
        for name in options
    ]


def _table(spark: SparkSession, args: Namespace, entity: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[f"{entity}s"]).parquet(
        getattr(args, f"{entity}_table")
    )


def _initial_centroids(spark: SparkSession, args: Namespace) -> Centroids:
    if args.start and args.resume:
        raise ValueError("give --start or --resume, not both")
    if args.start:
        return Centroids.from_frame(spark.read.parquet(args.start), FEATURES)
    if args.resume:
        return clustering_jobs.read_cluster_file(spark, args.resume)
    return Centroids.uniform(args.clusters, FEATURES, args.seed)
