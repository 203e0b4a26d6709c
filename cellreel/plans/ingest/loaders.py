"""Load delivered CSV files into typed tables with row-level lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, struct

from cellreel.operators.joins import lookup_join
from cellreel.plans.cytometry.common import FEATURES, SCATTER_COLUMNS
from cellreel.plans.cytometry.researchers import parse_listings
from cellreel.plans.movies.common import listed_genres
from cellreel.sources.deliveries import Delivery
from cellreel.sources.ledger import APPLIED_FILES, new_files
from cellreel.sources.records import (
    MEASUREMENT_CSV,
    MOVIE_CSV,
    RATING_CSV,
    read_records,
    get_rejected_lines,
)
from cellreel.sources.sinks import require_path_absent, write_table
from cellreel.sources.versioned import VersionedTables
from cellreel.workspace import materialize, new_scratch_path


def add_measurement_shards(shards: Delivery, state: VersionedTables) -> None:
    """Append new shards with no malformed lines to the ``measurements`` table.

    A shard with any malformed line is rejected entirely and recorded in the ``refused`` table with
    its first malformed line. It is not marked as applied, so a corrected copy can be loaded later.
    """
    new_shards, file_names = new_files(state, shards)
    lines = new_shards.numbered().body()
    malformed_lines = get_rejected_lines(lines, MEASUREMENT_CSV)
    first_error = F.min(struct("line_no", "line", "reason")).alias("first")
    rejected = (
        malformed_lines.groupBy("file_name")
        .agg(first_error)
        .select("file_name", "first.*")
    )
    rejected = materialize(rejected, "refused")
    accepted_lines = lookup_join(
        lines, rejected.select("file_name"), ["file_name"], "left_anti"
    )
    appends = {
        "measurements": read_records(accepted_lines, MEASUREMENT_CSV),
        APPLIED_FILES: file_names.join(rejected, "file_name", "left_anti"),
    }
    if "refused" in state:
        rejected = rejected.unionByName(
            state.read("refused").join(file_names, "file_name", "left_anti")
        )
    state.commit(replace={"refused": rejected}, append=appends)


def write_ratings(files: Delivery, output: str) -> DataFrame:
    """Write parsed ratings to ``output/ratings`` and malformed lines to ``output/rejected``."""
    require_path_absent(files.spark, output)
    lines = files.numbered().body()
    write_table(get_rejected_lines(lines, RATING_CSV), f"{output}/rejected")
    return write_table(read_records(lines, RATING_CSV), f"{output}/ratings")


def write_movie_genres(files: Delivery, output: str) -> DataFrame:
    """Write one row per well-formed movie line and listed genre."""
    require_path_absent(files.spark, output)
    movies = read_records(files.numbered().body(), MOVIE_CSV)
    genres = movies.select(
        "*", posexplode(listed_genres()).alias("place", "genre")
    ).selectExpr(
        "file_name", "line_no", "place + 1L as position", "movie_id", "title", "genre"
    )
    return write_table(genres, output)


def write_sample_researchers(experiment_sheet: Delivery, output: str) -> DataFrame:
    """Write one row per sample and researcher, with the pair's occurrence count in the sheet."""
    require_path_absent(experiment_sheet.spark, output)
    return write_table(parse_listings(experiment_sheet), output)


def delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records from the delivered movie files."""
    return read_records(
        Delivery.from_table(spark, data_dir, "movie_lines").body(), MOVIE_CSV
    )


def delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records for the delivered rating lines that have a numeric rating."""
    return read_records(
        Delivery.from_table(spark, data_dir, "rating_lines").body(), RATING_CSV
    )


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rating lines that fail to parse, with location and rejection reason."""
    return get_rejected_lines(
        Delivery.from_table(spark, data_dir, "rating_lines").body(), RATING_CSV
    )


def measurement_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered measurement lines with all headers removed, including repeated ones."""
    return Delivery.from_table(spark, data_dir, "measurement_lines").body()


def load_measurement_shards(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Idempotently load the well-formed measurement shards and return the analysis columns."""
    state = VersionedTables(spark, state_dir or new_scratch_path(spark, "measurements"))
    add_measurement_shards(
        Delivery.from_table(spark, data_dir, "measurement_lines"), state
    )
    measurements = state.read("measurements")
    return measurements.select(
        "file_name", "line_no", "sample_id", *SCATTER_COLUMNS, *FEATURES
    )


def load_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered ratings into a typed table and quarantine lines that fail to parse."""
    files = Delivery.from_table(spark, data_dir, "rating_lines")
    return write_ratings(files, output or new_scratch_path(spark, "ratings"))


def load_movie_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered catalog, quoted titles included, with one row per movie and genre."""
    files = Delivery.from_table(spark, data_dir, "movie_lines")
    return write_movie_genres(files, output or new_scratch_path(spark, "movie-genres"))


def load_sample_researchers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the experiment sheet, counting each sample-researcher pair to expose duplicates."""
    sheet = Delivery.from_table(spark, data_dir, "experiment_lines")
    return write_sample_researchers(
        sheet, output or new_scratch_path(spark, "sample-researchers")
    )
