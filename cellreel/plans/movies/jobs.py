"""Movie jobs that read delivered CSV files and write a directory of JSON records.

Headers and malformed lines are dropped. An existing output directory is never overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from cellreel.operators.ranking import top_k_lists, top_k_per_group
from cellreel.plans.movies.common import (
    TOP_K,
    avg_rating,
    explode_genres,
    listed_genres,
    most_rated_sort_keys,
    count_ratings,
    aggregate_genre_totals,
)
from cellreel.sources.deliveries import Delivery
from cellreel.sources.records import MOVIE_CSV, RATING_CSV, read_records
from cellreel.sources.sinks import require_path_absent, write_json_records
from cellreel.workspace import new_scratch_path


def write_genre_averages(
    movie_files: Delivery, rating_files: Delivery, output: str, quoted: bool = True
) -> DataFrame:
    """Write each genre's mean over all its ratings (not the mean of per-movie means)."""
    require_path_absent(movie_files.spark, output)
    totals = _compute_genre_totals(movie_files, rating_files, quoted, "genre")
    return write_json_records(totals.select("genre", avg_rating(), "n"), output)


def write_title_totals(
    movie_files: Delivery, rating_files: Delivery, output: str, quoted: bool = False
) -> DataFrame:
    """Write the rating sum and count per title and genre, combining movies that share a title.

    By default movie lines are split at every comma, so movies with a comma in the title are dropped.
    """
    require_path_absent(movie_files.spark, output)
    return write_json_records(
        _compute_genre_totals(movie_files, rating_files, quoted, "title", "genre"),
        output,
    )


def write_top_movies(
    movie_files: Delivery,
    rating_files: Delivery,
    output: str,
    quoted: bool = True,
    k: int = TOP_K,
) -> DataFrame:
    """Write one record per genre with the list of its ``k`` most-rated movies.

    Every rating line with the expected field count is included; the rating value is not validated.
    """
    require_path_absent(movie_files.spark, output)
    movies = read_records(movie_files.body(), MOVIE_CSV.with_quoting(quoted))
    counts = count_ratings(read_records(rating_files.body(), RATING_CSV, ["movie_id"]))
    # Keep at most k rows per movie id and genre, since further duplicates cannot reach the top k.
    movie_genres = explode_genres(movies, listed_genres())
    movie_genres = top_k_per_group(
        movie_genres, ["movie_id", "genre"], ["title"], k
    ).drop("rank")
    rated = movie_genres.join(counts, "movie_id")
    top_movies = top_k_lists(
        rated, ["genre"], most_rated_sort_keys(), k, ["title", "n"], "movies"
    )
    return write_json_records(top_movies, output)


def average_rating_per_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean rating per genre from the delivered movie and rating lines."""
    output = output or new_scratch_path(spark, "genre-averages")
    return write_genre_averages(*_load_deliveries(spark, data_dir), output)


def rating_totals_per_title_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum and count ratings per title and genre, splitting the delivered lines at every comma."""
    output = output or new_scratch_path(spark, "title-totals")
    return write_title_totals(*_load_deliveries(spark, data_dir), output)


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five most-rated movies per genre from the delivered lines."""
    output = output or new_scratch_path(spark, "top-movies")
    top_movies = write_top_movies(*_load_deliveries(spark, data_dir), output)
    exploded = top_movies.select("genre", posexplode("movies").alias("place", "movie"))
    return exploded.selectExpr("genre", "place + 1L as rank", "movie.title", "movie.n")


def _load_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    return [
        Delivery.from_table(spark, data_dir, name)
        for name in ("movie_lines", "rating_lines")
    ]


def _compute_genre_totals(
    movie_files: Delivery, rating_files: Delivery, quoted: bool, *keys: str
) -> DataFrame:
    movies = read_records(movie_files.body(), MOVIE_CSV.with_quoting(quoted))
    ratings = read_records(rating_files.body(), RATING_CSV, ["movie_id", "rating"])
    return aggregate_genre_totals(movies, ratings, *keys)
