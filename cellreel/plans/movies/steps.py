"""Individual steps of the movie jobs, run on the stored tables for inspection and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import top_k_lists, top_k_per_group
from cellreel.plans.movies.common import (
    TOP_K,
    avg_rating,
    explode_genres,
    listed_genres,
    most_rated_sort_keys,
    count_ratings,
    aggregate_rating_totals,
    read_movie_tables,
)
from cellreel.plans.movies.rankings import ENTRY_FIELDS, join_genres_rating_counts
from cellreel.sources.sinks import write_json_records, write_table
from cellreel.sources.tables import read_table
from cellreel.workspace import new_scratch_path


def explode_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and listed genre, keeping empty and duplicate genres."""
    return explode_genres(read_table(spark, data_dir, "movies"), listed_genres())


def count_ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows per movie ID, regardless of the rating value."""
    return count_ratings(read_table(spark, data_dir, "ratings"))


def mean_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of finite ratings per movie ID."""
    totals = aggregate_rating_totals(read_table(spark, data_dir, "ratings"), "movie_id")
    return totals.select("movie_id", avg_rating(), "n")


def join_genres_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rating with its movie's title, once per listed genre.

    Each file is sorted by genre so that readers filtering on genre can skip Parquet pages.
    """
    joined = _ratings_by_listed_genre(spark, data_dir).sortWithinPartitions("genre")
    return write_table(joined, output or new_scratch_path(spark, "genre-ratings"))


def ratings_by_title_and_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings keyed by title and listed genre instead of by movie ID."""
    return _ratings_by_listed_genre(spark, data_dir).select("title", "genre", "rating")


def most_rated_per_genre(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` stored movies per genre by rating count, as ranked rows."""
    rating_counts = join_genres_rating_counts(spark, data_dir)
    top_movies = top_k_per_group(rating_counts, ["genre"], most_rated_sort_keys(), k)
    return top_movies.select("genre", "rank", *ENTRY_FIELDS)


def most_rated_lists(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` stored movies by rating count, as one array per genre."""
    rating_counts = join_genres_rating_counts(spark, data_dir)
    return top_k_lists(
        rating_counts, ["genre"], most_rated_sort_keys(), k, ENTRY_FIELDS, "movies"
    )


def export_most_rated_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the most-rated stored movies as JSON Lines, with one record per genre."""
    output = output or new_scratch_path(spark, "most-rated")
    return write_json_records(most_rated_lists(spark, data_dir), output)


def _ratings_by_listed_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = read_movie_tables(spark, data_dir)
    joined = lookup_join(
        ratings, movies.withColumn("genres", listed_genres()), ["movie_id"]
    )
    genre_ratings = explode_genres(joined, col("genres"))
    return genre_ratings.select("genre", "movie_id", "title", "user_id", "rating", "ts")
