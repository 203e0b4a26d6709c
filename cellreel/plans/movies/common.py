"""Shared movie transformations. Ratings are aggregated per movie before joins where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    isnull,
    struct,
    try_divide,
)

from cellreel.functions.numbers import is_finite
from cellreel.functions.text import split_and_trim
from cellreel.operators.joins import lookup_join
from cellreel.sources.tables import read_table

GENRE_SEPARATOR = "|"
TOP_K = 5
RATING_KEY = ["user_id", "movie_id"]


def read_movie_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``movies`` and ``ratings`` tables."""
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def listed_genres() -> Column:
    """Split a movie's genres into an array, preserving order and duplicates."""
    return split_and_trim("genres", GENRE_SEPARATOR)


def distinct_genres() -> Column:
    """Return a movie's genres as a deduplicated array."""
    return array_distinct(listed_genres())


def explode_genres(movies: DataFrame, genres: Column) -> DataFrame:
    """Explode to one row per movie and ``genre``. Movies with a null genre list are dropped."""
    return movies.withColumn("genre", explode(genres)).drop("genres")


def join_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each row of ``df`` to its movie's distinct genres, tolerating skew on ``movie_id``."""
    genre_lookup = movies.select("movie_id", distinct_genres().alias("genres"))
    return explode_genres(lookup_join(df, genre_lookup, ["movie_id"]), col("genres"))


def count_ratings(ratings: DataFrame) -> DataFrame:
    """Count the rows per movie as ``n``, regardless of rating value."""
    return ratings.groupBy("movie_id").agg(count("*").alias("n"))


def aggregate_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``rating_sum`` and count ``n`` of finite ratings per key."""
    valid = ratings.where(is_finite("rating"))
    return valid.groupBy(*keys).agg(
        F.sum("rating").alias("rating_sum"), count("*").alias("n")
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum partial rating totals per key. Unlike means, totals can be merged in any order."""
    return totals.groupBy(*keys).agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("n").alias("n")
    )


def avg_rating() -> Column:
    """Compute the mean rating from ``rating_sum`` and ``n``, or null if there are no ratings."""
    return try_divide("rating_sum", "n").alias("avg_rating")


def aggregate_genre_totals(
    movies: DataFrame, ratings: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate rating totals by ``genre`` and other movie columns, counting duplicate genres."""
    genre_counts = (
        explode_genres(movies, listed_genres()).groupBy("movie_id", *keys).count()
    )
    rated = genre_counts.join(aggregate_rating_totals(ratings, "movie_id"), "movie_id")
    weighted = rated.selectExpr(
        *keys, "rating_sum * count as rating_sum", "n * count as n"
    )
    return merge_totals(weighted, *keys)


def most_rated_sort_keys() -> list[Column]:
    """Return ascending sort keys for movies: most ratings, then title (nulls last), then id."""
    return [-col("n"), isnull("title"), col("title"), col("movie_id")]


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user id, movie id and timestamp, and a finite rating."""
    return (
        ratings.select(*RATING_KEY, "rating", "ts").dropna().where(is_finite("rating"))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking timestamp ties by highest rating."""
    latest = ratings.groupBy(*RATING_KEY).agg(
        F.max(struct("ts", "rating")).alias("latest")
    )
    return latest.select(*RATING_KEY, "latest.rating", "latest.ts")
