"""Rankings and comparisons of the stored movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from cellreel.functions.dates import utc_year
from cellreel.functions.numbers import finite_or_null
from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import (
    sorted_list,
    top_k_lists,
    top_k_per_group,
    with_running_totals,
)
from cellreel.operators.similarity import most_similar_sets
from cellreel.plans.movies.common import (
    TOP_K,
    avg_rating,
    distinct_genres,
    explode_genres,
    listed_genres,
    most_rated_sort_keys,
    count_ratings,
    aggregate_rating_totals,
    read_movie_tables,
)
from cellreel.workspace import materialize

ENTRY_FIELDS = ["movie_id", "title", "n"]
# Per-task sketches are merged in two stages; this caps the number of intermediate sketches.
SKETCH_MERGERS = 256


def movie_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies globally by rating count, with the cumulative share of all ratings."""
    movies, ratings = read_movie_tables(spark, data_dir)
    counts = (
        ratings.where("movie_id is not null")
        .groupBy("movie_id")
        .agg(count("*").alias("n"), avg(finite_or_null("rating")).alias("avg_rating"))
    )
    weights = {"position": lit(1), "n_so_far": col("n")}
    ranked = with_running_totals(counts, [], [desc("n"), "movie_id"], weights)
    cumulative_share = expr("n_so_far / n_so_far_total as cumulative_share")
    with_titles = ranked.join(movies, "movie_id", "left")
    return with_titles.select(
        "position", "movie_id", "title", "n", "avg_rating", cumulative_share
    )


def join_genres_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rated movie and listed genre, with the movie's rating count."""
    movies, ratings = read_movie_tables(spark, data_dir)
    rated = movies.join(count_ratings(ratings), "movie_id")
    return explode_genres(rated, listed_genres()).select("genre", *ENTRY_FIELDS)


def collect_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each genre's rated movies into one nested record, by descending rating count.

    Record size grows with the catalog, but not with the number of ratings. If a genre is too large
    for one row, :func:`movie_pages_per_genre` returns the same lists paginated.
    """
    return (
        join_genres_rating_counts(spark, data_dir)
        .groupBy("genre")
        .agg(
            count("*").alias("n_entries"),
            sorted_list(ENTRY_FIELDS, most_rated_sort_keys()).alias("entries"),
        )
    )


def movie_pages_per_genre(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each genre's rated movies by descending rating count, up to ``page_size`` per page."""
    entries = join_genres_rating_counts(spark, data_dir)
    ranked = with_running_totals(
        entries, ["genre"], most_rated_sort_keys(), {"rank": lit(1)}
    )
    page = expr(f"(rank - 1) div {page_size} + 1 as page")
    return ranked.groupBy("genre", page).agg(
        sorted_list(ENTRY_FIELDS, ["rank"]).alias("entries")
    )


def top_movie_lists_per_genre_year(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the list of the ``k`` most-rated movies for each genre and UTC rating year."""
    movies, ratings = read_movie_tables(spark, data_dir)
    counts = (
        ratings.where("ts is not null")
        .groupBy("movie_id", utc_year("ts").alias("year"))
        .agg(count("*").alias("n"))
    )
    entries = explode_genres(counts.join(movies, "movie_id"), distinct_genres())
    group_keys = ["genre", "year"]
    return top_k_lists(
        entries, group_keys, most_rated_sort_keys(), k, ENTRY_FIELDS, "top_movies"
    )


def best_rated_movies_per_genre(
    spark: SparkSession, data_dir: str, k: int = TOP_K, min_ratings: int = 10
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, requiring at least ``min_ratings``."""
    movies, ratings = read_movie_tables(spark, data_dir)
    totals = aggregate_rating_totals(ratings, "movie_id").where(col("n") >= min_ratings)
    rated = movies.join(totals.select("movie_id", avg_rating(), "n"), "movie_id")
    sort_keys = [desc("avg_rating"), desc("n"), "movie_id"]
    top_movies = top_k_per_group(
        explode_genres(rated, distinct_genres()), ["genre"], sort_keys, k
    )
    return top_movies.select("genre", "rank", "movie_id", "title", "avg_rating", "n")


def shared_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles, which per-title totals merge, with per-movie and merged means."""
    movies, ratings = read_movie_tables(spark, data_dir)
    movie_titles = movies.where("title is not null").select("movie_id", "title")
    totals = aggregate_rating_totals(ratings, "movie_id")
    movie_totals = materialize(movie_titles.join(totals, "movie_id", "left"), "rated")
    merged_avg = try_divide(F.sum("rating_sum"), F.sum("n")).alias("merged_avg_rating")
    title_stats = movie_totals.groupBy("title").agg(
        count("*").alias("n_movies"), merged_avg
    )
    rating_count = zeroifnull("n").alias("n")
    return lookup_join(
        movie_totals, title_stats.where("n_movies > 1"), ["title"]
    ).select(
        "movie_id", "title", "n_movies", rating_count, avg_rating(), "merged_avg_rating"
    )


def similar_movies(
    spark: SparkSession, data_dir: str, k: int = TOP_K, min_common: int = 3
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by exact Jaccard similarity of their rater sets."""
    movies, ratings = read_movie_tables(spark, data_dir)
    memberships = ratings.selectExpr("movie_id as set_id", "user_id as member")
    catalog = movies.selectExpr("movie_id as set_id")
    catalog_memberships = lookup_join(memberships, catalog, ["set_id"], "left_semi")
    similar = most_similar_sets(catalog_memberships, k, min_common)
    return similar.withColumnsRenamed(
        {"set_id": "movie_id", "other_id": "similar_movie_id"}
    )


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find movies with more than ``1 / one_in`` of all ratings, using a frequent-items sketch.

    Each task keeps a fixed-size sketch, which avoids shuffling a row per movie. Counts are never
    underestimated, and are overestimated by less than a fifth of the threshold.
    """
    movies, ratings = read_movie_tables(spark, data_dir)
    sketch = expr(f"approx_top_k_accumulate(movie_id, {20 * one_in}) as sketch")
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {20 * one_in}), {2 * one_in})"
    estimates = (
        ratings.where("movie_id is not null")
        .groupBy(spark_partition_id() % SKETCH_MERGERS)
        .agg(sketch, count("*").alias("n"))
        # Without a grouping key, Spark fails on a partition that has no sketch to combine.
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("n").alias("n_total"))
    )
    counts = estimates.select(inline("top").alias("movie_id", "approx_n"), "n_total")
    frequent = counts.where(col("approx_n") * one_in > col("n_total"))
    with_titles = frequent.join(movies, "movie_id", "left")
    return with_titles.select("movie_id", "title", "approx_n", "n_total")
