"""Reports on users' genre preferences and rating sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    size,
    unix_micros,
)

from cellreel.functions.numbers import finite_or_null
from cellreel.operators.joins import lookup_join, split_hot_keys
from cellreel.operators.ranking import top_k_per_group, with_running_totals
from cellreel.operators.seeding import fit_from_data
from cellreel.operators.sparse_points import SparsePoints, assign_sparse
from cellreel.plans.movies.common import (
    TOP_K,
    avg_rating,
    distinct_genres,
    explode_genres,
    merge_totals,
    aggregate_rating_totals,
    read_movie_tables,
    join_genres,
)
from cellreel.sources.tables import read_table
from cellreel.workspace import materialize


def top_genres_per_user(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return each user's top ``k`` genres by rating count, with their mean rating for each."""
    movies, ratings = read_movie_tables(spark, data_dir)
    counts = (
        join_genres(ratings.where("user_id is not null").drop("ts"), movies)
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n"), avg(finite_or_null("rating")).alias("avg_rating"))
    )
    top_genres = top_k_per_group(counts, ["user_id"], [desc("n"), "genre"], k)
    return top_genres.select("user_id", "rank", "genre", "n", "avg_rating")


def top_raters_per_genre(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return each genre's top ``k`` users by rating count, with the genre mean excluding each."""
    movies, ratings = read_movie_tables(spark, data_dir)
    user_ratings = ratings.where("user_id is not null").drop("ts")
    user_totals = aggregate_rating_totals(
        join_genres(user_ratings, movies), "genre", "user_id"
    )
    top_raters = top_k_per_group(user_totals, ["genre"], [desc("n"), "user_id"], k)
    movie_totals = movies.join(aggregate_rating_totals(ratings, "movie_id"), "movie_id")
    genre_totals = merge_totals(
        explode_genres(movie_totals, distinct_genres()), "genre"
    )
    return top_raters.join(
        genre_totals.toDF("genre", "genre_sum", "genre_n"), "genre"
    ).select(
        "genre",
        "rank",
        "user_id",
        "n",
        avg_rating(),
        expr("n / genre_n as share"),
        expr("try_divide(genre_sum - rating_sum, genre_n - n) as avg_without"),
    )


def rating_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than ``gap_seconds``.

    Ratings are shuffled once, by user. Hot keys (users with too many ratings for one task) are
    distributed across tasks to avoid skew.
    """
    gap_us = gap_seconds * 1_000_000
    ratings = read_table(spark, data_dir, "ratings").dropna(subset=["user_id", "ts"])
    regular, hot = split_hot_keys(ratings, ["user_id"])
    return _sessionize_by_user(regular, gap_us).unionByName(
        _sessionize_by_time_bucket(hot, gap_us)
    )


def _sessionize_by_user(ratings: DataFrame, gap_us: int) -> DataFrame:
    """Number and aggregate the sessions of users whose ratings fit in a single task."""
    user_window = Window.partitionBy("user_id").orderBy("ts")
    elapsed_us = unix_micros("ts") - unix_micros(lag("ts").over(user_window))
    flagged = ratings.withColumn("opens", coalesce(elapsed_us > gap_us, lit(True)))
    sessionized = flagged.withColumn("session_no", count_if("opens").over(user_window))
    # count_distinct would hold the movie IDs of all sessions in the task in hash tables at once.
    return _aggregate_sessions(sessionized, size(collect_set("movie_id")).cast("long"))


def _sessionize_by_time_bucket(ratings: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize ratings using time buckets, for users with any number of ratings.

    Ratings in one bucket of width ``gap_us`` always share a session. Only the buckets are sorted,
    so a user's window partition grows with their active time rather than their rating count.
    """
    bucket_start = expr(f"unix_micros(ts) - pmod(unix_micros(ts), {gap_us}) as slot")
    bucketed = ratings.select("*", bucket_start)
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        expr("unix_micros(min(ts)) as first"), expr("unix_micros(max(ts)) as last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_start = coalesce(
        col("first") - lag("last").over(user_window) > gap_us, lit(True)
    )
    bucket_sessions = bucket_bounds.withColumn("opens", is_start).select(
        "user_id", "slot", count_if("opens").over(user_window).alias("session_no")
    )
    sessionized = lookup_join(
        bucketed, materialize(bucket_sessions, "slots"), ["user_id", "slot"]
    )
    return _aggregate_sessions(sessionized, count_distinct("movie_id"))


def _aggregate_sessions(ratings: DataFrame, n_movies: Column) -> DataFrame:
    return ratings.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n"),
        n_movies.alias("n_movies"),
        avg(finite_or_null("rating")).alias("avg_rating"),
    )


def user_taste_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster users into taste segments using k-means on their share of ratings per genre.

    ``dist_sq`` is the squared distance from a user's genre share vector to their segment's mean.
    """
    movies, ratings = read_movie_tables(spark, data_dir)
    user_movies = ratings.where("user_id is not null").select("user_id", "movie_id")
    counts = materialize(
        join_genres(user_movies, movies).groupBy("user_id", "genre").count(), "tastes"
    )
    genres = counts.select("genre").distinct()
    genre_index = materialize(
        with_running_totals(genres, [], ["genre"], {"place": lit(1)}), "axes"
    )
    profiles = materialize(
        _build_user_profiles(lookup_join(counts, genre_index, ["genre"])), "profiles"
    )
    with SparsePoints(profiles, genre_index.count()) as points:
        centroids = fit_from_data(points, segments, seed).before
    shares = assign_sparse(profiles, centroids).selectExpr(
        "user_id", "n", "int(cluster_id) as segment", "inline(arrays_zip(axes, values))"
    )
    shares = shares.withColumnsRenamed({"axes": "genre", "values": "share"})
    return _distances_to_segment_means(materialize(shares, "shares"))


def _build_user_profiles(counts: DataFrame) -> DataFrame:
    """Return one row per user with the total count ``n`` and a sparse vector of genre shares."""
    entries = expr(
        "sort_array(collect_list(struct(place - 1 as axis, count))) as entries"
    )
    user_counts = counts.groupBy("user_id").agg(F.sum("count").alias("n"), entries)
    shares_expr = "transform(entries, entry -> entry.count / n) as values"
    return user_counts.selectExpr("user_id", "n", "entries.axis as axes", shares_expr)


def _distances_to_segment_means(shares: DataFrame) -> DataFrame:
    """Compute exact squared distances over all genres using only each user's nonzero shares."""
    sums = materialize(
        shares.groupBy("segment", "genre").agg(F.sum("share").alias("sum")), "means"
    )
    # Each user's shares sum to 1, so the sum of a segment's shares equals its user count.
    segments = sums.groupBy("segment").agg(
        expr("sum(sum) as users"),
        expr("sum(sum * sum) / pow(sum(sum), 2) as length_sq"),
    )
    means = sums.join(segments, "segment").selectExpr(
        "segment", "genre", "sum / users as mean", "length_sq"
    )
    dist_sq = expr(
        "greatest(max(length_sq) + sum(share * (share - 2 * mean)), 0) as dist_sq"
    )
    shares_with_means = lookup_join(shares, means, ["segment", "genre"])
    return shares_with_means.groupBy("user_id", "n", "segment").agg(dist_sq)
