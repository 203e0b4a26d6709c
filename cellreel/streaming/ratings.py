"""Per-genre aggregates over a ratings stream joined to a static movie catalog.

Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cellreel.functions.dates import utc_week
from cellreel.operators.ranking import top_k_per_group
from cellreel.plans.movies.common import (
    RATING_KEY,
    TOP_K,
    avg_rating,
    filter_complete_ratings,
    distinct_genres,
    explode_genres,
    get_latest_ratings,
    merge_totals,
    most_rated_sort_keys,
    count_ratings,
    aggregate_rating_totals,
    join_genres,
)
from cellreel.sources.layers import Upsert
from cellreel.sources.records import RATING_CSV, read_records
from cellreel.sources.tables import read_table, stream_table
from cellreel.sources.versioned import VersionedTables
from cellreel.streaming.runner import BatchChanges, current_table, start_stateful_query
from cellreel.workspace import materialize, new_scratch_path

AVERAGES_SCHEMA = "genre string, avg_rating double, n bigint"
TOP_MOVIES_SCHEMA = "genre string, rank bigint, movie_id string, title string, n bigint"
WEEKLY_ACTIVITY_SCHEMA = "genre string, week_start date, n bigint, avg_rating double"


def maintain_genre_averages(
    ratings: DataFrame, movies: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``averages`` table using only the latest rating per user and movie.

    The ``counted`` table stores the current ratings. Each batch looks up only its own keys,
    upserts the changed rows, and applies the deltas to the running totals.
    """

    def process_batch(batch: DataFrame, state: VersionedTables) -> BatchChanges:
        updates = materialize(get_latest_ratings(batch), "arrived")
        if "counted" in state:
            existing = state.look_up("counted", updates)
            previous = existing.selectExpr(*RATING_KEY, "struct(ts, rating) as old")
            joined = updates.join(previous, RATING_KEY, "left")
            updates = materialize(
                joined.where("old is null or struct(ts, rating) > old"), "newer"
            )
            delta_exprs = [
                "rating - coalesce(old.rating, 0)",
                "if(old is null, 1L, 0L)",
            ]
        else:
            delta_exprs = ["rating", "1L"]
        deltas = updates.selectExpr("movie_id", *delta_exprs).toDF(
            "movie_id", "rating_sum", "n"
        )
        genre_deltas = explode_genres(
            merge_totals(deltas, "movie_id").join(movies, "movie_id"), distinct_genres()
        )
        return BatchChanges(
            replace={"averages": _add_totals(state, "averages", genre_deltas, "genre")},
            upsert={"counted": Upsert(updates.drop("old"), RATING_KEY)},
        )

    return start_stateful_query(
        filter_complete_ratings(ratings), state_dir, process_batch, interval
    )


def maintain_top_movies(
    lines: DataFrame,
    movies: DataFrame,
    state_dir: str,
    interval: str | None = None,
    k: int = TOP_K,
) -> StreamingQuery:
    """Maintain the ``top_movies`` table of the ``k`` most-rated movies per genre from CSV lines.

    Counts never decrease, so only the previous top k and this batch's movies need to be ranked.
    """

    def process_batch(
        updated_counts: DataFrame, state: VersionedTables
    ) -> BatchChanges:
        by_genre = explode_genres(
            updated_counts.join(movies, "movie_id"), distinct_genres()
        )
        candidates = (
            state.read_with(
                "top_movies", by_genre.select("genre", "movie_id", "title", "n")
            )
            .groupBy("genre", "movie_id", "title")
            .agg(F.max("n").alias("n"))
        )
        top_movies = top_k_per_group(candidates, ["genre"], most_rated_sort_keys(), k)
        return BatchChanges(replace={"top_movies": top_movies})

    counts = count_ratings(read_records(lines, RATING_CSV, ["movie_id"]))
    return start_stateful_query(
        counts, state_dir, process_batch, interval, aggregated=True
    )


def maintain_weekly_activity(
    ratings: DataFrame, movies: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``weeks`` table of deduplicated rating totals per genre and UTC week.

    There is no watermark, so late rows always update their event-time week and duplicates are
    detected however far apart they arrive. This costs one state entry per distinct rating.
    """

    def process_batch(
        updated_groups: DataFrame, state: VersionedTables
    ) -> BatchChanges:
        new_ratings = updated_groups.where("first_arrival = last_arrival")
        with_week = new_ratings.select(
            "movie_id", "rating", utc_week("ts").alias("week_start")
        )
        batch_totals = aggregate_rating_totals(
            join_genres(with_week, movies), "genre", "week_start"
        )
        weekly_totals = _add_totals(state, "weeks", batch_totals, "genre", "week_start")
        return BatchChanges(replace={"weeks": weekly_totals})

    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a streaming
    # query, current_timestamp() is the batch timestamp, so it is stable across replays.
    deduplicated = (
        filter_complete_ratings(ratings)
        .withColumn("arrival", current_timestamp())
        .groupBy(*RATING_KEY, "rating", "ts")
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
    )
    return start_stateful_query(
        deduplicated, state_dir, process_batch, interval, aggregated=True
    )


def stream_current_genre_averages(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available ratings and return genre averages over each user's latest ratings."""
    state_dir = state_dir or new_scratch_path(spark, "genre-averages")
    ratings = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    maintain_genre_averages(ratings, movies, state_dir).awaitTermination()
    return current_table(spark, state_dir, "averages", AVERAGES_SCHEMA)


def stream_top_movies_per_genre(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available rating lines and return the five most-rated movies per genre."""
    state_dir = state_dir or new_scratch_path(spark, "top-movies")
    lines = stream_table(spark, data_dir, "rating_lines")
    maintain_top_movies(
        lines, read_table(spark, data_dir, "movies"), state_dir
    ).awaitTermination()
    return current_table(spark, state_dir, "top_movies", TOP_MOVIES_SCHEMA)


def stream_weekly_genre_activity(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available ratings and return counts and averages by genre and event-time week."""
    state_dir = state_dir or new_scratch_path(spark, "weekly-activity")
    ratings = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    maintain_weekly_activity(ratings, movies, state_dir).awaitTermination()
    return current_table(spark, state_dir, "weeks", WEEKLY_ACTIVITY_SCHEMA)


def _add_totals(
    state: VersionedTables, table: str, totals: DataFrame, *keys: str
) -> DataFrame:
    combined = state.read_with(table, totals.select(*keys, "rating_sum", "n"))
    return merge_totals(combined, *keys).select("*", avg_rating())
