"""Upsert deliveries into versioned tables.

Each merge commits one new version atomically, so an interrupted run leaves either the old table
or the new one. Merges are idempotent, except that ``action`` records what the latest merge did
to each row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, when

from cellreel.plans.movies.common import (
    RATING_KEY,
    filter_complete_ratings,
    get_latest_ratings,
)
from cellreel.sources.deliveries import Delivery
from cellreel.sources.layers import Upsert
from cellreel.sources.records import MOVIE_CSV, RATING_CSV, read_records
from cellreel.sources.tables import read_table
from cellreel.sources.versioned import VersionedTables
from cellreel.workspace import materialize, new_scratch_path


def merge_ratings(
    initial_ratings: DataFrame, files: Delivery, state: VersionedTables
) -> DataFrame:
    """Upsert rating files into the table of latest ratings per user and movie.

    The table is seeded from ``initial_ratings`` on first use. On a timestamp tie, a delivered
    rating replaces an initial one so that corrections apply; between two delivered ratings, the
    higher wins. The ``delivered`` flag is persisted, so the result is independent of file order.

    Only incoming keys are looked up, and only changed rows are written. Each row stores the
    sequence number of the ``merge`` that changed it, and that merge's ``action``.
    """
    if "ratings" not in state:
        latest = get_latest_ratings(filter_complete_ratings(initial_ratings))
        seed_rows = latest.selectExpr(
            "*", "false as delivered", "0L as merge", "'kept' as action"
        )
        state.commit(
            upsert={"ratings": Upsert(materialize(seed_rows, "stored"), RATING_KEY)}
        )

    parsed = filter_complete_ratings(read_records(files.body(), RATING_CSV))
    incoming = materialize(
        get_latest_ratings(parsed.where("user_id != '' and movie_id != ''")), "new"
    )
    matched = state.look_up("ratings", incoming)
    existing = matched.selectExpr(*RATING_KEY, "struct(ts, delivered, rating) as old")
    action = (
        when(isnull("old"), "inserted")
        .when(expr("old.ts = ts and old.rating = rating"), "kept")
        .otherwise("updated")
    )
    merge_id = state.notes.get("merges", 0) + 1
    changed = (
        incoming.join(existing, RATING_KEY, "left")
        .selectExpr("*", "true as delivered", f"{merge_id}L as merge")
        .where("old is null or struct(ts, delivered, rating) > old")
        .withColumn("action", action)
        .drop("old")
    )
    upsert = {"ratings": Upsert(materialize(changed, "changed"), RATING_KEY)}
    state.commit(upsert=upsert, notes={"merges": merge_id})
    latest_action = f"if(merge = {merge_id}, action, 'kept') as action"
    return state.read("ratings").selectExpr(*RATING_KEY, "rating", "ts", latest_action)


def merge_catalog(
    initial_catalog: DataFrame, files: Delivery, state: VersionedTables
) -> DataFrame:
    """Upsert movie CSV files into the catalog, seeded from ``initial_catalog`` on first use.

    Lines are deduplicated by movie id, keeping the last. Movies missing from the delivery are
    retained and marked ``absent``.
    """
    catalog = state.read("movies") if "movies" in state else initial_catalog
    existing = catalog.selectExpr("movie_id", "struct(title, genres) as old")
    incoming = (
        read_records(files.numbered().body(), MOVIE_CSV)
        .where("movie_id != ''")
        .groupBy("movie_id")
        .agg(expr("max_by(struct(title, genres), struct(file_name, line_no)) as new"))
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "absent")
        .when(expr("old <=> new"), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "movie_id", "full").withColumn(
        "current", coalesce("new", "old")
    )
    state.commit(
        replace={
            "movies": merged.select("movie_id", "current.*", action.alias("action"))
        }
    )
    return state.read("movies")


def upsert_ratings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert delivered ratings into the stored ones and return the latest per user and movie."""
    state = VersionedTables(
        spark, state_dir or new_scratch_path(spark, "latest-ratings")
    )
    files = Delivery(read_table(spark, data_dir, "rating_lines"))
    return merge_ratings(read_table(spark, data_dir, "ratings"), files, state)


def merge_movie_catalog(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered movie files and return the catalog with each movie's merge action."""
    state = VersionedTables(spark, state_dir or new_scratch_path(spark, "catalog"))
    files = Delivery.from_table(spark, data_dir, "movie_lines")
    return merge_catalog(read_table(spark, data_dir, "movies"), files, state)
