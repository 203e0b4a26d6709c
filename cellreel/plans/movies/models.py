"""Models trained on the stored ratings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from cellreel.functions.numbers import is_finite
from cellreel.operators.factorization import fit_biases, truncated_svd
from cellreel.operators.joins import lookup_join
from cellreel.operators.retrieval import scale_vectors, top_unseen_items
from cellreel.plans.movies.common import (
    RATING_KEY,
    TOP_K,
    filter_complete_ratings,
    read_movie_tables,
)
from cellreel.sources.tables import read_table
from cellreel.workspace import materialize

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
LIKED_FROM = 4.0
HELD_OUT_FROM = datetime(2024, 1, 1, tzinfo=UTC)


def rater_adjusted_movie_ratings(
    spark: SparkSession, data_dir: str, damping: float = 5.0, iterations: int = 10
) -> DataFrame:
    """Compute mean movie ratings adjusted for user bias and regularized for low rating counts."""
    ratings = read_table(spark, data_dir, "ratings")
    valid_ratings = ratings.dropna(subset=RATING_KEY).where(is_finite("rating"))
    biases = fit_biases(
        valid_ratings, "movie_id", "user_id", "rating", damping, iterations
    )
    adjusted = (col("offset") + biases.mean).alias("adjusted_rating")
    return biases.first.select(
        "movie_id", "n", col("average").alias("avg_rating"), adjusted
    )


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    damping: float = 2.0,
    iterations: int = 3,
) -> DataFrame:
    """Predict held-out ratings from earlier ones, with the movie average as a baseline.

    A prediction is the global mean plus regularized movie and user biases. Movies and users
    missing from the training set have zero bias.
    """
    ratings = filter_complete_ratings(read_table(spark, data_dir, "ratings"))
    valid_ratings = ratings.where(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    is_training = col("ts") < held_out_from
    training = valid_ratings.where(is_training)
    biases = fit_biases(training, "movie_id", "user_id", "rating", damping, iterations)
    global_mean = lit(biases.mean or (LOWEST_RATING + HIGHEST_RATING) / 2)

    movie_biases = biases.first.selectExpr(
        "movie_id", "average", "offset as movie_offset"
    )
    user_biases = materialize(
        biases.second.selectExpr("user_id", "offset as user_offset"), "offsets"
    )
    held_out = valid_ratings.where(~is_training)
    pairs = held_out.groupBy(*RATING_KEY).agg(avg("rating").alias("actual"))
    pairs = lookup_join(pairs, movie_biases, ["movie_id"], "left")
    pairs = lookup_join(pairs, user_biases, ["user_id"], "left", costly_rows=True)
    raw_prediction = (
        global_mean + zeroifnull("movie_offset") + zeroifnull("user_offset")
    )
    predicted = least(greatest(raw_prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    baseline = coalesce("average", global_mean).alias("baseline")
    return pairs.select(*RATING_KEY, "actual", baseline, predicted.alias("predicted"))


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    factors: int = 8,
    iterations: int = 3,
    seed: int = 42,
    popularity: float = 0.3,
) -> DataFrame:
    """Recommend to each user the top ``k`` catalog movies that they have not rated.

    The score is ``prior * (1 + similarity)``, which keeps the two terms balanced at any catalog
    size. The similarity is the cosine between the movie and user factors in a low-rank
    decomposition of the rating matrix (Cremonesi, Koren and Turrin, 2010). The prior is the
    movie's smoothed like count relative to the most-liked movie, raised to ``popularity``. For
    users with no valid ratings, movies are ranked by the prior alone.
    """
    movies, ratings = read_movie_tables(spark, data_dir)
    valid_rating = when(
        col("rating").between(LOWEST_RATING, HIGHEST_RATING), col("rating")
    )
    interactions = (
        ratings.where("user_id is not null")
        .groupBy(col("user_id").alias("user"), col("movie_id").alias("item"))
        .agg(avg(valid_rating).alias("rating"))
    )
    interactions = materialize(interactions, "seen")
    rated = interactions.dropna()
    user_factors, item_factors = truncated_svd(
        rated, "user", "item", "rating", factors, iterations, seed
    )

    like_counts = rated.where(col("rating") >= LIKED_FROM).groupBy("item").count()
    [(max_likes,)] = like_counts.agg(F.max("count")).collect()
    prior = F.pow((zeroifnull("count") + 1) / ((max_likes or 0) + 1), popularity).alias(
        "prior"
    )
    vector = coalesce("vector", array_repeat(lit(0.0), factors)).alias("vector")
    catalog = movies.selectExpr("movie_id as item", "title")
    users = (
        interactions.select("user")
        .distinct()
        .join(user_factors, "user", "left")
        .select("user", vector)
    )
    items = catalog.join(item_factors, "item", "left").join(like_counts, "item", "left")
    items = scale_vectors(items.select("item", vector, prior), col("prior"))
    recommendations = top_unseen_items(users, items, interactions.drop("rating"), k)
    return lookup_join(recommendations, catalog, ["item"], costly_rows=True).selectExpr(
        "user as user_id", "rank", "item as movie_id", "title", "score"
    )
