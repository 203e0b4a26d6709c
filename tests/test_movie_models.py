"""Test rating models against brute-force references and held-out ratings."""

import numpy as np
import pandas as pd

from cellreel.plans.movies.models import predict_ratings, recommend_movies
from cellreel.plans.movies.users import user_taste_segments
from cellreel.plans.sql import IS_COMPLETE, MOVIE_GENRES
from tests.brute_force import best_kmeans_sse
from tests.made_up import (
    NEW_YEAR_2024,
    from_epoch_seconds,
    make_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

ACTUAL_AND_BASELINE = f"""
    WITH used AS (
        SELECT *, epoch(ts) < {NEW_YEAR_2024} AS early FROM ratings
        WHERE {IS_COMPLETE} AND rating BETWEEN 0.5 AND 5)
    SELECT user_id, movie_id, avg(rating) AS actual,
           coalesce((SELECT avg(rating) FROM used WHERE early AND movie_id = late.movie_id),
                    (SELECT avg(rating) FROM used WHERE early), 2.75) AS baseline
    FROM used late WHERE NOT early GROUP BY user_id, movie_id"""


def check_segments(spark, data_dir: str) -> None:
    user_genres_sql = (
        f"SELECT user_id, genre FROM ratings JOIN {MOVIE_GENRES} USING (movie_id)"
    )
    rows = run_sql(data_dir, f"{user_genres_sql} WHERE user_id IS NOT NULL").to_pandas()
    counts = pd.crosstab(rows.user_id, rows.genre)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = (
        user_taste_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    assert segments.n.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) == {1, 2, 3, 4, 5}
    residuals = profiles - profiles.groupby(segments.segment).transform("mean")
    np.testing.assert_allclose(
        segments.dist_sq, np.square(residuals).sum(axis=1), atol=1e-12
    )
    assert segments.dist_sq.sum() <= 1.05 * best_kmeans_sse(profiles.values, 5)


def test_segment_sse_is_close_to_best_restart(spark, data_dir):
    check_segments(spark, data_dir)


def test_segments_with_many_genres(spark, tmp_path):
    n_movies = 128
    movies = [(str(n), None, f"main {n % 5}|niche {n}") for n in range(n_movies)]
    ratings = [(str(n % 40), str(n), None, None) for n in range(n_movies)]
    check_segments(spark, write_tables(tmp_path, movies=movies, ratings=ratings))


def test_segments_distinguish_rare_genres_in_same_hash_bucket(spark, tmp_path):
    candidates_df = spark.range(2_000).selectExpr("concat('rare ', id) as name")
    rare_genres = [
        name for (name,) in candidates_df.where("pmod(hash(name), 64) = 0").take(5)
    ]
    movies = [
        ("all", None, "|".join(map(str, range(64)))),
        *((name, None, name) for name in rare_genres),
    ]
    user_movies = [
        (user, movie)
        for user in range(50)
        for movie in ["all", *[rare_genres[user % 5]] * 100]
    ]
    ratings = [(str(user), movie, None, None) for user, movie in user_movies]
    segments = user_taste_segments(
        spark, write_tables(tmp_path, movies=movies, ratings=ratings)
    )
    segments = segments.toPandas()
    assert (
        segments.segment.value_counts().tolist() == [10] * 5
        and segments.dist_sq.sum() < 1e-12
    )


def test_predictions_outperform_movie_average_baseline(spark, sample_dir):
    predictions = predict_ratings(spark, sample_dir).toArrow()
    assert_same_rows(
        predictions.drop("predicted"), run_sql(sample_dir, ACTUAL_AND_BASELINE)
    )
    rows = predictions.to_pandas()
    rmse = np.sqrt(
        np.square(rows[["predicted", "baseline"]].sub(rows.actual, axis=0)).mean()
    )
    assert rmse.predicted <= 0.95 * rmse.baseline


def test_held_out_values_do_not_influence_predictions(spark, awkward_dir, tmp_path):
    def invert_held_out_rating(user_id, movie_id, rating, ts):
        is_held_out = (
            ts
            and ts >= from_epoch_seconds(NEW_YEAR_2024)
            and rating
            and 0.5 <= rating <= 5
        )
        return user_id, movie_id, 5.5 - rating if is_held_out else rating, ts

    ratings = [
        invert_held_out_rating(*row) for row in make_edge_case_tables()["ratings"]
    ]
    inverted_dir = write_tables(tmp_path, ratings=ratings)
    predictions = predict_ratings(spark, awkward_dir).toArrow()
    assert_same_rows(
        predictions.drop("predicted"), run_sql(awkward_dir, ACTUAL_AND_BASELINE)
    )
    assert_same_rows(
        predict_ratings(spark, inverted_dir).drop("actual"), predictions.drop("actual")
    )
    assert all(0.5 <= value <= 5 for value in predictions["predicted"].to_pylist())


def test_prediction_defaults_to_scale_midpoint_without_training_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, ratings=[("u", "m", 5.0, from_epoch_seconds(NEW_YEAR_2024))]
    )
    assert collect_sorted_rows(predict_ratings(spark, input_dir)) == [
        ("u", "m", 5.0, 2.75, 2.75)
    ]


def test_recommends_unrated_catalog_movies_to_every_user(spark, awkward_dir):
    tables = make_edge_case_tables()
    unrated = {
        row[0]: {movie[0] for movie in tables["movies"]} for row in tables["ratings"]
    }
    for user_id, movie_id, *_ in tables["ratings"]:
        unrated[user_id].discard(movie_id)
    del unrated[None]

    recommendations = (
        recommend_movies(spark, awkward_dir).toPandas().sort_values("rank")
    )
    assert set(recommendations.user_id) <= unrated.keys()
    for user_id, candidates in unrated.items():
        user_rows = recommendations[recommendations.user_id == user_id]
        assert user_rows["rank"].tolist() == [1, 2, 3, 4, 5][: len(candidates)]
        assert user_rows.movie_id.is_unique and set(user_rows.movie_id) <= candidates
        assert user_rows.score.is_monotonic_decreasing


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, tmp_path):
    assert recommend_and_measure_lift(spark, sample_dir, tmp_path)[1] >= 1.05


def test_recommendations_are_personalized_for_large_catalog(
    spark, large_sample_dir, tmp_path
):
    recommendations, lift = recommend_and_measure_lift(
        spark, large_sample_dir, tmp_path
    )
    shares = recommendations.movie_id.value_counts(normalize=True)
    assert lift >= 1.15 and len(shares) > 50 and shares.iloc[:10].sum() < 0.7


def recommend_and_measure_lift(spark, sample_dir, tmp_path):
    """Train on 80% of ratings; return recommendations and their lift over a popularity baseline."""
    ratings_sql = f"SELECT user_id, movie_id, max(rating) AS rating FROM ratings WHERE {IS_COMPLETE}"
    ratings = run_sql(
        sample_dir, f"{ratings_sql} GROUP BY ALL ORDER BY ALL"
    ).to_pandas()
    is_held_out = np.random.default_rng(0).random(len(ratings)) < 0.2
    train = ratings[~is_held_out]
    test_positives = ratings[is_held_out & (ratings.rating >= 4)]
    movies = [
        tuple(row.values()) for row in run_sql(sample_dir, "FROM movies").to_pylist()
    ]
    train_dir = write_tables(
        tmp_path, movies=movies, ratings=list(train.itertuples(index=False))
    )

    by_popularity = train.movie_id.value_counts().index
    baseline_rows = [
        (user_id, movie_id)
        for user_id, rated in train.groupby("user_id").movie_id
        for movie_id in by_popularity[: len(rated) + 5].difference(rated, sort=False)[
            :5
        ]
    ]
    baseline = pd.DataFrame(baseline_rows, columns=["user_id", "movie_id"])
    recommendations = recommend_movies(spark, train_dir).toPandas()
    return recommendations, len(recommendations.merge(test_positives)) / len(
        baseline.merge(test_positives)
    )
