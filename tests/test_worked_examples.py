"""Tests for reports on small synthetic inputs with hand-computed results."""

import pytest

from cellreel.plans.clustering.fits import kmeans_trim_each_iteration
from cellreel.plans.cytometry.quality import sample_marker_drift
from cellreel.plans.movies.genres import genre_decade_ratings
from cellreel.plans.movies.models import rater_adjusted_movie_ratings
from cellreel.plans.movies.users import rating_sessions
from tests.made_up import from_epoch_seconds, make_cell, write_tables
from tests.support import collect_sorted_rows


def test_drift_is_ks_distance_from_pooled_distribution(spark, tmp_path):
    cells = [
        make_cell("a", 1),
        make_cell("a", 2),
        make_cell("a", 2),
        make_cell("b", 2),
        make_cell("b", 3),
    ]
    actual = sample_marker_drift(spark, write_tables(tmp_path, measurements=cells))
    # At value 2, the empirical CDF is 4/5 for the pooled cells, 1 for sample a and 1/2 for sample b.
    expected = [("a", 3, pytest.approx(0.2)), ("b", 2, pytest.approx(0.3))]
    assert (
        collect_sorted_rows(
            actual.where("marker = 'ly6c'"), "sample_id", "n", "ks_distance"
        )
        == expected
    )


def test_adjusted_ratings_correct_for_negative_rater_bias(spark, tmp_path):
    ratings = [
        ("kind", "a", 5.0, None),
        ("harsh", "a", 3.0, None),
        ("harsh", "b", 1.0, None),
    ]
    input_dir = write_tables(tmp_path, ratings=ratings)
    actual = rater_adjusted_movie_ratings(spark, input_dir, damping=0, iterations=2)
    # The global mean is 3. The first pass fits movie biases +1 and -2, then rater biases +1 and -0.5.
    assert collect_sorted_rows(actual) == [("a", 2, 4.0, 3.75), ("b", 1, 1.0, 1.5)]


def test_subtotals_count_multi_genre_movie_once(spark, tmp_path):
    movies = [("1", "One (1994)", "Drama|Heist"), ("2", "Two (2003)", "Drama")]
    ratings = [("u", "1", 5.0, None), ("v", "1", 3.0, None), ("u", "2", 1.0, None)]
    actual = genre_decade_ratings(
        spark, write_tables(tmp_path, movies=movies, ratings=ratings)
    )
    assert collect_sorted_rows(actual) == [
        ("all", None, None, 2, 3, 3.0),
        ("decade", None, 1990, 1, 2, 4.0),
        ("decade", None, 2000, 1, 1, 1.0),
        ("genre", "Drama", None, 2, 3, 3.0),
        ("genre", "Heist", None, 1, 2, 4.0),
        ("genre_decade", "Drama", 1990, 1, 2, 4.0),
        ("genre_decade", "Drama", 2000, 1, 1, 1.0),
        ("genre_decade", "Heist", 1990, 1, 2, 4.0),
    ]


def test_trimmed_outlier_does_not_affect_centroid(spark, tmp_path):
    cells = [make_cell("s", x) for x in [*range(1, 10), 1_000]]
    input_dir = write_tables(
        tmp_path, measurements=cells, start_centroids=[(1, 0, 0, 0)]
    )
    [centroid] = kmeans_trim_each_iteration(spark, input_dir, iterations=2).collect()
    assert (centroid.ly6c, centroid.cd11b, centroid.sca1) == (5, 0, 0)


def test_gap_of_exactly_30_minutes_continues_session(spark, tmp_path):
    timestamps = [-1, 1799, 1799, 3599, 5400]
    ratings = [
        ("u", str(ts % 2), None if ts > 5000 else 4.0, from_epoch_seconds(ts))
        for ts in timestamps
    ]
    actual = rating_sessions(spark, write_tables(tmp_path, ratings=ratings))
    assert collect_sorted_rows(actual.drop("first_ts", "last_ts")) == [
        ("u", 1, 4, 1, 4.0),
        ("u", 2, 1, 1, None),
    ]
