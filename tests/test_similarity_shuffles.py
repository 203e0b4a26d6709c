"""Tests that set similarity is exact under skew and reshuffles only hot members."""

from random import Random

import pytest

from cellreel.operators import similarity
from cellreel.plans.movies.rankings import similar_movies
from cellreel.plans.movies.sql import SIMILAR_MOVIES
from cellreel.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from cellreel.workspace import materialize
from tests.made_up import write_tables
from tests.support import assert_same_rows, run_sql, settings


@pytest.fixture
def ratings_dir(tmp_path):
    # Synthetic data: unusual and null IDs, duplicates, unknown movies and very active users.
    rng = Random(3)
    movie_ids = ["", "01", *map(str, range(38))]
    degrees = {"hot": 40, "busy": 20, "": 5, None: 35} | {
        str(n): 1 + n % 9 for n in range(60)
    }
    pairs = [
        (user, movie)
        for user, n in degrees.items()
        for movie in rng.sample(movie_ids, n)
    ]
    pairs += [(user, movie) for user in degrees for movie in ("7", "unknown", None)]
    pairs += pairs[::5] + [("repeats", "1"), ("repeats", "7")] * 20
    movies = [(movie, None, None) for movie in movie_ids]
    return write_tables(
        tmp_path, movies=movies, ratings=[(*pair, None, None) for pair in pairs]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, -1])
def test_only_hot_member_lists_are_materialized_and_reshuffled(
    spark, monkeypatch, ratings_dir, max_broadcast_bytes
):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    monkeypatch.setattr(similarity, "HUB_DEGREE", 15)
    # Disable hub detection, which would exclude the very active users from the lists.
    original_find_hubs = similarity._find_hubs
    monkeypatch.setattr(
        similarity, "_find_hubs", lambda df: ([], original_find_hubs(df)[1])
    )
    with settings(
        spark, {ROWS_PER_TASK_KEY: 30, MAX_BROADCAST_BYTES_KEY: max_broadcast_bytes}
    ):
        expected = run_sql(ratings_dir, SIMILAR_MOVIES)
        assert len(expected) > 100
        assert_same_rows(similar_movies(spark, ratings_dir), expected)
    assert {row.member for row in materialized["lists"].collect()} == {
        "busy",
        "hot",
        "repeats",
    }
