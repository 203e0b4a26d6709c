"""Tests that sessionization shuffles ratings once and stays correct for hot user keys."""

import re
from datetime import UTC, datetime
from itertools import accumulate
from random import Random

import pytest

from cellreel.operators.joins import split_hot_keys
from cellreel.plans.movies.sql import RATING_SESSIONS
from cellreel.plans.movies.users import rating_sessions
from cellreel.sources.tables import read_table
from tests.made_up import write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def ratings_dir(tmp_path):
    # Synthetic data: nulls in every column, ties, duplicates and gaps near the session timeout.
    rng, rows = Random(1), []
    for user, n in {"busy": 80, "1": 10, "01": 10, "": 1, None: 40}.items():
        gaps = rng.choices([0, 1, 1799, 1800, 1800.5, 1801, 90_000], k=n)
        timestamps = [
            datetime.fromtimestamp(ts - 5_000, UTC) for ts in accumulate(gaps)
        ]
        for ts in [*timestamps, None]:
            rating = rng.choice([0.5, 4.0, None, float("nan"), float("inf")])
            rows.append((user, rng.choice(["a", "b", "", None]), rating, ts))
    return write_tables(tmp_path, ratings=rows + rows[::3])


def test_sessions_match_sql_for_regular_and_hot_keys(spark, any_limits, ratings_dir):
    assert_same_rows(
        rating_sessions(spark, ratings_dir), run_sql(ratings_dir, RATING_SESSIONS)
    )


def test_empty_ratings_produce_no_sessions(spark, empty_dir):
    assert_same_rows(
        rating_sessions(spark, empty_dir), run_sql(empty_dir, RATING_SESSIONS)
    )


def test_ratings_without_hot_keys_are_shuffled_once(spark, sample_dir, capsys):
    sessions = rating_sessions(spark, sample_dir)
    sessions.collect()
    sessions.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange ", executed_plan)) == 1


def test_split_hot_keys_isolates_only_keys_over_task_row_limit(
    spark, tight_limits, ratings_dir
):
    ratings = read_table(spark, ratings_dir, "ratings")
    regular_df, hot_df = split_hot_keys(ratings, ["user_id"])
    assert collect_sorted_rows(hot_df.select("user_id").distinct()) == [("busy",)]
    assert_same_rows(regular_df.unionByName(hot_df), ratings)
