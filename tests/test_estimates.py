"""Test that approximate reports stay within their documented error bounds."""

import math

import numpy as np
import pytest

from cellreel.plans.clustering.outliers import approx_trim_cutoffs
from cellreel.plans.clustering.structure import approx_cell_neighbors
from cellreel.plans.cytometry.common import FEATURES
from cellreel.plans.cytometry.quality import approx_marker_quantiles
from cellreel.plans.movies.genres import approx_raters_per_genre
from cellreel.plans.movies.rankings import approx_most_rated_movies
from cellreel.plans.sql import LABELED_POINTS, MOVIE_GENRES, POINTS, UTC_TIME
from tests.made_up import make_cell, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

NEIGHBOR_COLUMNS = [f"neighbor_{name}" for name in FEATURES]


def test_distinct_raters_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT genre, year({UTC_TIME}) AS year, count(*) AS n, count(DISTINCT user_id) AS users
            FROM ratings JOIN {MOVIE_GENRES} USING (movie_id)
            WHERE user_id IS NOT NULL AND ts IS NOT NULL
            GROUP BY GROUPING SETS ((genre, year), (genre))""",
    ).to_pylist()
    estimates = approx_raters_per_genre(spark, data_dir).collect()
    actual = {(row.genre, row.year): row for row in estimates}
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row = actual[expected["genre"], expected["year"]]
        assert row.n == expected["n"]
        assert abs(row.approx_users - expected["users"]) <= max(
            2, 0.05 * expected["users"]
        )


def test_frequent_movies_when_cardinality_exceeds_sketch_capacity(
    spark, any_limits, tmp_path
):
    counts = {"hot": 50_000, "often": 330, "between": 250, "seldom": 140, None: 5_000}
    counts |= {f"rare{n}": 1 for n in range(100_000)}
    ratings = [
        (None, movie_id, None, None) for movie_id, n in counts.items() for _ in range(n)
    ]
    np.random.default_rng(1).shuffle(ratings)
    input_dir = write_tables(tmp_path, ratings=ratings, movies=[("hot", "Hot", None)])

    actual = {
        row.movie_id: row
        for row in approx_most_rated_movies(spark, input_dir).collect()
    }
    total = len(ratings) - counts[None]
    assert {"hot", "often"} <= actual.keys() <= {"hot", "often", "between"}
    assert (actual["hot"].title, actual["often"].title) == ("Hot", None)
    for movie_id, row in actual.items():
        assert row.n_total == total
        assert abs(row.approx_n - counts[movie_id]) <= total / 1000


def test_frequent_movies_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT movie_id, title, count(*) AS approx_n, (sum(count(*)) OVER ())::BIGINT AS n_total
        FROM ratings LEFT JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
        GROUP BY movie_id, title QUALIFY 500 * approx_n > n_total"""
    assert_same_rows(
        approx_most_rated_movies(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_marker_quantile_rank_error_is_within_one_percent(spark, data_dir):
    points = run_sql(data_dir, f"FROM {POINTS} WHERE sample_id IS NOT NULL").to_pandas()
    samples = dict(list(points.groupby("sample_id")))
    actual = approx_marker_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(samples)
    for row in actual:
        values = np.sort(samples[row.sample_id][row.marker])
        assert row.n == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            rank_bounds = [
                math.floor((quantile - 0.01) * row.n),
                math.ceil((quantile + 0.01) * row.n) + 1,
            ]
            low, high = values[np.clip(rank_bounds, 1, row.n) - 1]
            assert low <= estimate <= high


def test_trim_cutoffs_retain_about_ninety_percent(spark, data_dir):
    clusters = (
        run_sql(data_dir, f"FROM {LABELED_POINTS}").to_pandas().groupby("cluster_id")
    )
    actual = approx_trim_cutoffs(spark, data_dir).collect()
    assert len(actual) == len(clusters)
    for row in actual:
        distances = clusters.get_group(row.cluster_id).dist_sq
        assert row.n == len(distances)
        assert (
            row.n_kept == (distances <= row.cutoff).sum() >= math.floor(0.899 * row.n)
        )
        assert (distances < row.cutoff).sum() <= math.ceil(0.901 * row.n)


def compute_neighbor_recall(spark, data_dir: str, sample_size: int) -> float:
    points = (
        run_sql(data_dir, f"SELECT DISTINCT ly6c, cd11b, sca1 FROM {POINTS}")
        .to_pandas()
        .values
    )
    actual = approx_cell_neighbors(spark, data_dir).toArrow().to_pandas()
    actual = actual.sort_values([*FEATURES, "rank"])
    queries = actual[list(FEATURES)].values
    neighbors = actual[NEIGHBOR_COLUMNS].values
    distances = actual.dist_sq.values.reshape(len(points), 5)

    assert (actual["rank"].values.reshape(-1, 5) == np.arange(1, 6)).all()
    assert not actual.duplicated([*FEATURES, *NEIGHBOR_COLUMNS]).any()
    assert (distances > 0).all() and (np.diff(distances) >= 0).all()
    np.testing.assert_allclose(
        np.square(queries - neighbors).sum(axis=1), distances.ravel()
    )
    hits = [
        distances[i]
        <= np.partition(np.square(points - queries[5 * i]).sum(axis=1), 5)[5] + 1e-12
        for i in np.random.default_rng(0).permutation(len(points))[:sample_size]
    ]
    return np.mean(hits)


def test_neighbors_are_exact(spark, data_dir):
    assert compute_neighbor_recall(spark, data_dir, 1_000) == 1


def test_neighbors_are_exact_across_large_partitions(spark, large_sample_dir):
    assert compute_neighbor_recall(spark, large_sample_dir, 1_000) == 1


@pytest.mark.parametrize("n_distinct", [1, 2, 3])
def test_small_inputs_return_all_other_cells_as_neighbors(spark, tmp_path, n_distinct):
    input_dir = write_tables(
        tmp_path, measurements=[make_cell("s", x) for x in range(n_distinct)] * 2
    )
    pairs = [(a, b) for a in range(n_distinct) for b in range(n_distinct) if a != b]
    assert (
        collect_sorted_rows(
            approx_cell_neighbors(spark, input_dir), "ly6c", "neighbor_ly6c"
        )
        == pairs
    )
