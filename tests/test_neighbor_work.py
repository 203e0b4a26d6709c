"""Test that neighbor search work is balanced across tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cellreel.operators import neighbors
from cellreel.session import ROWS_PER_TASK_KEY
from tests.support import make_df, collect_sorted_rows, settings


def test_kd_tree_prunes_most_points_for_distant_queries(monkeypatch):
    rng = np.random.default_rng(10)
    indexed_points = rng.random((3, 50_000))
    queries = rng.random((3, 200)) + [[3], [0], [0]]
    comparison_counts = []
    original_distances = neighbors._KDTree._distances

    def distances_spy(tree, points, leaf):
        distances = original_distances(tree, points, leaf)
        comparison_counts.append(distances.size)
        return distances

    monkeypatch.setattr(neighbors._KDTree, "_distances", distances_spy)
    [(_, neighbor_indices, _)] = neighbors._KDTree(indexed_points, 5).search(queries)
    expected = [
        np.square(indexed_points.T - point).sum(axis=1).argsort()[:5]
        for point in queries.T
    ]
    np.testing.assert_array_equal(neighbor_indices.reshape(-1, 5), expected)
    assert sum(comparison_counts) < 0.05 * 50_000 * 200


def test_each_spatial_partition_is_searched_in_separate_task(spark):
    points = np.random.default_rng(11).normal(size=(4_000, 2)).tolist()
    with settings(spark, {ROWS_PER_TASK_KEY: 1_000}):
        points_df = make_df(spark, points, "x double, y double")
        neighbors_df = neighbors.nearest_neighbors(points_df, ["x", "y"], k=3)
        partition_sizes = [
            row[1]
            for row in neighbors_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3 * 4_000 and max(partition_sizes) <= 3 * 1_000


@pytest.mark.parametrize("n_far", [40, 2_400])
def test_extreme_values_do_not_cause_all_to_all_halo_requests(
    spark, monkeypatch, n_far
):
    points = np.random.default_rng(13).normal(size=(4_000, 2))
    points[:n_far, 0] = 1e9
    points_df = make_df(spark, points.tolist(), "x double, y double")
    shuffle_inputs = []
    original_repartition = type(points_df).repartitionById

    def repartition_spy(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(points_df), "repartitionById", repartition_spy)
    with settings(spark, {ROWS_PER_TASK_KEY: 1_000}):
        neighbors_df = neighbors.nearest_neighbors(points_df, ["x", "y"], k=1)
        partition_sizes = [
            row[1]
            for df in shuffle_inputs
            for row in df.groupBy("_run").count().collect()
        ]
    assert max(partition_sizes) <= 1_000

    nearest = [
        np.square(points - point).sum(axis=1).argpartition(1)[1] for point in points
    ]
    expected = sorted(map(tuple, np.hstack([points, points[nearest]]).tolist()))
    assert (
        sorted(collect_sorted_rows(neighbors_df, "x", "y", "neighbor_x", "neighbor_y"))
        == expected
    )
