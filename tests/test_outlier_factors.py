"""Tests for local outlier factors across partition boundaries."""

import numpy as np

from cellreel.operators import neighbors
from cellreel.session import ROWS_PER_TASK_KEY
from cellreel.workspace import materialize
from tests.brute_force import squared_distances
from tests.support import make_df, collect_sorted_rows, settings


def test_outlier_factors_are_exact_with_only_boundary_links_materialized(
    spark, monkeypatch
):
    points = np.random.default_rng(7).normal(size=(3_000, 2))
    distances = np.sqrt(squared_distances(points, points))
    knn_indices = distances.argsort(axis=1)[:, 1:6]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    densities = 1 / np.maximum(knn_distances, knn_distances[knn_indices, -1]).mean(
        axis=1
    )
    expected = np.column_stack(
        [points, densities[knn_indices].mean(axis=1) / densities]
    )

    materialized = []

    def materialize_spy(df, label):
        materialized.append(materialize(df, label))
        return materialized[-1]

    monkeypatch.setattr(neighbors, "materialize", materialize_spy)
    points_df = make_df(spark, points.tolist(), "x double, y double")
    with settings(spark, {ROWS_PER_TASK_KEY: 16_000}):
        actual = collect_sorted_rows(
            neighbors.local_outlier_factors(points_df, ["x", "y"], k=5)
        )

    np.testing.assert_allclose(sorted(actual), sorted(expected.tolist()), rtol=1e-12)
    assert max(df.count() for df in materialized) == len(points)
    [scored_df] = [df for df in materialized if "_links" in df.columns]
    assert scored_df.where("_links is not null").count() < len(points) / 2
