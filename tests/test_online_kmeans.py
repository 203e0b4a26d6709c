"""Tests for group-by-group online k-means updates against a hand-computed example."""

from unittest import mock

import numpy as np

from cellreel.operators import online_kmeans
from cellreel.operators.centroids import Centroids
from cellreel.operators.kmeans import assigned_totals
from tests.support import make_df


def test_each_group_uses_distributed_aggregation_even_when_small(spark):
    points = make_df(
        spark, [("c", 7.0), ("a", 4.0), ("b", 6.0), ("a", 9.0)], "name string, x double"
    )
    initial_centroids = Centroids.numbered(["x"], [0, 10])
    with mock.patch.object(
        online_kmeans, "assigned_totals", wraps=assigned_totals
    ) as totals_spy:
        steps = list(
            online_kmeans.update_by_group(
                points, "name", initial_centroids, np.zeros((2, 3)), 2
            )
        )
    assert totals_spy.call_count == 3
    assert [(totals.tolist(), checkpoint_key) for totals, checkpoint_key in steps] == [
        ([[1, 16, 4], [1, 1, 9]], None),
        ([[2, 20, 10], [1, 1, 9]], "b"),
        ([[2, 20, 10], [2, 5, 16]], None),
    ]
