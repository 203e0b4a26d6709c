"""Test k-means behavior on small, hand-computed cases and check its invariants."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellreel.operators import blocks, centroids
from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.kmeans import Points, fit, iterate_kmeans, update
from cellreel.session import ROWS_PER_TASK_KEY
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

XY = ["x", "y"]


def make_1d_points(spark, *xs):
    return make_df(spark, [(float(x),) for x in xs], "x double")


@pytest.fixture
def cloud(spark):
    return make_df(
        spark,
        np.random.default_rng(5).integers(0, 9, (400, 2)) / 8,
        "x double, y double",
    )


def test_ties_are_broken_by_highest_cluster_id(spark):
    assert collect_sorted_rows(
        assign_clusters(make_1d_points(spark, 1), Centroids.numbered(["x"], [0, 2]))
    ) == [(1, 2, 1)]


def test_all_points_are_assigned_to_single_centroid(spark):
    step = update(make_1d_points(spark, 1, 5), Centroids.numbered(["x"], [0]))
    assert collect_sorted_rows(
        step.to_frame(spark, sse=step.errors, shift=step.shifts)
    ) == [(1, 2, 3, 26, 3)]


def test_empty_cluster_centroid_is_unchanged(spark):
    step = update(make_1d_points(spark, 0, 1), Centroids.numbered(["x"], [0, 9]))
    assert collect_sorted_rows(step.to_frame(spark)) == [(1, 2, 0.5), (2, 0, 9)]


def test_sizes_are_computed_before_centroid_update(spark):
    points = make_1d_points(spark, 0, 2, 3, 10)
    step = update(points, Centroids.numbered(["x"], [0, 3]))
    assert collect_sorted_rows(step.to_frame(spark)) == [(1, 1, 0), (2, 3, 5)]
    assert update(points, step.after).sizes.tolist() == [2, 2]


def test_sizes_sum_to_row_count_and_sse_never_increases(cloud):
    with Points(cloud, XY) as points:
        steps = list(iterate_kmeans(points, Centroids.uniform(4, XY, seed=1), 5))
    sse_history = [step.errors.sum() for step in steps]
    assert {step.sizes.sum() for step in steps} == {400}
    assert (np.diff(sse_history) <= 1e-9).all()


def test_warm_start_resumes_fit_regardless_of_partitioning(cloud):
    initial = Centroids.uniform(4, XY, seed=1)
    with Points(cloud, XY) as points, Points(cloud.repartition(7), XY) as repartitioned:
        full_fit = fit(points, initial, 4)
        resumed_fit = fit(repartitioned, fit(points, initial, 2).after, 2)
    assert resumed_fit.after.to_json() == full_fit.after.to_json()


def test_numpy_and_generated_code_agree_on_ties(spark, cloud, monkeypatch):
    initial = Centroids.numbered(XY, [(0, 0), (1, 1), (0, 1), (0, 0)])
    expected_step = update(cloud, initial)
    expected_labels = assign_clusters(cloud, initial)
    monkeypatch.setattr(centroids, "MAX_INLINE_COORDINATES", 0)
    monkeypatch.setattr(blocks, "MERGE_WIDTH", 2)
    with Points(cloud.repartition(9), XY) as points:
        [actual_step] = points.step_each([initial])
    assert_same_rows(assign_clusters(cloud, initial), expected_labels)
    assert_same_rows(
        *(
            step.to_frame(spark, sse=step.errors)
            for step in (actual_step, expected_step)
        )
    )


@pytest.mark.parametrize("limit", [400, 399])
def test_partitioning_is_preserved_even_if_points_fit_one_task(spark, cloud, limit):
    initial = Centroids.uniform(4, XY, seed=1)
    with settings(spark, {ROWS_PER_TASK_KEY: limit}), Points(
        cloud.repartition(7), XY
    ) as points:
        first_step = points.step(initial)
        repeated_step = points.step(initial)
        assert points.rows.rdd.getNumPartitions() == 7
    assert repeated_step.after.to_json() == first_step.after.to_json()


def test_cached_points_are_unpersisted_on_exit(cloud):
    with Points(cloud, XY) as points:
        assert points.rows.storageLevel.useMemory
    assert not points.rows.storageLevel.useMemory


@pytest.mark.parametrize("rows", [[], [(1, 0.0), (1, 1.0)], [(1, np.nan)], [(1, None)]])
def test_invalid_centroids_are_rejected(rows):
    with pytest.raises(ValueError, match="centroids need"):
        Centroids.from_rows(
            [{"cluster_id": cluster_id, "x": x} for cluster_id, x in rows], ["x"]
        )


@given(st.integers(1, 20), st.integers())
def test_random_initialization_is_deterministic_and_prefix_stable(k, seed):
    coordinates = Centroids.uniform(k, XY, seed).coordinates
    assert ((0 <= coordinates) & (coordinates < 1)).all()
    assert (Centroids.uniform(k + 1, XY, seed).coordinates[:k] == coordinates).all()


@given(st.lists(st.integers(1, 9), min_size=1), st.integers(1, 20))
def test_coalesce_batches_preserves_row_count_and_bounds_table_size(
    lengths, target_rows
):
    batches = [pa.record_batch({"x": pa.nulls(length)}) for length in lengths]
    sizes = [len(table) for table in blocks.coalesce_batches(batches, target_rows)]
    assert sum(sizes) == sum(lengths)
    assert (
        min(target_rows, sum(lengths)) <= min(sizes)
        and max(sizes) < 2 * target_rows + 9
    )
