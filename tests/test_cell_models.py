"""Test cell models against brute-force references and synthetic populations."""

import numpy as np
import pandas as pd
import pytest

from cellreel.plans.clustering.alignment import SHIFTS, sample_shifts
from cellreel.plans.clustering.fits import kmeans_data_seeded
from cellreel.plans.clustering.populations import cluster_silhouette
from cellreel.plans.clustering.structure import (
    cell_community_profiles,
    cell_graph_communities,
    cell_outlier_factors,
    gaussian_mixture_populations,
    marker_principal_components,
)
from cellreel.plans.sql import FEATURES, IS_VALID, LABELED_POINTS, MARKERS, POINTS
from tests.brute_force import best_kmeans_sse, nearest_centers, squared_distances
from tests.made_up import make_cell, write_tables
from tests.support import collect_sorted_rows, run_sql


def load_points(data_dir: str) -> np.ndarray:
    return run_sql(data_dir, f"FROM {POINTS}").to_pandas()[FEATURES].values


def test_silhouette_matches_brute_force(spark, awkward_dir):
    cells = run_sql(awkward_dir, f"FROM {LABELED_POINTS}").to_pandas()
    distances = squared_distances(cells[FEATURES].values, cells[FEATURES].values)
    labels = cells.cluster_id.values

    def compute_silhouette(index: int) -> float:
        in_cluster = labels == labels[index]
        if in_cluster.sum() == 1:
            return 0.0
        a = distances[index, in_cluster].sum() / (in_cluster.sum() - 1)
        b = min(
            distances[index, labels == other].mean()
            for other in set(labels[~in_cluster])
        )
        return (b - a) / max(a, b)

    expected = (
        pd.Series(map(compute_silhouette, range(len(cells))))
        .groupby(labels)
        .agg(["size", "mean"])
    )
    actual = collect_sorted_rows(cluster_silhouette(spark, awkward_dir))
    np.testing.assert_allclose(actual, expected.reset_index().values, atol=1e-12)


def test_silhouette_is_zero_for_single_cluster(spark, tmp_path):
    centroids = [(1, 0, 0, 0), (2, 9, 9, 9)]
    cells = [make_cell("s", 0), make_cell("s", 1)]
    input_dir = write_tables(tmp_path, measurements=cells, known_centroids=centroids)
    assert collect_sorted_rows(cluster_silhouette(spark, input_dir)) == [(1, 2, 0.0)]


def test_mixture_matches_reference_expectation_maximization(spark, data_dir):
    points = load_points(data_dir)
    initial = run_sql(data_dir, "FROM start_centroids ORDER BY cluster_id").to_pandas()
    means, k = initial[FEATURES].values, len(initial)
    weights, covariances = np.full(k, 1 / k), [np.eye(3)] * k
    ridge = np.eye(3) / 1000
    for _ in range(20):
        densities = np.array(
            [
                np.exp(
                    -((points - mean) @ np.linalg.inv(cov) * (points - mean)).sum(
                        axis=1
                    )
                    / 2
                )
                * weight
                / np.sqrt(np.linalg.det(cov))
                for weight, mean, cov in zip(weights, means, covariances)
            ]
        )
        posteriors = densities / densities.sum(axis=0)
        weights = posteriors.mean(axis=1)
        means = [np.average(points, axis=0, weights=p) for p in posteriors]
        covariances = [
            np.cov(points.T, aweights=p, bias=True) + ridge for p in posteriors
        ]

    expected = np.column_stack(
        [initial.cluster_id, weights, means, list(map(np.diag, covariances))]
    )
    actual = collect_sorted_rows(gaussian_mixture_populations(spark, data_dir))
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def test_zero_weight_mixture_component_keeps_mean_and_variance(spark, tmp_path):
    initial = [(1, 0, 0, 0), (2, 500, 0, 0)]
    cells = [make_cell("s", 1), make_cell("s", 3)]
    input_dir = write_tables(tmp_path, measurements=cells, start_centroids=initial)
    expected = [(1, 1, 2, 0, 0, 1.001, 0.001, 0.001), (2, 0, 500, 0, 0, 1, 1, 1)]
    np.testing.assert_allclose(
        collect_sorted_rows(gaussian_mixture_populations(spark, input_dir)), expected
    )


def test_mixture_returns_initial_parameters_for_empty_input(spark, empty_dir):
    actual = collect_sorted_rows(
        gaussian_mixture_populations(spark, empty_dir), "weight", "var_sca1"
    )
    assert actual == [(0.25, 1.0)] * 4


def test_principal_components_match_svd(spark, data_dir):
    cells = (
        run_sql(data_dir, f"FROM measurements WHERE {IS_VALID}")
        .to_pandas()[MARKERS]
        .values
    )
    cells = cells[np.isfinite(cells).all(axis=1)]
    _, singular_values, components = np.linalg.svd(
        cells - cells.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(cells) - 1)

    actual = marker_principal_components(spark, data_dir).collect()
    assert len(actual) == 3 * len(MARKERS)
    for row in actual:
        component = components[row.component - 1]
        variance = variances[row.component - 1]
        loading = component[MARKERS.index(row.marker)] * np.sign(
            max(component, key=abs)
        )
        expected = (loading, variance, variance / variances.sum())
        assert row[2:] == pytest.approx(expected, abs=1e-9)


def test_identical_cells_have_no_principal_components(spark, tmp_path):
    input_dir = write_tables(tmp_path, measurements=[make_cell("s", 0.1, 0.2, 0.7)] * 9)
    assert marker_principal_components(spark, input_dir).collect() == []


def test_seeded_kmeans_sse_is_close_to_best_restart(spark, data_dir):
    points = load_points(data_dir)
    actual = kmeans_data_seeded(spark, data_dir).toPandas()
    centers = actual[FEATURES].values
    labels, distances = nearest_centers(points, centers)

    assert actual.cluster_id.tolist() == [1, 2, 3, 4, 5]
    assert centers.tolist() == sorted(centers.tolist())
    assert actual.n.tolist() == np.bincount(labels).tolist() and actual.n.min() > 0
    np.testing.assert_allclose(actual.sse, np.bincount(labels, distances), atol=1e-9)
    assert actual.sse.sum() <= 1.05 * best_kmeans_sse(points, 5)


@pytest.mark.parametrize("n_rare", [0, 2, 4])
def test_seeded_kmeans_finds_singletons_among_duplicates(spark, tmp_path, n_rare):
    cells = [make_cell("s", 0.1)] * 20_000 + [
        make_cell("s", 1 + x) for x in range(n_rare)
    ]
    actual = kmeans_data_seeded(
        spark, write_tables(tmp_path, measurements=cells)
    ).toPandas()
    assert actual.n.tolist() == [20_000] + [1] * n_rare
    assert actual.sse.sum() == pytest.approx(0, abs=1e-12)


def test_seeded_kmeans_isolates_outliers_of_different_magnitudes(spark, tmp_path):
    inliers = [make_cell("s", x) for x in np.linspace(0, 1, 30_000)]
    input_dir = write_tables(
        tmp_path, measurements=[*inliers, make_cell("s", 1e4), make_cell("s", 1e12)]
    )
    assert kmeans_data_seeded(spark, input_dir).toPandas().n.tolist()[3:] == [1, 1]


def test_communities_separate_concentric_and_rare_populations(spark, tmp_path):
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, 9_000)
    ring = np.column_stack([3 * np.cos(angles), 3 * np.sin(angles), 0 * angles])
    populations = {
        "ring": ring,
        "ball": np.zeros((4_000, 3)),
        "rare": np.full((90, 3), 3.5),
    }
    cells = [
        make_cell(name, *point)
        for name, points in populations.items()
        for point in points + rng.normal(0, 0.25, points.shape)
    ]
    input_dir = write_tables(
        tmp_path, measurements=[*cells, make_cell("unusable", np.nan)]
    )

    labeled_df = cell_graph_communities(spark, input_dir)
    grouped = labeled_df.groupBy("community", "sample_id", "community_size")
    expected = [
        (1, "ring", 9_000, 9_000),
        (2, "ball", 4_000, 4_000),
        (3, "rare", 90, 90),
    ]
    assert collect_sorted_rows(grouped.count()) == expected


@pytest.mark.parametrize("unit", [1, 0.001])
def test_dense_population_forms_community_at_any_scale(spark, tmp_path, unit):
    rng = np.random.default_rng(5)
    wide = rng.normal(0, 0.4, (8_000, 3))
    tight = rng.normal(5.1, 0.05, (400, 3))
    populations = {"wide": wide, "tight": tight}
    cells = [
        make_cell(name, *point)
        for name, points in populations.items()
        for point in unit * points
    ]
    labeled_df = cell_graph_communities(
        spark, write_tables(tmp_path, measurements=cells)
    )
    counts_df = labeled_df.groupBy("community", "sample_id").count()
    assert collect_sorted_rows(counts_df) == [(1, "wide", 8_000), (2, "tight", 400)]


@pytest.mark.parametrize("folder", ["small_sample_dir", "sample_dir"])
def test_communities_recover_known_populations(spark, request, folder):
    sample_dir = request.getfixturevalue(folder)
    known_centroids = run_sql(
        sample_dir, "SELECT DISTINCT ly6c, cd11b, sca1 FROM known_centroids"
    )
    profiles = cell_community_profiles(spark, sample_dir).toPandas()
    matches, distances = nearest_centers(
        profiles[FEATURES].values, known_centroids.to_pandas().values
    )
    assert sorted(matches) == list(range(len(known_centroids)))
    assert distances.max() < 1
    assert profiles.n.sum() == len(load_points(sample_dir))


def test_outlier_factors_match_brute_force(spark, any_limits, tmp_path):
    points = np.vstack([np.random.default_rng(4).normal(size=(300, 3)), [9, 9, 9]])
    distances = np.sqrt(squared_distances(points, points))
    neighbors = distances.argsort(axis=1)[:, 1:11]
    neighbor_distances = np.take_along_axis(distances, neighbors, axis=1)
    densities = 1 / np.maximum(
        neighbor_distances, neighbor_distances[neighbors, -1]
    ).mean(axis=1)
    expected = np.column_stack([points, densities[neighbors].mean(axis=1) / densities])

    cells = [make_cell("s", *point) for point in points] + [
        make_cell(None, 9, 9, 9),
        make_cell("s", np.inf),
    ]
    actual = collect_sorted_rows(
        cell_outlier_factors(spark, write_tables(tmp_path, measurements=cells))
    )
    np.testing.assert_allclose(actual, sorted(expected.tolist()))


def test_sample_shift_is_distinguished_from_population_imbalance(
    spark, any_limits, tmp_path
):
    rng = np.random.default_rng(6)
    centers = np.array([(0, 0, 0), (4, 4, 0)])
    population_sizes = {
        "plain": (400, 400),
        "lopsided": (700, 10),
        "shifted": (150, 150),
    }
    true_shifts = {
        "plain": (0, 0, 0),
        "lopsided": (0, 0, 0),
        "shifted": (0.5, 0, -0.75),
    }
    cells = [
        make_cell(name, *(center + true_shifts[name] + rng.normal(0, 0.2, 3)))
        for name, sizes in population_sizes.items()
        for center in centers.repeat(sizes, axis=0)
    ]
    cells += [make_cell(None, 50), make_cell("plain", np.nan)]
    approx_centroids = [(3, 1, 0, 0), (8, 3, 5, 1), (9, 99, 99, 99)]
    input_dir = write_tables(
        tmp_path, measurements=cells, known_centroids=approx_centroids
    )

    actual = sample_shifts(spark, input_dir).toPandas().set_index("sample_id")
    assert actual.n.to_dict() == {
        name: sum(sizes) for name, sizes in population_sizes.items()
    }
    relative_shifts = (
        actual.loc[list(true_shifts), SHIFTS] - actual.loc["plain", SHIFTS]
    )
    np.testing.assert_allclose(relative_shifts, list(true_shifts.values()), atol=0.05)
