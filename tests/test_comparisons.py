"""Test population comparisons, gates and the cell map against known values and brute force."""

import csv
import math
from itertools import combinations_with_replacement, product

import numpy as np
import pytest

from cellreel.cli import main
from cellreel.functions.statistics import two_sided_tail
from cellreel.plans.clustering.comparisons import (
    population_gates,
    population_signature_markers,
)
from cellreel.plans.clustering.structure import cell_map
from cellreel.plans.sql import FEATURES, LABELED_POINTS, MARKERS
from tests.brute_force import squared_distances
from tests.made_up import make_cell, write_tables
from tests.support import collect_sorted_rows, run_sql

CENTROIDS = [(1, 0, 0, 0), (2, 4, 0, 0), (3, 99, 0, 0)]


def test_auc_counts_ties_as_half(spark, tmp_path):
    cluster_cells = [
        make_cell("s", 0, c04=value, c05=None) for value in (1, 2, 3, math.nan)
    ]
    other_cells = [make_cell("s", 4, c04=value) for value in (2, 2, 0)]
    input_dir = write_tables(
        tmp_path, measurements=cluster_cells + other_cells, known_centroids=CENTROIDS
    )
    actual = population_signature_markers(spark, input_dir).where(
        "cluster_id = 1 and marker < 'c07'"
    )
    expected = [
        ("c04", 3, 3, pytest.approx(6 / 9)),
        ("c05", 0, 3, None),
        ("c06", 4, 3, 0.5),
    ]
    assert collect_sorted_rows(actual.drop("cluster_id")) == expected


def test_t_distribution_tails_match_closed_forms_and_tables():
    t = np.array([0, 1e-4, 0.3, 1, 1.7, 2.5, 40])
    np.testing.assert_allclose(
        two_sided_tail(t, 0 * t + 1), 1 - 2 * np.arctan(t) / np.pi
    )
    np.testing.assert_allclose(
        two_sided_tail(-t, 0 * t + 2), 1 - t / np.sqrt(2 + t * t)
    )
    normal_tails = [math.erfc(value / math.sqrt(2)) for value in t]
    np.testing.assert_allclose(two_sided_tail(t, 0 * t + 1e7), normal_tails, rtol=1e-5)
    assert two_sided_tail(np.array([2.228139]), np.array([10.0])) == pytest.approx(0.05)


def test_tissues_are_compared_at_sample_level(spark, tmp_path):
    samples = {
        "a": ("liver", 1),
        "b": (" liver", 2),
        "c": ("lung, left", 3),
        "d": ("skin", 4),
    }
    samples |= {"unnamed": ("", 0), "disputed": ("liver", 0)}
    experiments = [
        (name, *[None] * 4, tissue, None, None) for name, (tissue, _) in samples.items()
    ]
    experiments += [
        experiments[0],
        ("disputed ", *[None] * 4, "Liver", None, None),
        ("a", *[None] * 7),
    ]
    cells = [
        make_cell(name, 4 * (n >= n_cluster_1))
        for name, (_, n_cluster_1) in samples.items()
        for n in range(4)
    ]
    write_tables(tmp_path, known_centroids=CENTROIDS)
    input_dir = write_tables(tmp_path, measurements=cells, experiments=experiments)
    assert (
        main(
            [
                "compare_tissue_populations",
                "--data",
                input_dir,
                "--output",
                f"{input_dir}/out",
            ]
        )
        == 0
    )

    [part_file] = tmp_path.glob("out/part-*")
    _, *rows = csv.reader(part_file.read_text().splitlines())
    actual = {
        tuple(row[:2]): [float(value) if value else None for value in row[2:]]
        for row in rows
    }
    assert len(actual) == 9
    assert actual["liver", "1"] == pytest.approx(
        [2, 0.375, 0.875, -(8**0.5), 1 - 0.8**0.5]
    )
    assert actual["liver", "3"] == [2, 0, 0, None, None]
    assert actual["lung, left", "2"] == pytest.approx([1, 0.25, 1.25 / 3, None, None])


def test_gate_f1_matches_exhaustive_search(spark, tmp_path):
    points = np.random.default_rng(7).integers(0, 5, (600, 3)).astype(float)
    centroids = [(1, 1, 1, 1), (2, 3, 2, 2), (3, 1, 3, 4), (4, 99, 0, 0)]
    cells = [make_cell("s", *point) for point in points]
    input_dir = write_tables(tmp_path, measurements=cells, known_centroids=centroids)
    boxes = np.array(
        list(product(combinations_with_replacement(range(5), 2), repeat=3))
    )
    for gate, in_cluster, points in compute_and_check_gates(spark, input_dir):
        in_box = (
            (boxes[:, None, :, 0] <= points) & (points <= boxes[:, None, :, 1])
        ).all(axis=2)
        f1_scores = (
            2
            * in_box[:, in_cluster].sum(axis=1)
            / (in_cluster.sum() + in_box.sum(axis=1))
        )
        assert gate.f1 == pytest.approx(f1_scores.max())


def test_each_gate_bound_is_near_optimal(spark, sample_dir):
    for gate, in_cluster, points in compute_and_check_gates(spark, sample_dir):
        margins = np.hstack([points - gate[1:7:2], gate[2:7:2] - points])
        for bound in range(6):
            in_other_bounds = (np.delete(margins, bound, axis=1) >= 0).all(axis=1)
            true_positives = np.cumsum(
                in_cluster[in_other_bounds][
                    np.argsort(-margins[in_other_bounds, bound])
                ]
            )
            assert (
                2 * true_positives / (gate.n + 1 + np.arange(len(true_positives)))
            ).max() <= gate.f1 + 0.002


def compute_and_check_gates(spark, data_dir):
    cells = run_sql(data_dir, f"FROM {LABELED_POINTS}").to_pandas()
    gates = population_gates(spark, data_dir).collect()
    points = cells[FEATURES].values
    assert [gate.cluster_id for gate in gates] == sorted(set(cells.cluster_id))
    for gate in gates:
        in_cluster = (cells.cluster_id == gate.cluster_id).values
        in_gate = ((gate[1:7:2] <= points) & (points <= gate[2:7:2])).all(axis=1)
        assert gate[7:10] == (
            in_cluster.sum(),
            in_gate.sum(),
            (in_cluster & in_gate).sum(),
        )
        yield gate, in_cluster, points


def test_cell_map_preserves_neighbors_better_than_pca(spark, small_sample_dir):
    actual = cell_map(spark, small_sample_dir).toPandas()
    points = actual[MARKERS].values
    embedding = actual[["x", "y"]].values
    marker_distances = squared_distances(points, points)

    def compute_neighbor_error(coordinates):
        nearest = squared_distances(coordinates, coordinates).argsort(axis=1)[:, 1:6]
        return np.take_along_axis(marker_distances, nearest, axis=1).mean()

    scores, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    assert compute_neighbor_error(embedding) <= 0.8 * compute_neighbor_error(
        scores[:, :2] * singular_values[:2]
    )
    embedding_distances = squared_distances(embedding, embedding)
    assert (
        np.corrcoef(
            np.sqrt(marker_distances.ravel()), np.sqrt(embedding_distances.ravel())
        )[0, 1]
        >= 0.55
    )


@pytest.mark.parametrize("n_distinct", [1, 12, 40])
def test_cell_map_coordinates_are_finite_for_small_inputs(spark, tmp_path, n_distinct):
    input_dir = write_tables(
        tmp_path, measurements=[make_cell("s", x) for x in range(n_distinct)] * 2
    )
    actual = cell_map(spark, input_dir).toPandas()
    assert (
        actual.n.tolist() == [2] * n_distinct
        and np.isfinite(actual[["x", "y"]].values).all()
    )
