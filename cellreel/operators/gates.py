"""Fit a gate per cluster: the axis-aligned box that selects its points with the highest F1 score.

Each pass bins the points into a per-cluster grid, and one task searches all boxes of that grid.
The bin edges are quantiles of the cluster. The first pass uses evenly spaced quantiles, and later
passes refine the grid around the bounds of the current best box.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, percentile_approx

from cellreel.operators.blocks import as_matrix
from cellreel.workspace import create_local_df

QUANTILES = 1_024
# (stride, radius) per pass, in quantiles: bin edge spacing and search radius around each bound.
PASSES = ((64, QUANTILES), (16, 80), (4, 20), (1, 5))


def fit_gates(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one gate per ``cluster_id``. Scans the points seven times.

    Each row has the inclusive bounds ``<feature>_low`` and ``<feature>_high``, the cluster size
    ``n``, the gated point count ``n_gated``, and the true positive count ``n_correct``.
    """
    probs = expr(
        f"array({', '.join(f'{n / QUANTILES}D' for n in range(QUANTILES + 1))})"
    )
    sketches = (
        percentile_approx(name, probs, 8 * QUANTILES).alias(name) for name in features
    )
    summaries = points.groupBy("cluster_id").agg(count("*"), *sketches).collect()
    quantiles = {cluster: np.array(values) for cluster, _, *values in summaries}
    bound_idx = {
        cluster: np.array([[0, QUANTILES + 1]] * len(features)) for cluster in quantiles
    }
    # Bins exclude their upper edge, so the last edge lies just above the maximum.
    edges = {
        c: np.hstack([q, np.nextafter(q[:, -1:], np.inf)]) for c, q in quantiles.items()
    }
    for stride, radius in PASSES:
        offsets = np.arange(-radius, radius + 1, stride)
        edge_idx = {
            cluster: [
                np.unique((span[:, None] + offsets).clip(0, QUANTILES + 1))
                for span in box
            ]
            for cluster, box in bound_idx.items()
        }
        grids = {
            c: [row[idx] for row, idx in zip(edges[c], edge_idx[c])] for c in edge_idx
        }
        for cluster, box in _search_grids(points, features, grids):
            bound_idx[cluster] = np.array(
                [idx[span] for idx, span in zip(edge_idx[cluster], box)]
            )

    boxes = {
        c: np.take_along_axis(edges[c], box, axis=1) for c, box in bound_idx.items()
    }
    for box in boxes.values():
        box[:, 1] = np.nextafter(box[:, 1], -np.inf)
    # Shrinking a gate to the bounding box of its true positives can only remove false positives.
    extents = array(*(array(F.min(name), F.max(name)) for name in features))
    true_positives = _apply_gates(points, features, boxes).where("gate = cluster_id")
    gates = {
        c: np.array(box)
        for c, box in true_positives.groupBy("gate").agg(extents).collect()
    }
    aggs = [count("*"), expr("count_if(gate = cluster_id)")]
    counts = sorted(
        _apply_gates(points, features, gates).groupBy("gate").agg(*aggs).collect()
    )

    ids, n_gated, n_correct = np.array(counts, np.int64).reshape(-1, 3).T
    bound_cols = [f"{name}_{suffix}" for name in features for suffix in ("low", "high")]
    bounds = np.array([gates[cluster] for cluster in ids]).reshape(-1, len(bound_cols))
    sizes = np.array([n for _, n, *_ in sorted(summaries)], np.int64)
    columns = {"cluster_id": ids, **dict(zip(bound_cols, bounds.T)), "n": sizes}
    return create_local_df(
        points.sparkSession, columns | {"n_gated": n_gated, "n_correct": n_correct}
    )


def find_best_box(cluster_counts: np.ndarray, total_counts: np.ndarray) -> np.ndarray:
    """Return the per-axis (start, end) of the box of grid cells with the highest F1 score.

    A box beats a score if and only if its sum of 2 * cluster_counts - score * total_counts is large
    enough, so the maximum-sum box is selected until the score stops improving (Dinkelbach, 1967).
    """
    best_box, best_score = None, 0.0
    while True:
        box = _max_sum_box(2 * cluster_counts - best_score * total_counts)
        cells = tuple(slice(*span) for span in box)
        score = (
            2
            * cluster_counts[cells].sum()
            / (cluster_counts.sum() + total_counts[cells].sum())
        )
        if score <= best_score:
            return best_box
        best_box, best_score = box, score


def _max_sum_box(weights: np.ndarray) -> np.ndarray:
    """Find the maximum-sum box by scanning axis 0, vectorized over all ranges of the other axes."""
    prefix_sums = np.pad(weights, [(1, 0)] * weights.ndim)
    ranges = [np.triu_indices(size, 1) for size in prefix_sums.shape[1:]]
    for axis in range(weights.ndim):
        prefix_sums = prefix_sums.cumsum(axis)

    def sum_ranges(sums: np.ndarray) -> np.ndarray:
        for axis, (starts, ends) in enumerate(ranges):
            sums = sums.take(ends, axis) - sums.take(starts, axis)
        return sums

    min_totals = sum_ranges(prefix_sums[0])
    best_starts = np.zeros(min_totals.shape, int)
    max_sum = -np.inf
    box = None
    for end in range(1, len(prefix_sums)):
        totals = sum_ranges(prefix_sums[end])
        idx = np.unravel_index((totals - min_totals).argmax(), min_totals.shape)
        if totals[idx] - min_totals[idx] > max_sum:
            max_sum = totals[idx] - min_totals[idx]
            box = [
                (best_starts[idx], end),
                *((a[i], b[i]) for (a, b), i in zip(ranges, idx)),
            ]
        best_starts[totals < min_totals] = end
        min_totals = np.minimum(min_totals, totals)
    return np.array(box)


def _search_grids(points: DataFrame, features: Sequence[str], grids: dict) -> list:
    """Return (cluster, best box) rows, given each cluster's bin edges on every axis."""
    shapes = {
        cluster: [len(edges) - 1 for edges in grid] for cluster, grid in grids.items()
    }

    def bin_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, labels = as_matrix(batch, features), batch["cluster_id"].to_numpy()
            for cluster, grid in grids.items():
                bins = np.array(
                    [np.searchsorted(*axis, "right") for axis in zip(grid, matrix)]
                ).T
                in_grid = ((bins > 0) & (bins <= shapes[cluster])).all(axis=1)
                cells = np.ravel_multi_index(bins[in_grid].T - 1, shapes[cluster])
                columns = [
                    np.full(len(cells), cluster),
                    cells,
                    labels[in_grid] == cluster,
                ]
                yield pa.record_batch(columns, ["cluster_id", "cell", "own"])

    def search_grid(cells: pa.Table) -> pa.Table:
        cluster = cells["cluster_id"][0].as_py()
        counts = np.zeros((2, np.prod(shapes[cluster])))
        counts[:, cells["cell"].to_numpy()] = as_matrix(cells, ["own", "everyone"])
        box = find_best_box(*counts.reshape(2, *shapes[cluster]))
        return pa.table({"cluster_id": [cluster], "box": [box.tolist()]})

    binned = points.mapInArrow(bin_points, "cluster_id long, cell long, own boolean")
    aggs = [count_if("own").alias("own"), count("*").alias("everyone")]
    cell_counts = binned.groupBy("cluster_id", "cell").agg(*aggs)
    by_cluster = cell_counts.repartition(max(len(grids), 1), "cluster_id").groupBy(
        "cluster_id"
    )
    return by_cluster.applyInArrow(
        search_grid, "cluster_id long, box array<array<long>>"
    ).collect()


def _apply_gates(points: DataFrame, features: Sequence[str], boxes: dict) -> DataFrame:
    """Return one row per point and ``gate`` that contains it. Bounds are inclusive."""

    def gate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch, features)
            for cluster, box in boxes.items():
                gated = batch.filter(
                    ((box[:, :1] <= matrix) & (matrix <= box[:, 1:])).all(axis=0)
                )
                yield gated.append_column("gate", np.full(len(gated), cluster))

    return points.mapInArrow(gate_batches, f"{points.schema.toDDL()}, gate long")
