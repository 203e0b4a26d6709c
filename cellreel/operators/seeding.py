"""Data-driven centroid initialization for k-means."""

import zlib
from collections.abc import Sequence
from functools import partial
from itertools import compress, count

import numpy as np

from cellreel.operators.blocks import sum_by_group
from cellreel.operators.centroids import Centroids, nearest
from cellreel.operators.kmeans import Points, Step

N_INIT_TRIALS = 16
# Iterations per round. Only the best quarter of the trials continues after each round.
TRIAL_ITERATIONS = 4
MAX_ITERATIONS = 50
# A fit has converged when a centroid update would reduce the error by less than this fraction.
MIN_GAIN = 1e-4


def init_around_mean(points: Points, k: int, seed: int) -> Centroids:
    """Draw reproducible initial centroids within two standard deviations of the mean.

    Empty input gives an empty set of centroids.
    """
    n, *sums = points.total(lambda block: np.append(block.shape[1], block.sum(axis=1)))
    if not n:
        return Centroids.numbered(points.features, [])
    means = np.array(sums) / n
    # The residuals capture any floating-point error in the means and correct the variance for it.
    residuals, squares = points.total(partial(_power_sums, means)) / n
    stddevs = np.sqrt((squares - residuals**2).clip(min=0))
    samples = Centroids.uniform(k, points.features, seed)
    return samples.moved_to(means + (4 * samples.coordinates - 2) * stddevs)


def init_from_groups(points: Points, coarse: Centroids) -> Centroids:
    """Initialize centroids from a ``coarse`` clustering on a subset of the features.

    Each centroid is its cluster's mean over all features. Empty clusters are dropped.
    """
    axes = [points.features.index(name) for name in coarse.features]
    centers = coarse.coordinates

    def sum_by_cluster(block: np.ndarray) -> np.ndarray:
        labels, _ = nearest(block[axes], centers)
        return sum_by_group(labels, len(centers), [np.ones(len(labels)), *block])

    totals = points.total(sum_by_cluster)
    non_empty = totals[:, 0] > 0
    ids = tuple(compress(coarse.ids, non_empty))
    return Centroids(
        ids, points.features, totals[non_empty, 1:] / totals[non_empty, :1]
    )


def fit_from_data(points: Points, k: int, seed: int) -> Step:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Multiple k-means++ initializations (Arthur and Vassilvitskii, 2007) are sampled from and
    evaluated on the full dataset. They share each pass, and only centroids and sums are collected.

    The fitted centroids are the returned step's ``before``, for which its sizes and errors are
    exact. Clusters are numbered from 1 in coordinate order.
    """
    coordinates = _choose_initial_centers(points, k, seed)
    iterations_left = MAX_ITERATIONS
    seeds = count(seed + k)
    while len(coordinates):
        centroids = Centroids.numbered(points.features, np.unique(coordinates, axis=0))
        step = points.step(centroids)
        non_empty = centroids.coordinates[step.sizes > 0]
        if len(non_empty) < k and step.errors.any():
            [coordinates] = _add_next_center(points, [non_empty], next(seeds))
        elif len(non_empty) < len(centroids.ids):
            coordinates = non_empty
        elif iterations_left and not _has_converged(step):
            coordinates = step.after.coordinates
            iterations_left = iterations_left - 1
        else:
            return step
    empty_centroids = Centroids.numbered(points.features, [])
    return Step.from_totals(empty_centroids, np.empty((0, 2 + len(points.features))))


def _power_sums(origin: np.ndarray, block: np.ndarray) -> np.ndarray:
    deltas = block - origin[:, None]
    return np.stack([deltas.sum(axis=1), np.square(deltas).sum(axis=1)])


def _has_converged(step: Step) -> bool:
    error = step.errors.sum()
    return error == 0 or step.sizes @ step.shifts**2 <= MIN_GAIN * error


def _choose_initial_centers(points: Points, k: int, seed: int) -> np.ndarray:
    trials = [np.empty((0, len(points.features)))] * N_INIT_TRIALS
    for i in range(k):
        trials = _add_next_center(points, trials, seed + i)
    models = [Centroids.numbered(points.features, centers) for centers in trials]
    while len(models) > 1 and models[0].ids:
        for _ in range(TRIAL_ITERATIONS):
            steps = sorted(points.step_each(models), key=lambda step: step.errors.sum())
            models = [step.after for step in steps]
        models = models[: max(1, len(models) // 4)]
    return models[0].coordinates


def _add_next_center(
    points: Points, trials: Sequence[np.ndarray], seed: int
) -> list[np.ndarray]:
    """Add a center to each trial by distance-weighted sampling, unless all distances are zero.

    A point's sampling key is its distance divided by an exponential variate, and the largest key is
    selected. The variates depend only on the seed and the block, so task retries are deterministic.
    """
    n_features = len(points.features)
    find_nearest = points.nearest
    get_coords = points.coordinates

    def sample_block(block: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([seed, zlib.crc32(block.tobytes())])
        best = np.zeros((len(trials), 1 + n_features))
        for row, centers in zip(best, trials if block.size else []):
            _, distances = find_nearest(block, centers)
            keys = (distances if len(centers) else 1) / rng.exponential(
                size=len(distances)
            )
            row[:] = np.append(keys.max(), get_coords(block, keys.argmax(), n_features))
        return best

    samples = points.total(
        sample_block, lambda a, b: np.where(a[:, :1] >= b[:, :1], a, b)
    )
    return [
        np.vstack([trial, row[1:]]) if row[0] else trial
        for trial, row in zip(trials, samples)
    ]
