"""Brute-force NumPy reference implementation of k-means."""

import numpy as np


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between two sets of points."""
    return np.square(points[:, None, :] - other_points[None, :, :]).sum(axis=2)


def nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance. Ties go to the last index."""
    distances = squared_distances(points, centers)
    return len(centers) - 1 - distances[:, ::-1].argmin(axis=1), distances.min(axis=1)


def update_centers(
    points: np.ndarray, labels: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster, keeping the previous center for empty clusters."""
    clusters = (points[labels == label] for label in range(len(centers)))
    return np.array(
        [
            cluster.mean(axis=0) if len(cluster) else center
            for cluster, center in zip(clusters, centers)
        ]
    )


def best_kmeans_sse(points: np.ndarray, k: int, n_init: int = 30) -> float:
    """Return the lowest sum of squared errors over ``n_init`` randomly initialized k-means runs."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    sse_values = []
    for _ in range(n_init):
        centers = rng.choice(unique_points, k, replace=False)
        for _ in range(15):
            centers = update_centers(
                points, nearest_centers(points, centers)[0], centers
            )
        sse_values.append(nearest_centers(points, centers)[1].sum())
    return min(sse_values)
