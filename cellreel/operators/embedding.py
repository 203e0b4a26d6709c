"""Landmark-based 2D embedding of high-dimensional points.

A small set of landmarks is fitted by k-means on all points and laid out by t-SNE (van der Maaten
and Hinton, 2008). Each landmark gets a non-overlapping disc. A point is placed in the disc of its
nearest landmark by projecting its offset onto that landmark's top two principal components.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cellreel.operators.blocks import as_matrix, sum_by_group
from cellreel.operators.kmeans import Points

POINTS_PER_LANDMARK = 10
LANDMARK_ITERATIONS = 6
LAYOUT_STEPS = 300


def with_embedding(
    df: DataFrame, features: Sequence[str], max_landmarks: int
) -> DataFrame:
    """Add ``x`` and ``y`` to distinct points. The input is read four times and never shuffled."""
    n_landmarks = min(max_landmarks, 1 + df.count() // POINTS_PER_LANDMARK)
    sample = df.orderBy(xxhash64(*features)).limit(n_landmarks).toArrow()
    landmarks = (
        as_matrix(sample, features).T if len(sample) else np.zeros((1, len(features)))
    )
    with Points(df, features) as points:
        for _ in range(LANDMARK_ITERATIONS):
            totals = points.total(partial(_offset_sums, landmarks))
            landmarks = landmarks + totals[:, 1:] / totals[:, :1].clip(min=1)
        scatter = points.total(partial(_offset_products, landmarks))
    covariances = (scatter / totals[:, :1].clip(min=1)).reshape(
        len(landmarks), len(features), -1
    )
    variances, eigenvectors = np.linalg.eigh(covariances)
    axes = eigenvectors[:, :, -2:] / np.sqrt(variances[:, None, -2:].clip(min=1e-12))
    centers = _tsne_layout(landmarks)
    distances = np.sqrt(_squared_distances(centers, centers)) + np.diag(
        np.full(len(centers), 1e3)
    )
    radii = distances.min(axis=1) / 2

    def embed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, offsets = _offsets(landmarks, as_matrix(batch, features))
            projected = np.einsum("fp,pfa->pa", offsets, axes[labels])
            scale = radii[labels] / np.sqrt(9 + np.square(projected).sum(axis=1))
            x, y = (centers[labels] + projected * scale[:, None]).T
            yield batch.append_column("x", x).append_column("y", y)

    return df.mapInArrow(embed_batches, f"{df.schema.toDDL()}, x double, y double")


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T
    ).clip(min=0)


def _offsets(landmarks: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest landmark and the point's offset from it."""
    scores = block.T @ landmarks.T
    scores -= np.square(landmarks).sum(axis=1) / 2
    labels = scores.argmax(axis=1)
    return labels, block - landmarks[labels].T


def _offset_sums(landmarks: np.ndarray, block: np.ndarray) -> np.ndarray:
    labels, offsets = _offsets(landmarks, block)
    return sum_by_group(labels, len(landmarks), [np.ones(len(labels)), *offsets])


def _offset_products(landmarks: np.ndarray, block: np.ndarray) -> np.ndarray:
    labels, offsets = _offsets(landmarks, block)
    return sum_by_group(
        labels, len(landmarks), (a * b for a in offsets for b in offsets)
    )


def _tsne_layout(landmarks: np.ndarray) -> np.ndarray:
    """Run t-SNE with PCA initialization, which preserves global structure."""
    n = len(landmarks)
    if n < 3:
        return np.eye(n, 2)
    distances = _squared_distances(landmarks, landmarks)
    # Affinity decays slowly with neighbor rank, so distant landmarks still contribute.
    ranks = distances.argsort(axis=1).argsort(axis=1)
    affinity = (1 - np.eye(n)) / (ranks + 1)
    affinity = (affinity + affinity.T) / (2 * affinity.sum())
    u, singular_values, _ = np.linalg.svd(
        landmarks - landmarks.mean(axis=0), full_matrices=False
    )
    coords = u[:, :2] * singular_values[:2] / singular_values[0] * np.sqrt(n)
    velocity = 0
    for _ in range(LAYOUT_STEPS):
        kernel = (1 - np.eye(n)) / (1 + _squared_distances(coords, coords))
        forces = (affinity - kernel / kernel.sum()) * kernel
        velocity = 0.8 * velocity + n * (
            forces @ coords - forces.sum(axis=1)[:, None] * coords
        )
        coords = coords + velocity
    return coords
