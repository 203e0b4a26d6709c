"""Models built on second moments: Gaussian mixtures, principal components and correlations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cellreel.operators.blocks import pack, sum_blocks
from cellreel.operators.centroids import Centroids, nearest
from cellreel.operators.kmeans import Points

# A variance below this fraction of the squared mean is floating-point noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    """A weight, a mean and a full covariance matrix for each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """Unit-norm ``loadings``, one row per component, sorted by descending ``variances``."""

    loadings: np.ndarray
    variances: np.ndarray
    variance_shares: np.ndarray


def fit_mixture(
    points: Points, means: np.ndarray, iterations: int, ridge: float
) -> GaussianMixture:
    """Run expectation-maximization starting from ``means``, identity covariances and equal weights.

    Each iteration is one pass over the cached points. ``ridge`` is added to every variance, so that
    no component collapses. A component without posterior mass keeps its mean and covariance.
    """
    k, n_features = means.shape
    identity = np.eye(n_features)
    weights = np.full(k, 1 / k)
    means = means.copy()
    covariances = np.tile(identity, (k, 1, 1))
    for _ in range(iterations):
        moments = points.total(partial(_posterior_moments, weights, means, covariances))
        masses = moments[:, 0, 0]
        if not masses.any():
            break
        weights = masses / masses.sum()
        for component in np.flatnonzero(masses):
            shift, covariance = _mean_and_covariance(moments[component])
            means[component] += shift
            covariances[component] = covariance + ridge * identity
    return GaussianMixture(weights, means, covariances)


def principal_components(
    df: DataFrame, features: Sequence[str], k: int
) -> PrincipalComponents:
    """Return the top ``k`` eigenvectors of the sample covariance, or none for constant data.

    Each is signed so that its entry of largest magnitude is positive. Takes one pass over ``df``.
    """
    # Center the moments on one of the points to avoid catastrophic cancellation with large offsets.
    origin = np.array(df.select(*features).first() or [0] * len(features), dtype=float)
    moments = sum_blocks(
        pack(df, features),
        len(features),
        lambda points: _moments(points - origin[:, None], 1.0),
    )
    n = moments[0, 0]
    if not moments[1:, 1:].any():
        return PrincipalComponents(
            np.empty((0, len(features))), np.empty(0), np.empty(0)
        )
    eigvals, eigvecs = np.linalg.eigh(_mean_and_covariance(moments)[1] * n / (n - 1))
    variances = eigvals[::-1][:k].clip(min=0)
    loadings = eigvecs.T[::-1][:k]
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalComponents(
        loadings * np.sign(largest), variances, variances / eigvals.sum()
    )


def correlations_per_cluster(
    df: DataFrame, features: Sequence[str], centroids: Centroids
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the id, size and Pearson correlation matrix of each non-empty cluster, in one pass.

    The centroids may use a subset of the features. A constant feature gives NaN.
    """
    axes = [features.index(name) for name in centroids.features]
    centers = centroids.coordinates

    def compute_cluster_moments(points: np.ndarray) -> np.ndarray:
        labels, _ = nearest(points[axes], centers)
        return np.stack(
            [_moments(points[:, labels == i], 1.0) for i in range(len(centers))]
        )

    totals = sum_blocks(pack(df, features), len(features), compute_cluster_moments)
    for cluster_id, moments in zip(centroids.ids, totals):
        if size := int(moments[0, 0]):
            mean, covariance = _mean_and_covariance(moments)
            variances = np.diag(covariance)
            stddevs = np.sqrt(
                np.where(variances > _NOISE_TOLERANCE * mean**2, variances, np.nan)
            )
            yield cluster_id, size, (covariance / np.outer(stddevs, stddevs)).clip(
                -1, 1
            )


def _moments(points: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
    """Return the weighted sum of v * v.T for v = (1, point): total weight, sums and products."""
    augmented = np.vstack([np.ones(points.shape[1]), points])
    return (augmented * weights) @ augmented.T


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _posterior_moments(
    weights: np.ndarray, means: np.ndarray, covariances: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each component's posterior-weighted moments about its current mean."""
    centered = points - means[:, :, None]
    cholesky_factors = np.linalg.cholesky(covariances)
    mahalanobis_sq = np.square(np.linalg.inv(cholesky_factors) @ centered).sum(axis=1)
    with np.errstate(divide="ignore"):
        log_scales = np.log(weights) - np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2)
        ).sum(axis=1)
    log_densities = log_scales[:, None] - mahalanobis_sq / 2
    posteriors = np.exp(log_densities - log_densities.max(axis=0))
    posteriors /= posteriors.sum(axis=0)
    return np.stack(list(map(_moments, centered, posteriors)))
