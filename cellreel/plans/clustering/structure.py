"""Analyses that complement k-means: mixture models, PCA, embeddings and neighbor graphs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, stddev_pop

from cellreel.operators.communities import density_communities
from cellreel.operators.embedding import with_embedding
from cellreel.operators.gaussians import (
    correlations_per_cluster,
    fit_mixture,
    principal_components,
)
from cellreel.operators.neighbors import local_outlier_factors, nearest_neighbors
from cellreel.plans.clustering.common import read_centroids, load_stored_points
from cellreel.plans.cytometry.common import FEATURES, read_points
from cellreel.sources.tables import MARKERS
from cellreel.workspace import create_local_df, materialize


def gaussian_mixture_populations(
    spark: SparkSession, data_dir: str, iterations: int = 20, ridge: float = 0.001
) -> DataFrame:
    """Fit a Gaussian mixture to model overlapping populations of different sizes and shapes."""
    initial_centroids = read_centroids(spark, data_dir, "start_centroids")
    with load_stored_points(spark, data_dir) as points:
        mixture = fit_mixture(points, initial_centroids.coordinates, iterations, ridge)
    variances = np.diagonal(mixture.covariances, axis1=1, axis2=2)
    components = {
        "cluster_id": initial_centroids.ids,
        "weight": mixture.weights,
        **dict(zip(FEATURES, mixture.means.T)),
        **{f"var_{name}": values for name, values in zip(FEATURES, variances.T)},
    }
    return create_local_df(spark, components)


def marker_principal_components(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Run PCA on all 14 markers to show variation that the three clustering features miss."""
    pca = principal_components(read_points(spark, data_dir, MARKERS), MARKERS, k)
    n_components = len(pca.variances)
    loadings = {
        "component": np.arange(1, n_components + 1, dtype=np.int32).repeat(
            len(MARKERS)
        ),
        "marker": pa.array(MARKERS * n_components, pa.string()),
        "loading": pca.loadings.ravel(),
        "variance": pca.variances.repeat(len(MARKERS)),
        "variance_share": pca.variance_shares.repeat(len(MARKERS)),
    }
    return create_local_df(spark, loadings)


def cluster_marker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise marker correlations per cluster, null if either marker has zero variance.

    Correlation within a cluster suggests spectral spillover between channels.
    """
    centroids = read_centroids(spark, data_dir, "known_centroids")
    correlations = correlations_per_cluster(
        read_points(spark, data_dir, MARKERS), MARKERS, centroids
    )
    rows = [
        (cluster_id, *sorted([MARKERS[i], MARKERS[j]]), n, float(matrix[i, j]))
        for cluster_id, n, matrix in correlations
        for i, j in combinations(range(len(MARKERS)), 2)
    ]
    schema = "cluster_id bigint, marker_a string, marker_b string, n bigint, correlation double"
    return spark.createDataFrame(rows, schema).replace(np.nan, None, "correlation")


def cell_map(spark: SparkSession, data_dir: str, landmarks: int = 512) -> DataFrame:
    """Embed distinct cells in 2D (``x``, ``y``), placing similar marker profiles close together."""
    cells = (
        read_points(spark, data_dir, MARKERS)
        .groupBy(*MARKERS)
        .agg(count("*").alias("n"))
    )
    return with_embedding(materialize(cells, "distinct-cells"), MARKERS, landmarks)


def approx_cell_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each distinct cell's ``k`` nearest neighbors in marker space (exact, despite the name)."""
    return nearest_neighbors(read_points(spark, data_dir), FEATURES, k)


def cell_outlier_factors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute each distinct cell's local outlier factor to detect outliers without clustering."""
    return local_outlier_factors(read_points(spark, data_dir), FEATURES, k)


def cell_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cells to density-based communities, with no preset community count or shape.

    Communities are numbered from 1 by descending ``community_size``.
    """
    cells = read_points(spark, data_dir).select("sample_id", *FEATURES)
    return density_communities(cells, FEATURES)


def cell_community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's cell count, sample count, feature means and standard deviations."""
    return (
        cell_graph_communities(spark, data_dir)
        .groupBy("community")
        .agg(
            count("*").alias("n"),
            count_distinct("sample_id").alias("n_samples"),
            *(avg(name).alias(name) for name in FEATURES),
            *(stddev_pop(name).alias(f"sd_{name}") for name in FEATURES),
        )
    )
