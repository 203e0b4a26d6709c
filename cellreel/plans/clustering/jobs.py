"""End-to-end k-means jobs that read delivered measurement shards and write a single TSV file."""

from pyspark.sql import DataFrame, SparkSession

from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.kmeans import Points, fit, flag_inliers, refit_on_inliers
from cellreel.operators.selection import Share
from cellreel.plans.clustering.common import (
    N_ITERATIONS,
    DEFAULT_KEEP_FRACTION,
    read_centroids,
)
from cellreel.plans.cytometry.common import FEATURES, parse_points
from cellreel.sources.deliveries import Delivery
from cellreel.sources.sinks import require_path_absent, write_tsv_file
from cellreel.workspace import new_scratch_path


def write_clusters(
    shards: Delivery,
    start: Centroids,
    output: str,
    iterations: int = N_ITERATIONS,
    keep: Share | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cluster the valid cells and write one line per cluster with its id, size and center.

    If ``keep`` is set, the cells are then reassigned, each cluster is trimmed to that fraction of
    its nearest cells, and the model is refitted on them for the same number of iterations. If
    ``strict`` is set, a malformed line fails the job before anything is written.
    """
    require_path_absent(shards.spark, output)
    with Points(parse_points(shards.body(), strict=strict), FEATURES) as points:
        last_step = fit(points, start, iterations)
        if keep is not None:
            flagged = flag_inliers(
                assign_clusters(points.rows, last_step.after),
                FEATURES,
                keep,
                in_fit=True,
            )
            last_step = refit_on_inliers(flagged, last_step.after, iterations)
    clusters = last_step.to_frame(shards.spark)
    write_tsv_file(clusters, output, clusters.columns, order=["cluster_id"])
    return clusters


def read_cluster_file(spark: SparkSession, path: str) -> Centroids:
    """Read the centroids written by :func:`write_clusters`, to warm-start another fit."""
    schema = ", ".join(
        ["cluster_id bigint", "n bigint", *(f"{name} double" for name in FEATURES)]
    )
    return Centroids.from_frame(
        spark.read.csv(path, schema, sep="\t", mode="FAILFAST"), FEATURES
    )


def cluster_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the delivered cells with ten k-means iterations from the stored initial centroids."""
    shards = Delivery.from_table(spark, data_dir, "measurement_lines")
    start = read_centroids(spark, data_dir, "start_centroids")
    return write_clusters(shards, start, output or new_scratch_path(spark, "clusters"))


def cluster_measurements_trimmed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the delivered cells, then refit without the farthest 10% of each cluster."""
    shards = Delivery.from_table(spark, data_dir, "measurement_lines")
    start = read_centroids(spark, data_dir, "start_centroids")
    return write_clusters(
        shards,
        start,
        output or new_scratch_path(spark, "clusters"),
        keep=DEFAULT_KEEP_FRACTION,
    )
