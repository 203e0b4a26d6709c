"""Estimation of per-sample batch effects caused by staining or instrument settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.joins import RepeatedLookupJoin
from cellreel.operators.kmeans import Step, aggregate_per_cluster, validate_iterations
from cellreel.plans.clustering.common import read_centroids
from cellreel.plans.cytometry.common import FEATURES, read_points
from cellreel.workspace import RollingScratchTable, cached

SHIFTS = [f"shift_{name}" for name in FEATURES]


def sample_shifts(
    spark: SparkSession, data_dir: str, iterations: int = 5, damping: float = 5.0
) -> DataFrame:
    """Estimate each sample's shift from the population centroids on each clustering marker.

    Unlike the sample mean, the shift does not depend on the sample's population mix. Starting from
    the known centroids, each iteration subtracts the shifts from the cells, runs a k-means step,
    and sets each shift to the sample's sum of residuals divided by (n + ``damping``).
    """
    validate_iterations(iterations)
    centroids = read_centroids(spark, data_dir, "known_centroids")
    points = read_points(spark, data_dir).where("sample_id is not null")
    with (
        cached(points.select("sample_id", *FEATURES)) as cells,
        RepeatedLookupJoin(cells, ["sample_id"], iterations) as cells_by_sample,
    ):
        shifted = cells.withColumns(dict.fromkeys(SHIFTS, lit(0.0)))
        sums_table = RollingScratchTable(spark, "aligned-sums")
        for _ in range(iterations):
            sums = sums_table.replace(_aligned_sums(shifted, centroids))
            agg_exprs = [f"sum({name})" for name in ("n", "dist_sq", *FEATURES)]
            centroids = Step.from_totals(
                centroids, aggregate_per_cluster(sums, centroids, agg_exprs)
            ).after
            shifts = _estimate_shifts(sums, centroids, damping)
            shifted = cells_by_sample.join(shifts.drop("n"))
    return shifts


def _aligned_sums(shifted: DataFrame, centroids: Centroids) -> DataFrame:
    """Sum the shift-corrected features, squared distances and shifts per sample and cluster."""
    aligned = {
        name: col(name) - col(shift_col) for name, shift_col in zip(FEATURES, SHIFTS)
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("dist_sq", *FEATURES, *SHIFTS)]
    assigned = assign_clusters(shifted.withColumns(aligned), centroids)
    return assigned.groupBy("sample_id", "cluster_id").agg(
        count("*").alias("n"), *sum_exprs
    )


def _estimate_shifts(
    sums: DataFrame, centroids: Centroids, damping: float
) -> DataFrame:
    centroid_idx = (
        array_position(lit(list(centroids.ids)), col("cluster_id")).cast("int") - 1
    )
    shift_exprs = []
    for name, shift_col, centers in zip(
        FEATURES, SHIFTS, centroids.coordinates.T.tolist()
    ):
        residual = col(name) + col(shift_col) - col("n") * lit(centers)[centroid_idx]
        shift_exprs.append((F.sum(residual) / (F.sum("n") + damping)).alias(shift_col))
    return sums.groupBy("sample_id").agg(F.sum("n").alias("n"), *shift_exprs)
