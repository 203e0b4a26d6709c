"""Outlier trimming based on each cell's distance to its nearest known centroid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from cellreel.operators.joins import lookup_join
from cellreel.operators.kmeans import flag_inliers, inlier_cutoffs
from cellreel.operators.selection import Share, exact_share, keep_lowest_share
from cellreel.plans.clustering.common import (
    DEFAULT_KEEP_FRACTION,
    TIE_BREAKERS,
    read_labeled_cells,
)
from cellreel.sources.sinks import require_path_absent, write_table
from cellreel.workspace import materialize, new_scratch_path

# The rank error of an approximate cutoff is at most 1 / 5000 of the cluster size.
CUTOFF_ACCURACY = 5_000
NEAREST_FIRST = ("dist_sq", *TIE_BREAKERS)


def trim_cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: Share = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Write the nearest ``keep`` fraction of each cluster's cells, selected by exact rank."""
    output = output or new_scratch_path(spark, "inliers")
    require_path_absent(spark, output)
    inliers = keep_lowest_share(
        read_labeled_cells(spark, data_dir), "cluster_id", NEAREST_FIRST, keep
    )
    return write_table(inliers, output)


def trim_sample_outliers(
    spark: SparkSession, data_dir: str, keep: Share = DEFAULT_KEEP_FRACTION
) -> DataFrame:
    """Return the ``keep`` fraction of each sample's cells nearest to their centroids."""
    return keep_lowest_share(
        read_labeled_cells(spark, data_dir), "sample_id", NEAREST_FIRST, keep
    )


def outlier_share_per_sample(
    spark: SparkSession, data_dir: str, keep: Share = DEFAULT_KEEP_FRACTION
) -> DataFrame:
    """Return the count and fraction of each sample's cells removed by per-cluster trimming."""
    return (
        flag_inliers(read_labeled_cells(spark, data_dir), TIE_BREAKERS, keep)
        .groupBy("sample_id")
        .agg(count("*").alias("n"), count_if(~col("kept")).alias("n_outliers"))
        .withColumn("outlier_share", expr("n_outliers / n"))
    )


def exact_trim_cutoffs(
    spark: SparkSession, data_dir: str, keep: Share = DEFAULT_KEEP_FRACTION
) -> DataFrame:
    """Return the maximum inlier squared distance for each cluster that has inliers."""
    return inlier_cutoffs(read_labeled_cells(spark, data_dir), keep)


def approx_trim_cutoffs(
    spark: SparkSession, data_dir: str, keep: Share = DEFAULT_KEEP_FRACTION
) -> DataFrame:
    """Estimate each cluster's ``keep`` quantile of squared distance and count the cells within it."""
    distances = read_labeled_cells(spark, data_dir).select("cluster_id", "dist_sq")
    cutoff = percentile_approx("dist_sq", float(exact_share(keep)), CUTOFF_ACCURACY)
    cutoffs = materialize(
        distances.groupBy("cluster_id").agg(cutoff.alias("cutoff")), "cutoffs"
    )
    return (
        lookup_join(distances, cutoffs, ["cluster_id"])
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n"),
            F.max("cutoff").alias("cutoff"),
            expr("count_if(dist_sq <= cutoff) as n_kept"),
        )
    )
