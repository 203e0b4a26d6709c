"""Reports on stored cells by population, defined as a cell's nearest known centroid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr

from cellreel.functions.numbers import is_finite
from cellreel.operators.centroids import assign_clusters
from cellreel.operators.ranking import top_k_per_group
from cellreel.operators.selection import exact_quantiles
from cellreel.operators.silhouette import mean_silhouettes
from cellreel.plans.clustering.common import (
    TIE_BREAKERS,
    read_labeled_cells,
    read_centroids,
)
from cellreel.plans.cytometry.common import (
    count_researcher_listings,
    marker_name,
    explode_markers,
    read_points,
)
from cellreel.sources.sinks import write_table
from cellreel.sources.tables import MARKERS, read_table
from cellreel.workspace import materialize, new_scratch_path

QUARTILES = {"q1": "1/4", "median": "1/2", "q3": "3/4"}


def cell_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its cluster id."""
    return read_labeled_cells(spark, data_dir).drop("dist_sq")


def assign_cells_to_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each cell with its cluster id and outlier score, partitioned by ``cluster_id``."""
    output = output or new_scratch_path(spark, "labeled-cells")
    return write_table(
        read_labeled_cells(spark, data_dir), output, partition_by=["cluster_id"]
    )


def cluster_members(
    spark: SparkSession, data_dir: str, cluster_id: int | None = None
) -> DataFrame:
    """Return the cells in one cluster, defaulting to the cluster with the highest id."""
    if cluster_id is None:
        cluster_id = read_centroids(spark, data_dir, "known_centroids").ids[-1]
    return read_labeled_cells(spark, data_dir).where(col("cluster_id") == cluster_id)


def count_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in each non-empty cluster."""
    return (
        read_labeled_cells(spark, data_dir)
        .groupBy("cluster_id")
        .agg(count("*").alias("n"))
    )


def nearest_cells(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` cells nearest to their assigned centroid across all clusters."""
    sort_cols = map(asc_nulls_last, ("dist_sq", *TIE_BREAKERS))
    return read_labeled_cells(spark, data_dir).orderBy(*sort_cols).limit(k)


def nearest_cells_per_cluster(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` cells nearest to the centroid within each cluster."""
    sort_cols = [asc_nulls_last(name) for name in ("dist_sq", *TIE_BREAKERS)]
    top_k = top_k_per_group(
        read_labeled_cells(spark, data_dir), ["cluster_id"], sort_cols, k
    )
    return top_k.select("cluster_id", "rank", *top_k.drop("cluster_id", "rank").columns)


def cluster_shares_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's relative abundance per sample and its ratio to the pooled abundance."""
    centroids = read_centroids(spark, data_dir, "known_centroids")
    cells = assign_clusters(
        read_points(spark, data_dir).where("sample_id is not null"), centroids
    )
    count_cols = {f"n{i}": cluster_id for i, cluster_id in enumerate(centroids.ids)}
    sample_counts = cells.groupBy("sample_id").agg(
        count("*").alias("total"),
        *(
            expr(f"count_if(cluster_id = {cluster_id}L) {name}")
            for name, cluster_id in count_cols.items()
        ),
    )
    sample_counts = materialize(sample_counts, "abundance")
    [pooled_shares] = sample_counts.selectExpr(
        *(f"coalesce(sum({name}) / sum(total), 0)" for name in count_cols)
    ).collect()
    structs_sql = ", ".join(
        f"struct({cluster_id}L as cluster_id, {name} as n, {name} / total as share,"
        f" try_divide({name} / total, {pooled_share!r}D) as enrichment)"
        for (name, cluster_id), pooled_share in zip(count_cols.items(), pooled_shares)
    )
    return sample_counts.selectExpr("sample_id", f"inline(array({structs_sql}))")


def researcher_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells attributed to each researcher, by cluster."""
    counts = (
        read_labeled_cells(spark, data_dir).groupBy("sample_id", "cluster_id").count()
    )
    researcher_counts = (
        count_researcher_listings(read_table(spark, data_dir, "experiments"))
        .join(counts, "sample_id")
        .groupBy("researcher", "cluster_id")
        .agg(expr("sum(count * n_listings) as n"), count("*").alias("n_samples"))
    )
    total = F.sum("n").over(Window.partitionBy("researcher"))
    return researcher_counts.withColumn("share", col("n") / total)


def cluster_marker_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of all 14 markers per cluster, used to annotate populations."""
    cells = assign_clusters(
        read_points(spark, data_dir), read_centroids(spark, data_dir, "known_centroids")
    )
    marker_values = cells.select("cluster_id", explode_markers(MARKERS)).where(
        is_finite("value")
    )
    quartiles = exact_quantiles(
        marker_values, ["cluster_id", "marker"], "value", QUARTILES
    )
    return quartiles.withColumn("marker", marker_name(MARKERS))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's mean silhouette score, a measure of separation from other clusters."""
    centroids = read_centroids(spark, data_dir, "known_centroids")
    return mean_silhouettes(read_points(spark, data_dir), centroids)
