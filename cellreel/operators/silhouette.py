"""Exact silhouette scores under squared Euclidean distance, computed without pairwise distances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cellreel.operators.centroids import (
    Centroids,
    assign_clusters,
    squared_distance_sql,
    with_centers,
)
from cellreel.operators.kmeans import aggregate_per_cluster


def mean_silhouettes(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the size ``n`` and mean ``silhouette`` of each non-empty cluster.

    Takes two passes over the points: a point's mean squared distance to a cluster's points equals
    its squared distance to their mean plus their variance. A point scores 0 if its cluster is a
    singleton or the only non-empty cluster.
    """
    features = centroids.features
    assigned = assign_clusters(points.select(*features), centroids)
    variance_sql = " + ".join(f"var_pop(`{name}`)" for name in features)
    mean_exprs = [f"avg(`{name}`)" for name in features]
    moments = aggregate_per_cluster(
        assigned, centroids, ["count(*)", variance_sql, *mean_exprs]
    )

    distances = []
    intra_cluster_terms = []
    inter_cluster_terms = []
    for idx, (size, variance) in enumerate(moments[:, :2].tolist()):
        in_cluster = f"cluster_id = {centroids.ids[idx]}L"
        distances.append(
            f"{squared_distance_sql(idx, features)} + double('{variance!r}') as _d{idx}"
        )
        if size > 0:
            inter_cluster_terms.append(f"if({in_cluster}, null, _d{idx})")
        if size > 1:
            intra_cluster_terms.append(
                f"if({in_cluster}, _d{idx} * {size / (size - 1)!r}D, null)"
            )
    # The inline() generator stops Spark from re-evaluating a and b at every reference.
    a_b_sql = f"inline(array(struct({_least_sql(intra_cluster_terms)} as a, {_least_sql(inter_cluster_terms)} as b)))"
    scored = (
        with_centers(assigned, centroids.moved_to(moments[:, 2:]))
        .selectExpr("cluster_id", *distances)
        .selectExpr("cluster_id", a_b_sql)
    )
    silhouette = expr(
        "avg(coalesce(try_divide(b - a, greatest(a, b)), 0)) as silhouette"
    )
    return scored.groupBy("cluster_id").agg(count("*").alias("n"), silhouette)


def _least_sql(terms: list[str]) -> str:
    """Build SQL for the smallest non-null term, null-padded because ``least`` needs two arguments."""
    return f"least({', '.join(['double(null)', 'double(null)', *terms])})"
