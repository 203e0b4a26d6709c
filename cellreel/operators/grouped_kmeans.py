"""Fit a separate k-means model per group of points, all from the same initial centroids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from cellreel.operators.blocks import as_matrix
from cellreel.operators.centroids import (
    Centroids,
    center_fields,
    nearest,
    with_centers,
    with_nearest_centroid,
)
from cellreel.operators.joins import RepeatedLookupJoin, lookup_join
from cellreel.operators.kmeans import validate_iterations
from cellreel.session import rows_per_task, tasks_for
from cellreel.workspace import RollingScratchTable, materialize

# Hash buckets of groups per task. Using several reduces skew from uneven hashing.
_BUNDLES = 16


def fit_per_group(
    points: DataFrame, group_col: str, initial: Centroids, iterations: int
) -> DataFrame:
    """Return one row per non-null group and cluster, with its size and final centroid.

    Groups that fit in one task are shuffled once and run all their iterations there. Larger groups
    stay distributed and are fitted together, with one aggregation per iteration.
    """
    validate_iterations(iterations)
    spark = points.sparkSession
    limit = rows_per_task(spark)
    points = points.where(isnotnull(group_col)).select(group_col, *initial.features)
    sizes = points.groupBy(group_col).count()
    [(n_large_groups, n_small_rows)] = sizes.selectExpr(
        f"count_if(count > {limit})", f"coalesce(sum(if(count > {limit}, 0, count)), 0)"
    ).collect()
    n_tasks = tasks_for(spark, n_small_rows)
    if not n_large_groups:
        return _fit_within_tasks(points, group_col, initial, iterations, n_tasks)

    large_keys = materialize(
        sizes.where(col("count") > limit).select(group_col), "large-groups"
    )
    small_points = lookup_join(points, large_keys, [group_col], "left_anti")
    large_points = materialize(
        lookup_join(points, large_keys, [group_col], "left_semi"), "large-points"
    )
    return _fit_within_tasks(
        small_points, group_col, initial, iterations, n_tasks
    ).unionByName(_fit_across_tasks(large_points, large_keys, initial, iterations))


def _fit_within_tasks(
    points: DataFrame, group_col: str, initial: Centroids, iterations: int, n_tasks: int
) -> DataFrame:
    ids = np.array(initial.ids, np.int64)
    features = initial.features
    coordinates = initial.coordinates

    def fit_groups(table: pa.Table) -> pa.Table:
        groups = table[group_col].combine_chunks().dictionary_encode()
        n_groups, k = len(groups.dictionary), len(ids)
        matrix = as_matrix(table, features)
        # All groups' centroids share one array; a point's offset indexes its group's first one.
        centers = np.tile(coordinates.T, n_groups)
        offsets = groups.indices.to_numpy().astype(np.intp) * k
        for _ in range(iterations):
            labels, _ = nearest(
                matrix, (centers.take(offsets + i, axis=1) for i in range(k))
            )
            sizes, *sums = (
                np.bincount(offsets + labels, w, n_groups * k) for w in (None, *matrix)
            )
            np.divide(sums, sizes, out=centers, where=sizes > 0)
        group_keys = groups.dictionary.take(np.arange(n_groups).repeat(k))
        cluster_cols = {
            group_col: group_keys,
            "cluster_id": np.tile(ids, n_groups),
            "n": sizes,
        }
        return pa.table(cluster_cols | dict(zip(features, centers)))

    columns = [
        f"`{group_col}` {dict(points.dtypes)[group_col]}",
        "cluster_id bigint",
        "n bigint",
    ]
    schema = ", ".join([*columns, *(f"`{name}` double" for name in features)])
    bucketed = points.withColumn(
        "_bundle", pmod(xxhash64(group_col), lit(n_tasks * _BUNDLES))
    )
    return (
        bucketed.repartition(n_tasks, "_bundle")
        .groupBy("_bundle")
        .applyInArrow(fit_groups, schema)
    )


def _fit_across_tasks(
    points: DataFrame, groups: DataFrame, initial: Centroids, iterations: int
) -> DataFrame:
    [group_col] = groups.columns
    means = struct(
        count("*").alias("n"), *(avg(name).alias(name) for name in initial.features)
    )
    means_by_cluster = map_from_entries(collect_list(struct("cluster_id", "mean")))
    models = with_centers(groups, initial)
    checkpoint = RollingScratchTable(points.sparkSession, "group-centroids")
    with RepeatedLookupJoin(points, [group_col], iterations) as joiner:
        for _ in range(iterations):
            centers = models.select(group_col, "_centers")
            assigned = with_nearest_centroid(
                joiner.join(centers), initial.ids, initial.features
            )
            clusters = assigned.groupBy(group_col, "cluster_id").agg(
                means.alias("mean")
            )
            group_means = clusters.groupBy(group_col).agg(
                means_by_cluster.alias("_means")
            )
            updated = group_means.join(centers, group_col).withColumn(
                "_centers", _updated_centers(initial)
            )
            models = checkpoint.replace(updated)
    return models.select(group_col, _cluster_rows(initial))


def _updated_centers(initial: Centroids) -> Column:
    """Update ``_centers`` from the ``_means`` map. Empty clusters have no entry and keep theirs."""
    coordinates = [
        f"coalesce(_means[{cluster_id}L].`{name}`, {field})"
        for idx, cluster_id in enumerate(initial.ids)
        for name, field in center_fields(idx, initial.features).items()
    ]
    return expr(f"struct({', '.join(coordinates)})")


def _cluster_rows(initial: Centroids) -> Column:
    """Explode to one row per cluster, with size from ``_means`` and centroid from ``_centers``."""
    structs = []
    for idx, cluster_id in enumerate(initial.ids):
        size = f"coalesce(_means[{cluster_id}L].n, 0) as n"
        fields = center_fields(idx, initial.features)
        coordinates = ", ".join(
            f"{field} as `{name}`" for name, field in fields.items()
        )
        structs.append(f"struct({cluster_id}L as cluster_id, {size}, {coordinates})")
    return expr(f"inline(array({', '.join(structs)}))")
