"""Variants of k-means on the stored cells.

Unless noted otherwise, ``n`` is a cluster's size in the final assignment step, and its coordinates
are those after the final centroid update.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cellreel.functions.numbers import zero_if_within
from cellreel.operators.centroids import (
    Centroids,
    assign_clusters,
    collect_centroid_rows,
)
from cellreel.operators.grouped_kmeans import fit_per_group
from cellreel.operators.kmeans import (
    Points,
    fit,
    flag_inliers,
    iterate_kmeans,
    refit_on_inliers,
    validate_iterations,
    trimmed_step,
    update,
)
from cellreel.operators.seeding import fit_from_data, init_around_mean, init_from_groups
from cellreel.operators.selection import Share
from cellreel.plans.clustering.common import (
    N_CLUSTERS,
    N_ITERATIONS,
    DEFAULT_KEEP_FRACTION,
    SEED,
    read_centroids,
    load_stored_points,
)
from cellreel.plans.cytometry.common import FEATURES, parse_points, read_points
from cellreel.sources.sinks import require_path_absent, write_table
from cellreel.sources.tables import MARKERS, read_table
from cellreel.sources.versioned import VersionedTables
from cellreel.workspace import create_local_df, materialize, new_scratch_path

# Trials whose SSEs are within this factor of each other are treated as the same fit.
SAME_ERROR = 1.000001


def uniform_start(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Draw seeded random initial centroids in [0, 1) and count the cells assigned to each."""
    start = Centroids.uniform(k, FEATURES, seed)
    return start.to_frame(spark, update(read_points(spark, data_dir), start).sizes)


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the known centroids once and return each one's size, new center, SSE and shift."""
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    step = update(read_points(spark, data_dir), known_centroids)
    return step.to_frame(spark, sse=step.errors, shift=step.shifts)


def kmeans_fit(
    spark: SparkSession, data_dir: str, iterations: int = N_ITERATIONS
) -> DataFrame:
    """Run a fixed number of k-means iterations from the stored initial centroids."""
    start = read_centroids(spark, data_dir, "start_centroids")
    with load_stored_points(spark, data_dir) as points:
        return fit(points, start, iterations).to_frame(spark)


def kmeans_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    iterations: int = N_ITERATIONS,
) -> DataFrame:
    """Return the centroids and SSE of every iteration, to track convergence.

    Each completed iteration is checkpointed in ``state_dir``. A later call with the same directory
    resumes from the last checkpoint.
    """
    validate_iterations(iterations)
    state = VersionedTables(
        spark, state_dir or new_scratch_path(spark, "kmeans-history")
    )
    start = read_centroids(spark, data_dir, "start_centroids")
    state.require_note("centroids", start.to_json())

    history = state.notes.get("history", [])[:iterations]
    latest_centroids = start.moved_to(history[-1]["centers"]) if history else start
    with load_stored_points(spark, data_dir) as points:
        for step in iterate_kmeans(points, latest_centroids, iterations - len(history)):
            checkpoint = {
                "centers": step.after.coordinates,
                "n": step.sizes,
                "sse": step.errors,
            }
            history.append(
                {name: values.tolist() for name, values in checkpoint.items()}
            )
            state.commit(notes={"centroids": start.to_json(), "history": history})

    rows = [
        (iteration, cluster_id, n, *center, sse)
        for iteration, checkpoint in enumerate(history)
        for cluster_id, n, center, sse in zip(
            start.ids, checkpoint["n"], checkpoint["centers"], checkpoint["sse"]
        )
    ]
    columns = ["iteration", "cluster_id", "n", *FEATURES, "sse"]
    return create_local_df(spark, dict(zip(columns, zip(*rows))))


def stored_and_delivered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly delivered cells without deduplicating."""
    delivered = parse_points(read_table(spark, data_dir, "measurement_lines"))
    return (
        read_points(spark, data_dir)
        .select(*FEATURES)
        .union(delivered.select(*FEATURES))
    )


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = N_ITERATIONS,
) -> DataFrame:
    """Refit the known centroids on stored and delivered cells, and save them for a warm start."""
    output = output or new_scratch_path(spark, "centroids")
    require_path_absent(spark, output)
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    with Points(stored_and_delivered_points(spark, data_dir), FEATURES) as points:
        return write_table(
            fit(points, known_centroids, iterations).to_frame(spark), output
        )


def kmeans_until_converged(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Run k-means from the stored initial centroids until convergence or ``max_iterations``.

    The fit has converged when no centroid moves farther than ``tolerance``.
    """
    validate_iterations(max_iterations)
    start = read_centroids(spark, data_dir, "start_centroids")
    with load_stored_points(spark, data_dir) as points:
        for iterations, step in enumerate(
            iterate_kmeans(points, start, max_iterations), start=1
        ):
            if converged := bool(step.shifts.max() <= tolerance):
                break
    k = len(start.ids)
    return step.to_frame(spark, rounds=[iterations] * k, converged=[converged] * k)


def kmeans_compare_starts(
    spark: SparkSession, data_dir: str, iterations: int = N_ITERATIONS
) -> DataFrame:
    """Return each trial's final SSE, for choosing k and the best initialization for it.

    All trials share one pass per iteration, so adding trials does not add scans of the cells.
    """
    trial_key = itemgetter("trial_id")
    rows = sorted(
        collect_centroid_rows(read_table(spark, data_dir, "trial_starts")),
        key=trial_key,
    )
    starts = {
        trial: Centroids.from_rows(group, FEATURES)
        for trial, group in groupby(rows, trial_key)
    }
    models = list(starts.values())
    with load_stored_points(spark, data_dir) as points:
        for _ in range(iterations):
            models = [step.after for step in points.step_each(models)]
        eval_steps = points.step_each(models)

    k = np.array([len(model.ids) for model in models])
    sse = np.array([step.errors.sum() for step in eval_steps])
    min_sse = np.array([sse[k == trial_k].min() for trial_k in k])
    trials = {
        "trial_id": list(starts),
        "k": k,
        "sse": sse,
        "smallest_n": [step.sizes.min() for step in eval_steps],
        "is_best": sse <= SAME_ERROR * min_sse,
    }
    return create_local_df(spark, trials)


def kmeans_many_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 100,
    iterations: int = N_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Overcluster the cells so that large populations do not absorb rare ones.

    The initial centroids are drawn reproducibly within two standard deviations of the mean.
    """
    with load_stored_points(spark, data_dir) as points:
        return _fit_clusters(
            spark, points, init_around_mean(points, k, seed), iterations
        )


def kmeans_per_sample(
    spark: SparkSession, data_dir: str, iterations: int = N_ITERATIONS
) -> DataFrame:
    """Fit each sample separately from the known centroids, to adapt to per-sample shifts."""
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    fitted = fit_per_group(
        read_points(spark, data_dir), "sample_id", known_centroids, iterations
    )
    return fitted.withColumns(
        {name: zero_if_within(col(name), 1e-9) for name in FEATURES}
    )


def kmeans_all_markers(
    spark: SparkSession, data_dir: str, iterations: int = N_ITERATIONS
) -> DataFrame:
    """Refine the three-marker populations on all 14 markers. One row per cluster and marker."""
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    with Points(read_points(spark, data_dir, MARKERS), MARKERS) as points:
        clusters = _fit_clusters(
            spark, points, init_from_groups(points, known_centroids), iterations
        )
    centers = clusters.unpivot(["cluster_id", "n"], MARKERS, "marker", "center")
    return centers.select("cluster_id", "marker", "n", "center")


def kmeans_trim_each_iteration(
    spark: SparkSession,
    data_dir: str,
    iterations: int = N_ITERATIONS,
    keep: Share = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Run trimmed k-means, updating each centroid from its nearest ``keep`` fraction of cells."""
    validate_iterations(iterations)
    centroids = read_centroids(spark, data_dir, "start_centroids")
    with load_stored_points(spark, data_dir) as points:
        for _ in range(iterations):
            step, sizes = trimmed_step(points, centroids, keep)
            centroids = step.after
    clusters = centroids.to_frame(spark, sizes, n_kept=step.sizes)
    return clusters.select("cluster_id", "n", "n_kept", *FEATURES)


def trimming_cluster_migration(
    spark: SparkSession,
    data_dir: str,
    iterations: int = N_ITERATIONS,
    keep: Share = DEFAULT_KEEP_FRACTION,
) -> DataFrame:
    """Count cells that stay, change cluster or are dropped between a fit and its trimmed refit."""
    start = read_centroids(spark, data_dir, "start_centroids")
    with load_stored_points(spark, data_dir) as points:
        fitted = fit(points, start, iterations).after
        flagged = flag_inliers(
            assign_clusters(points.rows, fitted), FEATURES, keep, in_fit=True
        )
        refitted = refit_on_inliers(flagged, fitted, iterations).after
        before = flagged.selectExpr(*FEATURES, "cluster_id as cluster_before", "kept")
        after = assign_clusters(before, refitted).withColumnRenamed(
            "cluster_id", "cluster_after"
        )
        transitions = after.groupBy("cluster_before", "cluster_after", "kept")
        return materialize(transitions.agg(count("*").alias("n")), "migration")


def kmeans_data_seeded(
    spark: SparkSession, data_dir: str, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit k-means with centroids seeded from the cells, and return each cluster's size and SSE."""
    with load_stored_points(spark, data_dir) as points:
        step = fit_from_data(points, k, seed)
    return step.before.to_frame(spark, step.sizes, sse=step.errors)


def _fit_clusters(
    spark: SparkSession, points: Points, start: Centroids, iterations: int
) -> DataFrame:
    """Fit k-means, or return no rows if ``start`` is empty because there are no points."""
    if not start.ids:
        return start.to_frame(spark, [])
    return fit(points, start, iterations).to_frame(spark)
