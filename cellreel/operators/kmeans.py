"""Lloyd's k-means with custom initial centroids, which Spark's ``KMeans`` does not support.

The source is read once and its feature columns are cached. Each iteration is one aggregation over
that cache, and only its sums, one row per cluster, are collected to the driver.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cellreel.operators.blocks import pack, sum_blocks, sum_by_group
from cellreel.operators.centroids import (
    MAX_INLINE_COORDINATES,
    Centroids,
    assign_clusters,
    nearest,
)
from cellreel.operators.selection import Share, flag_lowest_share, sum_lowest_share
from cellreel.workspace import cached, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Step:
    """Result of one iteration. ``sizes`` and ``errors`` describe the assignment to ``before``."""

    before: Centroids
    after: Centroids
    sizes: np.ndarray
    errors: np.ndarray

    @classmethod
    def from_totals(cls, before: Centroids, totals: np.ndarray) -> "Step":
        """Build from per-cluster (size, error, feature sums). Empty clusters keep their centroid."""
        sizes, sums = totals[:, :1], totals[:, 2:]
        means = np.divide(sums, sizes, out=before.coordinates.copy(), where=sizes > 0)
        return cls(
            before, before.moved_to(means), totals[:, 0].astype(np.int64), totals[:, 1]
        )

    @property
    def shifts(self) -> np.ndarray:
        """The Euclidean distance that each centroid moved."""
        return np.linalg.norm(self.after.coordinates - self.before.coordinates, axis=1)

    def to_frame(self, spark: SparkSession, **extra_cols: Sequence) -> DataFrame:
        """Return one row per cluster, with its size and updated centroid."""
        return self.after.to_frame(spark, self.sizes, **extra_cols)


def cluster_totals(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's size, squared error and feature sums for one matrix of points."""
    labels, dist_sq = nearest(points, centers)
    return sum_by_group(labels, len(centers), [np.ones_like(dist_sq), dist_sq, *points])


class Points(ExitStack):
    """Finite-valued points for iterative fits, cached from first use until the context exits."""

    # Per-block functions run on the executors. Override them for a different block layout.
    nearest = staticmethod(nearest)
    cluster_totals = staticmethod(cluster_totals)

    @staticmethod
    def coordinates(block: np.ndarray, point_idx: int, n_features: int) -> np.ndarray:
        """Return the coordinates of one point in a block."""
        return block[:n_features, point_idx]

    def __init__(self, df: DataFrame, features: Sequence[str]):
        super().__init__()
        self.features = tuple(features)
        self._source = df.select(*features)

    @cached_property
    def rows(self) -> DataFrame:
        """The points with one column per feature."""
        return self.enter_context(cached(self._source))

    @cached_property
    def blocks(self) -> DataFrame:
        """The points as packed blocks."""
        return self.enter_context(cached(pack(self._source, self.features)))

    def total(self, map_fn: Callable, reduce_fn: Callable = np.add) -> np.ndarray:
        """Apply ``map_fn`` to each block and merge the results with ``reduce_fn``, in one pass."""
        return sum_blocks(self.blocks, len(self.features), map_fn, reduce_fn)

    def step(self, centroids: Centroids) -> Step:
        """Run one iteration, using codegen for small models and NumPy on executors otherwise."""
        if centroids.coordinates.size > MAX_INLINE_COORDINATES:
            return self.step_each([centroids])[0]
        return update(self.rows, centroids)

    def step_each(self, models: Sequence[Centroids]) -> list[Step]:
        """Run one iteration for each of several independent models, in a single pass."""
        centers = [model.coordinates for model in models]
        totals_fn = self.cluster_totals
        totals = self.total(
            lambda block: np.vstack([totals_fn(block, c) for c in centers])
        )
        end_offsets = np.cumsum([len(c) for c in centers])
        return list(map(Step.from_totals, models, np.split(totals, end_offsets[:-1])))


def aggregate_per_cluster(
    assigned: DataFrame, centroids: Centroids, aggregates: Sequence[str]
) -> np.ndarray:
    """Return numeric SQL aggregates as one row per centroid, with zeros for empty clusters."""
    agg_expr = expr(f"array({', '.join(aggregates)})")
    by_cluster = dict(assigned.groupBy("cluster_id").agg(agg_expr).collect())
    zeros = [0] * len(aggregates)
    return np.array(
        [by_cluster.get(cluster_id, zeros) for cluster_id in centroids.ids], dtype=float
    )


def assigned_totals(assigned: DataFrame, centroids: Centroids) -> np.ndarray:
    """Return the count, squared error and feature sums of the points assigned to each centroid."""
    sums = [f"sum(`{name}`)" for name in ("dist_sq", *centroids.features)]
    return aggregate_per_cluster(assigned, centroids, ["count(*)", *sums])


def update(points: DataFrame, centroids: Centroids) -> Step:
    """Run one iteration: assign the points and update each centroid to its cluster's mean."""
    return Step.from_totals(
        centroids, assigned_totals(assign_clusters(points, centroids), centroids)
    )


def iterate_kmeans(
    points: Points, centroids: Centroids, iterations: int
) -> Iterator[Step]:
    """Lazily run up to ``iterations`` iterations, yielding the result of each."""
    for iteration in range(1, iterations + 1):
        step = points.step(centroids)
        centroids = step.after
        log.info("iteration %d: %s", iteration, centroids.to_json())
        yield step


def fit(points: Points, initial: Centroids, iterations: int) -> Step:
    """Run exactly ``iterations`` iterations and return the last step."""
    validate_iterations(iterations)
    *_, last_step = iterate_kmeans(points, initial, iterations)
    return last_step


def flag_inliers(
    assigned: DataFrame,
    tie_breakers: Sequence[str],
    fraction: Share,
    in_fit: bool = False,
) -> DataFrame:
    """Add ``kept``, true for exactly the nearest floor(fraction * n) points of each cluster."""
    return flag_lowest_share(
        assigned, "cluster_id", ["dist_sq", *tie_breakers], fraction, in_fit
    )


def inlier_cutoffs(assigned: DataFrame, fraction: Share) -> DataFrame:
    """Return the maximum inlier ``dist_sq`` as ``cutoff`` for each cluster that has inliers."""
    inliers = flag_inliers(
        assigned.select("cluster_id", "dist_sq"), [], fraction
    ).where("kept")
    return inliers.groupBy("cluster_id").agg(F.max("dist_sq").alias("cutoff"))


def refit_on_inliers(flagged: DataFrame, initial: Centroids, iterations: int) -> Step:
    """Continue a fit on the points that :func:`flag_inliers` marked as inliers."""
    with Points(flagged.where("kept"), initial.features) as inliers:
        return fit(inliers, initial, iterations)


def trimmed_step(
    points: Points, centroids: Centroids, fraction: Share
) -> tuple[Step, np.ndarray]:
    """Run one iteration averaging only inliers. Return the step and the untrimmed cluster sizes."""
    sort_cols = ["dist_sq", *centroids.features]
    sums = [f"sum(if(kept, `{name}`, 0))" for name in ("count", *sort_cols)]
    with scratch_scope(points.rows.sparkSession):
        partial_sums = sum_lowest_share(
            assign_clusters(points.rows, centroids), "cluster_id", sort_cols, fraction
        )
        totals = aggregate_per_cluster(partial_sums, centroids, [*sums, "sum(count)"])
    return Step.from_totals(centroids, totals[:, :-1]), totals[:, -1].astype(np.int64)


def validate_iterations(iterations: int) -> None:
    """Require at least one iteration, since a fit otherwise has no cluster sizes to report."""
    if iterations < 1:
        raise ValueError("a fit needs at least one iteration")
