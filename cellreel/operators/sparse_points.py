"""Sparse, high-dimensional points for k-means.

A block stores the non-zero entries in coordinate (COO) format, as three rows: point index, axis
and value.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellreel.operators.blocks import as_block, sum_blocks, sum_by_group
from cellreel.operators.centroids import Centroids
from cellreel.operators.kmeans import Points, Step
from cellreel.workspace import cached

# Cap the dimensionality, because centroids are dense and are sent to every task.
MAX_AXES = 100_000


class SparsePoints(Points):
    """Sparse vectors stored as equal-length, non-empty arrays ``axes`` (0-based) and ``values``."""

    def __init__(self, df: DataFrame, n_axes: int):
        if n_axes > MAX_AXES:
            raise ValueError(f"points may have at most {MAX_AXES} axes, not {n_axes}")
        super().__init__(df, ["axes", "values"])
        self.features = tuple(f"axis{axis}" for axis in range(max(n_axes, 1)))

    @cached_property
    def blocks(self) -> DataFrame:
        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (as_block(_to_coo_entries(batch)) for batch in batches)

        return self.enter_context(
            cached(self._source.mapInArrow(to_blocks, "block binary"))
        )

    def total(self, map_fn: Callable, reduce_fn: Callable = np.add) -> np.ndarray:
        return sum_blocks(self.blocks, 3, map_fn, reduce_fn)

    def step(self, centroids: Centroids) -> Step:
        return self.step_each([centroids])[0]

    @staticmethod
    def nearest(
        block: np.ndarray, centers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (point_ids, axes), values = block[:2].astype(np.intp), block[2]
        n_points = point_ids.max(initial=-1) + 1
        labels = np.zeros(n_points, np.intp)
        min_dist_sq = np.full(n_points, np.inf)
        for idx, center in enumerate(centers):
            dist_sq = center @ center + np.bincount(
                point_ids, values * (values - 2 * center[axes])
            )
            # Cancellation can leave rounding error where the true distance is zero.
            dist_sq[dist_sq < 1e-14 * (center @ center)] = 0
            np.putmask(labels, dist_sq <= min_dist_sq, idx)
            np.minimum(min_dist_sq, dist_sq, out=min_dist_sq)
        return labels, min_dist_sq

    @classmethod
    def cluster_totals(cls, block: np.ndarray, centers: np.ndarray) -> np.ndarray:
        (point_ids, axes), (labels, dist_sq) = block[:2].astype(np.intp), cls.nearest(
            block, centers
        )
        sums = np.bincount(
            labels[point_ids] * centers.shape[1] + axes, block[2], centers.size
        )
        sizes_and_errors = sum_by_group(
            labels, len(centers), [np.ones_like(dist_sq), dist_sq]
        )
        return np.hstack([sizes_and_errors, sums.reshape(centers.shape)])

    @staticmethod
    def coordinates(block: np.ndarray, point_id: int, n_features: int) -> np.ndarray:
        _, axes, values = block[:, block[0] == point_id]
        return np.bincount(axes.astype(np.intp), values, n_features)


def assign_sparse(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_id`` of each sparse point's nearest centroid."""
    cluster_ids = np.array(centroids.ids, dtype=np.int64)
    centers = centroids.coordinates

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, _ = SparsePoints.nearest(_to_coo_entries(batch), centers)
            yield batch.append_column("cluster_id", cluster_ids[labels])

    return df.mapInArrow(
        label_batches, StructType(list(df.schema)).add("cluster_id", "long")
    )


def _to_coo_entries(batch: pa.RecordBatch) -> np.ndarray:
    point_ids = np.repeat(np.arange(len(batch)), batch["axes"].value_lengths())
    return np.array(
        [point_ids, batch["axes"].flatten(), batch["values"].flatten()], dtype=float
    )
