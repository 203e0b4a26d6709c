"""Cluster centroids and nearest-centroid assignment.

Distance is squared Euclidean on unscaled features. Ties go to the highest cluster id.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cellreel.operators.blocks import as_matrix
from cellreel.workspace import create_local_df

# Centroids are model parameters sent to every task, so their number is capped.
MAX_CENTROIDS = 100_000
# Beyond this many coordinates the generated method grows too large for the JVM to compile.
MAX_INLINE_COORDINATES = 48


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster centroids, with one row of ``coordinates`` per id in ascending ``ids`` order."""

    ids: tuple[int, ...]
    features: tuple[str, ...]
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, features: Sequence[str], coordinates: Sequence) -> "Centroids":
        """Create centroids with ids 1, 2, ... in the order given."""
        matrix = np.array(coordinates, dtype=float).reshape(-1, len(features))
        return cls(tuple(range(1, len(matrix) + 1)), tuple(features), matrix)

    @classmethod
    def uniform(cls, k: int, features: Sequence[str], seed: int) -> "Centroids":
        """Initialize centroids in [0, 1) reproducibly from the MD5 of ``seed:cluster:feature``."""
        if not 1 <= k <= MAX_CENTROIDS:
            raise ValueError(
                f"the number of clusters must be from 1 to {MAX_CENTROIDS}"
            )
        coordinates = [
            int(hashlib.md5(f"{seed}:{cluster}:{feature}".encode()).hexdigest()[:8], 16)
            / 2**32
            for cluster in range(1, k + 1)
            for feature in range(1, len(features) + 1)
        ]
        return cls.numbered(features, coordinates)

    @classmethod
    def from_rows(cls, rows: Iterable[Mapping], features: Sequence[str]) -> "Centroids":
        """Create centroids from records containing ``cluster_id`` and the features."""
        sorted_rows = sorted(rows, key=lambda row: row["cluster_id"])
        ids = tuple(row["cluster_id"] for row in sorted_rows)
        coordinates = np.array(
            [[row[name] for name in features] for row in sorted_rows], dtype=float
        )
        if not ids or len(set(ids)) < len(ids) or not np.isfinite(coordinates).all():
            raise ValueError(
                "centroids need at least one row, distinct ids and finite coordinates"
            )
        return cls(ids, tuple(features), coordinates)

    @classmethod
    def from_frame(cls, table: DataFrame, features: Sequence[str]) -> "Centroids":
        """Create centroids from a DataFrame with ``cluster_id`` and the feature columns."""
        return cls.from_rows(collect_centroid_rows(table), features)

    def moved_to(self, coordinates: np.ndarray) -> "Centroids":
        """Return a copy with updated coordinates."""
        return replace(self, coordinates=np.asarray(coordinates, dtype=float))

    def to_json(self) -> dict[str, list[float]]:
        """Return JSON-serializable coordinates keyed by cluster id, for logs and saved metadata."""
        return dict(zip(map(str, self.ids), self.coordinates.tolist()))

    def to_frame(
        self, spark: SparkSession, sizes: Sequence[int], **more: Sequence
    ) -> DataFrame:
        """Return one row per cluster: ``cluster_id``, ``n``, the features and any extra columns."""
        columns = {
            "cluster_id": np.array(self.ids, np.int64),
            "n": np.array(sizes, np.int64),
        }
        return create_local_df(
            spark, columns | dict(zip(self.features, self.coordinates.T)) | more
        )


def collect_centroid_rows(table: DataFrame) -> list[Row]:
    """Collect centroid rows, raising ``ValueError`` if there are more than ``MAX_CENTROIDS``."""
    rows = table.orderBy("cluster_id").take(MAX_CENTROIDS + 1)
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"a table of centroids may have at most {MAX_CENTROIDS} rows")
    return rows


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and ``dist_sq``, without a join or shuffle."""
    if centroids.coordinates.size > MAX_INLINE_COORDINATES:
        return _assign_with_numpy(points, centroids)
    return with_nearest_centroid(
        with_centers(points, centroids), centroids.ids, centroids.features
    )


def with_centers(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add a ``_centers`` struct holding all centroid coordinates in row-major order.

    A single-row generator passes them to the generated code as data rather than literals, so
    every iteration of a fit reuses the same compiled code.
    """
    values = ", ".join(
        f"double('{value!r}')" for value in centroids.coordinates.ravel().tolist()
    )
    return df.selectExpr("*", f"explode(array(struct({values}))) as _centers")


def center_fields(place: int, features: Sequence[str]) -> dict[str, str]:
    """Map each feature to its SQL field in ``_centers`` for the centroid at index ``place``."""
    first_field = place * len(features) + 1
    return {
        name: f"_centers.col{i}" for i, name in enumerate(features, start=first_field)
    }


def squared_distance_sql(place: int, features: Sequence[str]) -> str:
    """Build SQL for a row's squared distance to the centroid at index ``place`` of ``_centers``."""
    diffs = [
        f"(`{name}` - {field})"
        for name, field in center_fields(place, features).items()
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def with_nearest_centroid(
    df: DataFrame, ids: Sequence[int], features: Sequence[str]
) -> DataFrame:
    """Replace ``_centers`` with the ``cluster_id`` and ``dist_sq`` of the nearest centroid."""
    cols = [f"`{name}`" for name in df.columns if name != "_centers"]
    indices = range(len(ids))
    distances = [f"{squared_distance_sql(i, features)} as _d{i}" for i in indices]
    min_dist = f"least(_d0, {', '.join(f'_d{i}' for i in indices)}) as _least"
    when_clauses = " ".join(
        f"when _d{i} = _least then {ids[i]}L" for i in reversed(indices)
    )
    # The generator blocks predicate pushdown, which would recompute every distance.
    nearest = f"struct(case {when_clauses} else {ids[0]}L end as cluster_id, _least as dist_sq)"
    return df.selectExpr(*cols, *distances, min_dist).selectExpr(
        *cols, f"inline(array({nearest}))"
    )


def nearest(
    points: np.ndarray, centers: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest center's index and squared distance for each column of ``points``.

    Each center is either a single vector or a matrix with one center per point.
    """
    indices = np.zeros(points.shape[1], dtype=np.intp)
    min_distances = np.full(points.shape[1], np.inf)
    diffs = np.empty_like(points)
    for i, center in enumerate(centers):
        np.subtract(points, center.reshape(len(points), -1), out=diffs)
        distances = np.square(diffs, out=diffs).sum(axis=0)
        np.putmask(indices, distances <= min_distances, i)
        np.minimum(min_distances, distances, out=min_distances)
    return indices, min_distances


def _assign_with_numpy(points: DataFrame, centroids: Centroids) -> DataFrame:
    ids = np.array(centroids.ids, dtype=np.int64)
    features = centroids.features
    coordinates = centroids.coordinates

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, dist_sq = nearest(as_matrix(batch, features), coordinates)
            yield batch.append_column("cluster_id", ids[indices]).append_column(
                "dist_sq", dist_sq
            )

    schema = (
        StructType(list(points.schema))
        .add("cluster_id", "long")
        .add("dist_sq", "double")
    )
    return points.mapInArrow(assign_batches, schema)
