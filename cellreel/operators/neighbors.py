"""Exact k-nearest-neighbor search for low-dimensional points.

Recursive median splits divide the points into spatial partitions (``_run``) of similar size,
regardless of their distribution. Each partition has a bounding box and computes, from local data,
an upper bound on each point's search radius. The few points whose radius overlaps other boxes query
those partitions for their nearest points within it. Each partition is then searched together with
these halo points. Ties are broken by lowest coordinates, so results do not depend on partitioning.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from cellreel.operators.blocks import as_matrix, top_k_indices
from cellreel.session import rows_per_task, tasks_for
from cellreel.workspace import materialize

_LEAF_SIZE = 16
_SEARCH_BATCH = 1_024
# Maximum number of (query point, tree node) pairs processed at once.
_VISITS_IN_MEMORY = 16_384
# Partition boundaries come from a sample, as in range partitioning. It only affects their balance.
_SAMPLE_PER_RUN = 256


def nearest_neighbors(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` nearest neighbors of each distinct point, with ``rank`` and ``dist_sq``.

    A point is never its own neighbor. Neighbor coordinates are named ``neighbor_<feature>``.
    """
    names = [*features, "rank", *(f"neighbor_{name}" for name in features), "dist_sq"]
    schema = ", ".join(
        f"`{name}` {'bigint' if name == 'rank' else 'double'}" for name in names
    )

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = _Region.of(batches, features)
        for src, dst, distances in region.links(k):
            ranks = np.arange(len(src)) - np.searchsorted(src, src) + 1
            points = region.points.take(src, 1)
            neighbors = region.points.take(dst, 1)
            yield pa.record_batch([*points, ranks, *neighbors, distances], names)

    return _group_into_regions(df, features, k).applyInArrow(find_neighbors, schema)


def local_outlier_factors(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Compute each distinct point's LOF: its ``k`` neighbors' mean density divided by its own.

    ``outlier_factor`` is about 1 inside a cluster of any density and much higher for an outlier
    (Breunig, Kriegel, Ng and Sander, 2000). Interior points are scored within their partition, so
    only the neighbor edges near partition boundaries are materialized and joined. In low
    dimensions no point is a neighbor of many others, so these joins have no hot keys.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_region(_Region.of(batches, features), features, k)

    edge = "struct<neighbor: long, dist_sq: double, radius_sq: double, density: double>"
    schema = f"{_feature_schema(features)}, _point long, outlier_factor double, _links array<{edge}>"
    scored = materialize(
        _group_into_regions(df, features, k).applyInArrow(score, schema), "factors"
    )
    boundary = scored.where("_links is not null")
    edges = boundary.select("_point", inline("_links"))
    radii = boundary.selectExpr(
        "_point as neighbor", "array_max(_links.dist_sq) as joined"
    )
    density = expr(
        "1 / avg(sqrt(greatest(dist_sq, coalesce(radius_sq, joined)))) as _density"
    )
    densities = edges.join(radii, "neighbor", "left").groupBy("_point").agg(density)
    densities = materialize(densities, "densities")
    neighbor_avg = (
        edges.join(densities.toDF("neighbor", "joined"), "neighbor", "left")
        .groupBy("_point")
        .agg(expr("avg(coalesce(density, joined)) as _around"))
    )
    joined = (
        boundary.select("_point", *features)
        .join(neighbor_avg, "_point")
        .join(densities, "_point")
    )
    interior = scored.where("outlier_factor is not null").select(
        *features, "outlier_factor"
    )
    return interior.union(joined.select(*features, expr("_around / _density")))


def _feature_schema(features: Sequence[str]) -> str:
    return ", ".join(f"`{name}` double" for name in features)


@dataclass(frozen=True)
class _Region:
    """A partition's ``n_own`` local points, followed by its halo points.

    ``lent`` holds the ids of the local points that are replicated to other partitions.
    """

    points: np.ndarray
    ids: np.ndarray
    n_own: int
    lent: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterable[pa.RecordBatch], features: Sequence[str]
    ) -> "_Region":
        table = pa.Table.from_batches(batches)
        is_local = table["_home"].to_numpy() == table["_run"].to_numpy()
        is_replica = table["_on_loan"].to_numpy()
        ids = table["_point"].to_numpy()
        local_idx = np.flatnonzero(~is_replica)
        order = np.append(local_idx, np.flatnonzero(~is_local))
        points = as_matrix(table, features).take(order, 1)
        return cls(points, ids[order], len(local_idx), ids[is_local & is_replica])

    def links(self, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the local points' exact k-NN edges as batches of (src, dst, squared distance)."""
        return _KDTree(self.points, k).search(self.points[:, : self.n_own])


@dataclass(frozen=True)
class _Boxes:
    """Bounding boxes of the non-empty partitions: their ids (``runs``) and min and max corners."""

    runs: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(cls, points: DataFrame, features: Sequence[str]) -> "_Boxes":
        bounds = points.groupBy("_run").agg(
            *map(F.min, features), *map(F.max, features)
        )
        columns = np.array(bounds.collect(), float).reshape(-1, len(bounds.columns)).T
        return cls(columns[0].astype(np.int32), *np.split(columns[1:], 2))

    def distances(
        self,
        low: np.ndarray,
        high: np.ndarray,
        indices: slice | list[int] = slice(None),
    ) -> np.ndarray:
        """Return squared distances from the boxes at ``indices`` to the box ``[low, high]``."""
        gaps = np.maximum(self.lows[:, indices] - high, low - self.highs[:, indices])
        return sum(np.square(gaps.clip(min=0)))


def _group_into_regions(df: DataFrame, features: Sequence[str], k: int) -> GroupedData:
    """Group points by partition, with an ``_on_loan`` copy of each halo point sent or received."""
    if k < 1:
        raise ValueError("k must be at least 1")
    points, boxes = _partition_points(df, features)
    n_partitions = int(boxes.runs.max(initial=0)) + 1

    def repartition(table: DataFrame) -> DataFrame:
        # One task per spatial partition. Hashing or coalescing by size would put several in one.
        return table.repartitionById(n_partitions, "_run")

    def request_halo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _halo_requests(pa.Table.from_batches(batches), boxes, features, k)

    def serve_halo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _halo_points(batches, features, k)

    point_ddl = _feature_schema(features)
    route_ddl = "_home int, _run int"
    grouped = repartition(points.drop("_point")).groupBy("_run")
    requests = grouped.applyInArrow(
        request_halo, f"{point_ddl}, _reach double, {route_ddl}"
    )
    combined = points.selectExpr("*", "-1 as _home").unionByName(
        requests, allowMissingColumns=True
    )
    routed = repartition(combined).sortWithinPartitions("_home")
    halo = routed.mapInArrow(serve_halo, f"{point_ddl}, _point long, {route_ddl}")
    local = points.selectExpr("*", "_run as _home", "false as _on_loan")
    return repartition(
        local.unionByName(halo.selectExpr("*", "true as _on_loan"))
    ).groupBy("_run")


def _halo_requests(
    run: pa.Table, boxes: _Boxes, features: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield bounded batches of queries, routed to each other partition within their ``_reach``."""
    local_points = as_matrix(run, features)
    source = run["_run"][0].as_py()
    tree = _KDTree(local_points, k)
    names = [*features, "_reach", "_home", "_run"]
    for chunk in np.array_split(tree.order(), 1 + len(run) // _VISITS_IN_MEMORY):
        points = local_points.take(chunk, 1)
        radius_sq = tree.first_reach(points)
        corners = points.min(axis=1, keepdims=True), points.max(axis=1, keepdims=True)
        in_range = (boxes.distances(*corners) <= radius_sq.max()) & (
            boxes.runs != source
        )
        for box_idx in np.flatnonzero(in_range):
            indices = np.flatnonzero(
                boxes.distances(points, points, [box_idx]) <= radius_sq
            )
            if len(indices):
                route = _routing_columns(len(indices), source, boxes.runs[box_idx])
                yield pa.record_batch(
                    [*points.take(indices, 1), radius_sq[indices], *route], names
                )


def _halo_points(
    batches: Iterable[pa.RecordBatch], features: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the points a partition replicates: once per requesting partition and once for itself.

    The input holds the partition's points followed by its incoming requests, sorted by ``_home``.
    Requests are streamed, so only the partition's points stay in memory.
    """
    groups = groupby(
        _split_by_home_partition(batches), lambda batch: batch["_home"][0].as_py()
    )
    if not (first := next(groups, None)):
        return
    table = pa.Table.from_batches(first[1])
    points = as_matrix(table, features)
    ids = table["_point"].to_numpy()
    source = table["_run"][0].as_py()
    tree = _KDTree(points, k)
    is_replicated = np.zeros(len(table), bool)

    def build_batch(mask: np.ndarray, target: int) -> pa.RecordBatch:
        cols = [
            *points.compress(mask, 1),
            ids[mask],
            *_routing_columns(mask.sum(), source, target),
        ]
        return pa.record_batch(cols, [*features, "_point", "_home", "_run"])

    for requester, requests in groups:
        needed = np.zeros(len(table), bool)
        for batch in requests:
            for _, dst, _ in tree.search(
                as_matrix(batch, features), batch["_reach"].to_numpy()
            ):
                needed[dst] = True
        is_replicated |= needed
        yield build_batch(needed, requester)
    yield build_batch(is_replicated, source)


def _split_by_home_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.unique(batch["_home"], return_index=True)[1]
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _routing_columns(n_rows: int, source: int, run: int) -> list[np.ndarray]:
    return [np.full(n_rows, source, np.int32), np.full(n_rows, run, np.int32)]


def _score_region(
    region: _Region, features: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``outlier_factor`` for interior points and ``_links`` for boundary points.

    A boundary point depends on, or is needed by, another partition. Each of its edges includes the
    neighbor's ``radius_sq`` and ``density`` where these are known locally.
    """
    n_local = region.n_own
    width = min(k, len(region.ids) - 1)
    if not width:
        return
    neighbors = np.zeros((n_local, width), np.int32)
    distances = np.full((n_local, width), -1.0)
    for src, *matches in region.links(k):
        ranks = np.arange(len(src)) - np.searchsorted(src, src)
        neighbors[src, ranks], distances[src, ranks] = matches
    has_edge = distances >= 0
    chunks = np.array_split(
        np.flatnonzero(has_edge[:, 0]), 1 + n_local // (8 * _SEARCH_BATCH)
    )

    # NaN marks values only available in another partition and propagates to all dependent results.
    radii, densities = np.full((2, len(region.ids)), np.nan)
    radii[:n_local] = distances.max(axis=1)
    for chunk in chunks:
        reachability = np.sqrt(
            np.maximum(distances[chunk], radii[neighbors[chunk]]).clip(min=0)
        )
        densities[chunk] = 1 / reachability.mean(axis=1, where=has_edge[chunk])
    is_replicated = np.isin(region.ids[:n_local], region.lent)
    for chunk in chunks:
        factors = (
            densities[neighbors[chunk]].mean(axis=1, where=has_edge[chunk])
            / densities[chunk]
        )
        on_boundary = np.isnan(factors) | is_replicated[chunk]
        edge_mask = has_edge[chunk] & on_boundary[:, None]
        dst = neighbors[chunk][edge_mask]
        fields = (
            region.ids[dst],
            distances[chunk][edge_mask],
            radii[dst],
            densities[dst],
        )
        edges = pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in fields],
            ["neighbor", "dist_sq", "radius_sq", "density"],
        )
        offsets = pa.array(np.append(0, np.cumsum(edge_mask.sum(axis=1))), pa.int32())
        edge_lists = pa.ListArray.from_arrays(
            offsets, edges, mask=pa.array(~on_boundary)
        )
        point_cols = [*region.points.take(chunk, 1), region.ids[chunk]]
        names = [*features, "_point", "outlier_factor", "_links"]
        yield pa.record_batch(
            [*point_cols, pa.array(factors, mask=on_boundary), edge_lists], names
        )


def _partition_points(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, _Boxes]:
    """Return distinct points with partition ``_run`` and id ``_point``, plus the bounding boxes."""
    spark = df.sparkSession
    points = materialize(df.select(*features).distinct(), "distinct-points")
    n_points = points.count()
    n_partitions = min(
        tasks_for(spark, 2 * n_points), 1 + 32 * n_points // rows_per_task(spark)
    )
    assigned = points.withColumn("_run", lit(0))
    if n_partitions > 1:
        sample = points.sample(
            min(1.0, _SAMPLE_PER_RUN * n_partitions / n_points), seed=0
        ).toArrow()
        for splits in _plan_splits(as_matrix(sample, features), n_partitions):
            axis, value, upper = (
                lit(np.array(field))[col("_run")] for field in zip(*splits)
            )
            on_axis = (
                when(axis == index, col(name)) for index, name in enumerate(features)
            )
            partition_id = when(coalesce(*on_axis) > value, upper).otherwise(
                col("_run")
            )
            assigned = assigned.withColumn("_run", partition_id.cast("int"))
    partitioned = materialize(
        assigned.withColumn("_point", monotonically_increasing_id()), "runs"
    )
    return partitioned, _Boxes.around(partitioned, features)


def _plan_splits(
    sample: np.ndarray, n_partitions: int
) -> Iterator[list[tuple[int, float, int]]]:
    """Yield rounds of splits that divide one partition into about ``n_partitions`` equal ones.

    Each round has an (axis, threshold, target) per existing partition. Points above the threshold
    move to the target partition.
    """
    parts = [sample]
    target_size = max(1, sample.shape[1] / n_partitions)
    while (
        max(subpart_counts := [round(part.shape[1] / target_size) for part in parts])
        > 1
    ):
        splits = [(0, 0.0, i) for i in range(len(parts))]
        for i, n_subparts in enumerate(subpart_counts):
            if n_subparts > 1:
                axis, parts[i], upper = _split_widest_axis(
                    parts[i], n_subparts // 2 / n_subparts
                )
                splits[i] = axis, parts[i][axis, -1], len(parts)
                parts.append(upper)
        yield splits


def _split_widest_axis(
    points: np.ndarray, fraction: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """Split distinct points on their widest axis, with about ``fraction`` in the lower part.

    Returns (axis, lower, upper). Points tied on the axis stay together, so the two bounding boxes
    never touch.
    """
    widths = np.subtract(*np.quantile(points, [0.9, 0.1], axis=1))
    boundaries = [
        np.unique(np.sort(values), return_index=True)[1][1:] for values in points
    ]
    axis = max(
        np.flatnonzero(list(map(len, boundaries))), key=lambda axis: widths[axis]
    )
    n_lower = boundaries[axis][
        np.abs(boundaries[axis] - fraction * points.shape[1]).argmin()
    ]
    return axis, *np.hsplit(points.take(np.argsort(points[axis]), 1), [n_lower])


class _KDTree:
    """A median-split k-d tree for ``k``-nearest-neighbor queries.

    Search radii (``reach`` in method names) are squared distances beyond which nodes are pruned.
    """

    def __init__(self, points: np.ndarray, k: int):
        self._points = points
        self._k = k
        n = points.shape[1]
        depth = max(0, (n // max(_LEAF_SIZE, 2 * k + 2)).bit_length() - 1)
        # Pad with duplicates so that all leaves have equal size. Each still spans k + 1 points.
        padding_idx = np.linspace(0, n - 1, -n % 2**depth).astype(np.intp)
        padded = np.hstack([points, points[:, padding_idx]])
        nodes = np.arange(padded.shape[1])[None, :]
        self._planes = []
        self._boxes = []
        for level in range(depth + 1):
            node_points = padded.take(nodes, axis=1)
            lows = node_points.min(axis=2)
            highs = node_points.max(axis=2)
            self._boxes.append((lows, highs))
            if level < depth:
                half = nodes.shape[1] // 2
                axes = (highs - lows).argmax(axis=0)
                order = np.argpartition(
                    node_points[axes, np.arange(len(axes))], half, axis=1
                )
                nodes = np.take_along_axis(nodes, order, axis=1)
                self._planes.append((axes, padded[axes, nodes[:, half]]))
                nodes = nodes.reshape(-1, half)
        # Set the padding to NaN so that it sorts last and is never within a search radius.
        node_points[:, nodes >= n] = np.nan
        self._leaves = nodes
        self._leaf_points = node_points

    def order(self) -> np.ndarray:
        """Return the point indices in leaf order, which preserves spatial locality."""
        return self._leaves[self._leaves < self._points.shape[1]]

    def first_reach(self, points: np.ndarray) -> np.ndarray:
        """Return a squared radius that contains ``k`` neighbors, based on each point's leaf."""
        radius_sq = np.full(points.shape[1], np.inf)
        if self._leaves.shape[1] <= self._k:
            return radius_sq
        for start in range(0, len(radius_sq), _SEARCH_BATCH):
            batch = points[:, start : start + _SEARCH_BATCH]
            idx = np.arange(batch.shape[1])
            leaf = np.zeros(batch.shape[1], np.intp)
            for axes, medians in self._planes:
                leaf = 2 * leaf + (batch[axes[leaf], idx] > medians[leaf])
            radius_sq[start + idx] = np.fmin(
                np.sort(self._distances(batch, leaf))[:, self._k], np.inf
            )
        return radius_sq

    def search(
        self, points: np.ndarray, radius_sq: np.ndarray | float = np.inf
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query index, tree index, squared distance), by query and distance.

        Each point gets up to ``k`` nearest neighbors within ``radius_sq``, excluding any point at
        zero distance.
        """
        radii = np.minimum(radius_sq, self.first_reach(points))
        for start in range(0, max(len(radii), 1), _SEARCH_BATCH):
            chunk = slice(start, start + _SEARCH_BATCH)
            batch = np.ascontiguousarray(points[:, chunk])
            radius_sq = radii[chunk]
            best = np.empty(0, np.int16), np.empty(0, np.intp), np.empty(0)
            for query, leaf in self._leaves_within_reach(batch, radius_sq):
                distances = self._distances(batch.take(query, axis=1), leaf)
                pair, slot = np.nonzero(
                    (distances > 0) & (distances <= radius_sq[query, None])
                )
                candidates = (
                    query[pair],
                    self._leaves[leaf[pair], slot],
                    distances[pair, slot],
                )
                src, dst, dist_sq = map(np.append, best, candidates)
                nearest = top_k_indices(src, [dist_sq, self._tie_order[dst]], self._k)
                best = src[nearest], dst[nearest], dist_sq[nearest]
            yield start + best[0].astype(np.intp), *best[1:]

    @cached_property
    def _tie_order(self) -> np.ndarray:
        return np.argsort(np.lexsort(self._points[::-1]))

    def _distances(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        deltas = self._leaf_points.take(leaf, axis=1)
        deltas -= points[:, :, None]
        return np.square(deltas, out=deltas).sum(axis=0)

    def _leaves_within_reach(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, leaf) pairs, tightening ``radius_sq`` in place.

        A query descends both sides of every splitting plane within its radius. For a distant query
        that is nearly every plane, so once the pairs multiply they are also pruned by bounding box.
        """
        stack = [
            (
                0,
                np.arange(len(radius_sq), dtype=np.int16),
                np.zeros(len(radius_sq), np.intp),
            )
        ]
        while stack:
            level, query, node = stack.pop()
            at_leaves = level == len(self._planes)
            if level and (at_leaves or len(node) > 2 * len(radius_sq)):
                in_range = self._reaches_box(points, radius_sq, level, query, node)
                query, node = query[in_range], node[in_range]
            if len(node) > _VISITS_IN_MEMORY:
                stack += zip(
                    [level] * 2, np.array_split(query, 2), np.array_split(node, 2)
                )
            elif at_leaves:
                yield query, node
            else:
                axes, medians = self._planes[level]
                delta = points[axes[node], query] - medians[node]
                node = 2 * node + (delta > 0)
                crosses = delta * delta <= radius_sq[query]
                query = np.append(query, query[crosses])
                node = np.append(node, node[crosses] ^ 1)
                stack.append((level + 1, query, node))

    def _reaches_box(
        self,
        points: np.ndarray,
        radius_sq: np.ndarray,
        level: int,
        query: np.ndarray,
        node: np.ndarray,
    ) -> np.ndarray:
        lows, highs = (corner.take(node, axis=1) for corner in self._boxes[level])
        coords = points.take(query, axis=1)
        below, above = lows - coords, coords - highs
        # Each box holds more than k points, so its farthest corner bounds the search radius.
        np.minimum.at(radius_sq, query, sum(np.square(np.minimum(below, above))))
        return sum(np.square(np.maximum(below, above).clip(min=0))) <= radius_sq[query]
