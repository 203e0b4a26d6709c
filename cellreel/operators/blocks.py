"""Points packed into NumPy blocks, for models with too many terms for Spark code generation.

Spark partitions and caches the blocks. Each pass produces one small array of partial sums per task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

# Tree aggregation fan-in: the maximum number of partial sums merged by one task or the driver.
MERGE_WIDTH = 256


def as_matrix(batch: pa.RecordBatch | pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return the feature columns as an array of shape (n_features, n_points)."""
    return np.stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in features], dtype=float
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows. The last includes any remainder."""
    ready: list[pa.RecordBatch] = []
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            if ready:
                yield pa.Table.from_batches(ready)
            ready, pending = pending, []
    if ready or pending:
        yield pa.Table.from_batches(ready + pending)


def top_k_indices(
    group_ids: np.ndarray, sort_keys: Sequence[np.ndarray], k: int
) -> np.ndarray:
    """Return the indices of each group's first ``k`` entries, in ascending ``sort_keys`` order."""
    order = np.lexsort((*reversed(sort_keys), group_ids))
    sorted_groups = group_ids[order]
    in_top_k = np.ones(len(order), dtype=bool)
    in_top_k[k:] = sorted_groups[k:] != sorted_groups[:-k]
    return order[in_top_k]


def sum_by_group(
    group_ids: np.ndarray, n_groups: int, terms: Iterable[np.ndarray]
) -> np.ndarray:
    """Sum each term by zero-based group id, returning one row per group and one column per term."""
    return np.column_stack([np.bincount(group_ids, term, n_groups) for term in terms])


def pack(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Serialize each Arrow batch of points into one binary ``block``."""

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_block(
                batch["point"].flatten().to_numpy().reshape(-1, len(features)).T
            )

    # A single array column transfers to Python faster than one column per feature.
    vectors = points.select(array(*features).cast("array<double>").alias("point"))
    return vectors.mapInArrow(to_blocks, "block binary")


def sum_blocks(
    blocks: DataFrame,
    n_features: int,
    map_fn: Callable[[np.ndarray], np.ndarray],
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Apply ``map_fn`` to each point matrix and aggregate with ``reduce_fn`` (sum by default)."""
    zero = map_fn(np.empty((n_features, 0))).astype(float)

    def make_reducer(transform: Callable[[np.ndarray], np.ndarray]):
        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = (
                np.frombuffer(block.as_buffer())
                for batch in batches
                for block in batch[0]
            )
            yield as_block(reduce(reduce_fn, map(transform, values), zero))

        return reduce_partition

    aggregate_points = make_reducer(
        lambda values: map_fn(values.reshape(n_features, -1))
    )
    merge_partials = make_reducer(lambda values: values.reshape(zero.shape))
    partials_df = blocks.mapInArrow(aggregate_points, blocks.schema)
    n_partitions = blocks.rdd.getNumPartitions()
    while n_partitions > MERGE_WIDTH:
        n_partitions = math.ceil(n_partitions / MERGE_WIDTH)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partials, blocks.schema
        )
    partials = (
        np.frombuffer(row.block).reshape(zero.shape) for row in partials_df.collect()
    )
    return reduce(reduce_fn, partials, zero)


def as_block(values: np.ndarray) -> pa.RecordBatch:
    """Serialize an array of doubles into a single-row batch with a binary ``block`` column."""
    return pa.record_batch({"block": pa.array([values.tobytes()], pa.binary())})
