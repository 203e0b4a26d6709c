"""Shuffle large numbers of small records as packed blocks.

A posting or suffix is only a few dozen bytes, so shuffling it as its own row would cost more than
processing it. Each task instead emits one row per bucket, with one binary column per field.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from cellreel.llm.arrays import RaggedArray, mix64, runs
from cellreel.session import rows_per_task

# Approximate number of records a task buffers before packing them.
TARGET_BATCH_RECORDS = 1 << 18


class Records(SimpleNamespace):
    """Equal-length arrays keyed by field name. Indexing selects the same rows from each field."""

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def __getitem__(self, rows: np.ndarray) -> Self:
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return type(self)(
            **{name: field.take(rows, axis=0) for name, field in vars(self).items()}
        )

    @classmethod
    def concat(cls, batches: Sequence[Self]) -> Self:
        names = vars(batches[0])
        return cls(
            **{name: np.concatenate([vars(b)[name] for b in batches]) for name in names}
        )


class BlockCodec:
    """Serializes records with the given fields to and from packed binary blocks."""

    def __init__(self, **fields: DTypeLike):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in fields)])

    def pack(self, records: Records, buckets: np.ndarray) -> pa.Table:
        """Pack records into one row per non-empty bucket, preserving order within each bucket."""
        # Downcast so that NumPy can use radix sort on narrow integer types.
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), stable=True
        )
        blocks = runs(buckets[order])
        columns = {"bucket": blocks.values[blocks.bounds[:-1]].astype(np.int64)}
        for name, dtype in self._fields.items():
            values = (
                getattr(records, name)
                .astype(dtype.base, copy=False)
                .take(order, axis=0)
            )
            columns[name] = self._encode(RaggedArray(values, blocks.bounds))
        return pa.table(columns)

    def pack_all(
        self, batches: Iterable[Records], bucket_fn: Callable[[Records], np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Pack a task's stream of records in bounded memory."""
        for records in coalesce_records(batches):
            yield from self.pack(records, bucket_fn(records)).to_batches()

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> Records:
        fields = self._fields.items()
        return Records(
            **{name: self._decode(blocks[name], dtype) for name, dtype in fields}
        )

    def _encode(self, blocks: RaggedArray) -> pa.Array:
        return blocks.to_binary()

    def _decode(self, column: pa.Array, dtype: np.dtype) -> np.ndarray:
        return RaggedArray.from_arrow(column, dtype).values


class PlanarBlockCodec(BlockCodec):
    """A byte-plane codec for integers that are mostly far below their type's maximum.

    A block stores the least significant byte of every value, then the next byte, and so on. Unused
    high bytes form runs of zeros, which shuffle compression removes.
    """

    def _encode(self, blocks: RaggedArray) -> pa.Array:
        value_bytes = blocks.values.view(np.uint8).reshape(-1, blocks.values.itemsize)
        planes = np.zeros(value_bytes.size, np.uint8)
        for plane, offsets in zip(value_bytes.T, self._planes(blocks)):
            planes[offsets] = plane
        return RaggedArray(planes.view(blocks.values.dtype), blocks.bounds).to_binary()

    def _decode(self, column: pa.Array, dtype: np.dtype) -> np.ndarray:
        blocks = RaggedArray.from_arrow(column, dtype)
        planes = blocks.values.view(np.uint8)
        return np.column_stack(
            [planes[offsets] for offsets in self._planes(blocks)]
        ).view(dtype)[:, 0]

    def _planes(self, blocks: RaggedArray) -> Iterator[np.ndarray]:
        """Return the encoded byte offsets of all values, one array per byte plane."""
        width = blocks.values.itemsize
        stride = blocks.spread(blocks.sizes)
        base_offsets = blocks.spread(width * blocks.bounds[:-1]) + blocks.positions
        return accumulate([stride] * (width - 1), initial=base_offsets)


def coalesce_records(
    batches: Iterable[Records], target_size: int = TARGET_BATCH_RECORDS
) -> Iterator[Records]:
    """Coalesce small batches into batches of about ``target_size`` records."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= target_size:
            merged = Records.concat(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield Records.concat(buffer)


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose enough buckets for each to fit in a task, adding more to parallelize small inputs."""
    min_buckets = n_records / rows_per_task(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1, math.ceil(min_buckets), min(2 * n_partitions, math.ceil(16 * min_buckets))
    )


def hash_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_buckets)).astype(np.int64)
