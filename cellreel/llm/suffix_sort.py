"""Distributed suffix sort: range-partition on sampled splitters, then multikey quicksort each bucket.

Each suffix is encoded as a row of big-endian 64-bit ``key`` words: its leading bytes, then its
doc_id. Including the doc_id lets the splitters balance even a run of identical suffixes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellreel.llm.arrays import RaggedArray, mix64, concat_ranges
from cellreel.llm.exchange import BlockCodec, Records, choose_bucket_count

SAMPLES_PER_BUCKET = 32
# Maximum number of splitters to broadcast. Larger bucket counts are sorted in multiple passes.
MAX_BUCKETS = 1 << 14

_SIGN = np.uint64(1 << 63)

SuffixExtractor = Callable[[Iterable[pa.RecordBatch]], Iterator[Records]]


def encode_keys(prefixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Build suffix sort keys from a matrix of leading bytes and the corresponding doc ids."""
    keys = np.zeros((len(prefixes), n_key_words(prefixes.shape[1])), ">u8")
    keys.view(np.uint8)[:, : prefixes.shape[1]] = prefixes
    keys[:, -1] = doc_ids.view(np.uint64) ^ _SIGN
    return keys


def n_key_words(n_bytes: int) -> int:
    return math.ceil(n_bytes / 8) + 1


def decode_doc_ids(keys: np.ndarray) -> np.ndarray:
    return (keys[:, -1] ^ _SIGN).view(np.int64)


def sort_suffixes(
    df: DataFrame,
    extract_suffixes: SuffixExtractor,
    n_suffixes: int,
    n_bytes: int,
    compare_bucket: Callable[[Records], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort about ``n_suffixes`` (key, start) records and apply ``compare_bucket`` to each bucket.

    Keys contain ``n_bytes`` leading bytes. Each splitter is the last suffix of its own bucket. It
    is also prepended to the next bucket with a sentinel ``start`` of -1, so that every adjacent
    pair in the global order is compared.
    """
    spark = df.sparkSession
    codec = BlockCodec(key=(">u8", n_key_words(n_bytes)), start=np.int32)
    n_buckets = choose_bucket_count(spark, 2 * n_suffixes)
    n_passes = math.ceil(n_buckets / MAX_BUCKETS)
    sample_interval = max(1, n_suffixes // (SAMPLES_PER_BUCKET * n_buckets))

    def run_sort_pass(pass_id: int) -> DataFrame:
        def iter_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
            for chunk in extract_suffixes(batches):
                yield (
                    chunk[mix64(chunk.key[:, 0]) % n_passes == pass_id]
                    if n_passes > 1
                    else chunk
                )

        def sample_suffixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            samples = (
                chunk[
                    mix64(mix64(chunk.key[:, -1]) ^ mix64(-chunk.start))
                    % sample_interval
                    == 0
                ]
                for chunk in iter_suffixes(batches)
            )
            return codec.pack_all(samples, lambda chunk: np.zeros(len(chunk), int))

        sampled = codec.unpack(df.mapInArrow(sample_suffixes, codec.schema).toArrow())
        quantiles = np.sort(_to_byte_strings(sampled.key))[
            SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET
        ]
        splitters = spark.sparkContext.broadcast(np.unique(quantiles))

        def range_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return codec.pack_all(
                iter_suffixes(batches),
                lambda chunk: splitters.value.searchsorted(_to_byte_strings(chunk.key)),
            )

        def sort_bucket(bucket: pa.Table) -> pa.Table:
            bucket_id = bucket["bucket"][0].as_py()
            records = codec.unpack(bucket)
            lower_bound = (
                splitters.value[:bucket_id][-1:]
                .view(">u8")
                .reshape(-1, records.key.shape[1])
            )
            keys = np.concatenate([lower_bound, records.key], dtype=">u8")
            combined = Records(
                key=keys, start=np.append(np.full(len(lower_bound), -1), records.start)
            )
            return compare_bucket(combined[multikey_quicksort(keys)])

        return (
            df.mapInArrow(range_partition, codec.schema)
            .groupBy("bucket")
            .applyInArrow(sort_bucket, schema)
        )

    return reduce(DataFrame.union, map(run_sort_pass, range(n_passes)))


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of ``keys`` using three-way quicksort (Bentley and Sedgewick, 1997).

    Each segment is partitioned around a pivot word at its current depth. The lower and higher
    partitions stay at that depth, while the equal partition advances to the next word. Each
    iteration is vectorized across all segments.
    """
    n_rows, n_words = keys.shape
    words = keys.astype(np.uint64).ravel()
    rng = np.random.default_rng(0)
    order = np.arange(n_rows)
    starts, sizes, depths = np.array([[0], [n_rows], [0]])
    while True:
        unsorted = (sizes > 1) & (depths < n_words)
        if not unsorted.any():
            return order
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        segments = RaggedArray.of_sizes(order[concat_ranges(starts, sizes)], sizes)
        digits = words[segments.values * n_words + segments.spread(depths)]
        sample_offsets = (rng.random((3, len(sizes))) * sizes).astype(int)
        a, b, c = digits[segments.bounds[:-1] + sample_offsets]
        pivots = segments.spread(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        )
        parts = [
            segments.where(op(digits, pivots)) for op in (np.less, np.equal, np.greater)
        ]
        sizes = np.column_stack([part.sizes for part in parts])
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        for part, part_starts in zip(parts, starts.T):
            order[concat_ranges(part_starts, part.sizes)] = part.values
        starts = starts.ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def _to_byte_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys, ">u8").view(f"S{8 * keys.shape[1]}").ravel()
