"""Hashed token sets and the rarest-first token ordering used by the set similarity joins."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cellreel.llm.arrays import RaggedArray, distinct, mix64, concat_ranges
from cellreel.llm.words import (
    WHITESPACE_TABLE,
    CHUNK_ROWS,
    map_texts,
    text_chunks,
    word_hashes,
)

# A token and its row index are packed into one integer, so a whole chunk needs only one sort.
TOKEN_BITS = 64 - CHUNK_ROWS.bit_length()

# Counters are tree-aggregated per slice, merging at most _MERGE_WIDTH task results at a time.
_SLICE_SLOTS = 1 << 14
_MERGE_WIDTH = 256


def shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every ``width`` consecutive words into a token. Shorter texts with words yield one token."""
    words = word_hashes(texts, WHITESPACE_TABLE)
    if width == 1:
        return RaggedArray(words.values >> (64 - TOKEN_BITS), words.bounds)
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    n_words = np.repeat(words.sizes, sizes)
    hashes = words.values[starts]
    for offset in range(1, width):
        hashes = mix64(hashes) + words.values.take(starts + offset, mode="clip") * (
            offset < n_words
        )
    return RaggedArray.of_sizes(hashes >> (64 - TOKEN_BITS), sizes)


def token_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct ``shingles`` of each text in a chunk, in ascending order."""
    tokens = shingles(texts, width)
    row_prefixes = np.arange(len(tokens) + 1, dtype=np.uint64) << TOKEN_BITS
    keys = distinct(tokens.spread(row_prefixes[:-1]) | tokens.values)
    return RaggedArray(keys & (2**TOKEN_BITS - 1), np.searchsorted(keys, row_prefixes))


def with_token_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with a ``tokens`` column holding its token set."""

    def tokenize_chunk(chunk: pa.Array) -> dict:
        return {"tokens": token_sets(chunk, width).to_binary()}

    return map_texts(texts, tokenize_chunk, "tokens binary")


def fingerprints(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return a 128-bit fingerprint identifying each set, as columns ``print_a`` and ``print_b``."""
    hashes = mix64(sets.values)
    return {
        "print_a": sets.sum(hashes).view(np.int64),
        "print_b": sets.sum(mix64(hashes)).view(np.int64),
    }


def count_tokens(texts: DataFrame, width: int, slot_bits: int) -> Broadcast:
    """Build and broadcast a shingle frequency sketch with ``2 ** slot_bits`` counters.

    Tokens share counters, so the median count is subtracted to offset collision noise. The estimates
    are only used for token ordering and planning; join results are the same for any ordering.
    """
    n_slots = 1 << slot_bits
    n_slices = max(1, n_slots // _SLICE_SLOTS)
    schema = "slice long, task long, counts binary"

    def encode_counts(counts: np.ndarray) -> bytes:
        return counts.astype(np.min_scalar_type(counts.max())).tobytes()

    def decode_counts(counts: pa.Scalar) -> np.ndarray:
        data = counts.as_buffer()
        return np.frombuffer(data, f"u{len(data) * n_slices // n_slots}").astype(
            np.uint64
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        task_id = None
        for chunk in text_chunks(batches):
            np.add.at(
                counts, _slot_indices(shingles(chunk["text"], width).values, n_slots), 1
            )
            task_id = chunk["task"][0]
        if task_id is not None:
            slices = [encode_counts(part) for part in np.split(counts, n_slices)]
            task_ids = pa.repeat(task_id, n_slices)
            yield pa.record_batch(
                {"slice": range(n_slices), "task": task_ids, "counts": slices}
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = encode_counts(sum(map(decode_counts, partials["counts"])))
        return partials.slice(0, 1).set_column(2, "counts", pa.array([total]))

    with_task_id = texts.selectExpr("text", "bigint(spark_partition_id()) as task")
    sums = with_task_id.mapInArrow(count_partition, schema)
    n_partials = with_task_id.rdd.getNumPartitions()
    while n_partials > 1:
        rekeyed = sums.selectExpr("slice", f"task div {_MERGE_WIDTH} as task", "counts")
        sums = rekeyed.groupBy("slice", "task").applyInArrow(merge_counts, schema)
        n_partials = -(-n_partials // _MERGE_WIDTH)
    sketch = np.zeros((n_slices, n_slots // n_slices))
    totals = sums.toArrow()
    for slice_id, counts in zip(totals["slice"].to_numpy(), totals["counts"]):
        sketch[slice_id] += decode_counts(counts)
    denoised = (sketch.ravel() - np.median(sketch[0])).astype(np.float32)
    return texts.sparkSession.sparkContext.broadcast(denoised)


def estimate_frequencies(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each token's frequency from the sketch built by ``count_tokens``."""
    return np.maximum(counts[_slot_indices(tokens, len(counts))], 0)


def rarest_token_prefixes(
    sets: RaggedArray, counts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Return the first ``lengths`` tokens of each set, ordered by frequency and then by value."""
    # The high bits of a non-negative float are monotonic in its value.
    quantized_freqs = estimate_frequencies(sets.values, counts).view(np.uint32) >> (
        64 - TOKEN_BITS
    )
    keys = sets.spread(np.arange(len(sets), dtype=np.uint64) << TOKEN_BITS)
    keys |= quantized_freqs.astype(np.uint64) << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    prefix_indices = keys[concat_ranges(sets.bounds[:-1], lengths)] & 0xFFFFFFFF
    return RaggedArray.of_sizes(sets.values[prefix_indices.view(np.int64)], lengths)


def _slot_indices(tokens: np.ndarray, n_slots: int) -> np.ndarray:
    return (tokens & (n_slots - 1)).astype(np.int64)
