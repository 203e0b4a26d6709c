"""Tests that a similarity join tile counts overlaps exactly without holding all pairs in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cellreel.operators import similarity


def make_set_batch(
    block: int, set_codes: range, members: np.ndarray, set_size: int
) -> pa.RecordBatch:
    entries = np.ravel([(code, set_size << similarity.MAX_HUBS) for code in set_codes])
    offsets = np.arange(len(members) + 1, dtype=np.int32) * len(entries)
    sets = pa.ListArray.from_arrays(offsets, np.tile(entries, len(members)))
    return pa.record_batch(
        {"member": members, "own": np.full(len(members), block), "sets": sets}
    )


def test_large_set_overlaps_are_counted_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(similarity, "_UNPACKED_LISTS", 5_000)
    n = 100_000
    batches = (
        make_set_batch(block, set_codes, members, n)
        for members in np.split(np.arange(n), 20)
        for block, set_codes in enumerate([range(1), range(1, 21)])
    )
    tracemalloc.start()
    try:
        overlap_batches = list(
            similarity._count_tile_overlaps(batches, (0, 1), True, k=2, min_common=3)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    actual = sorted(
        tuple(row.values()) for batch in overlap_batches for row in batch.to_pylist()
    )
    assert actual == [(0, 1, n), (0, 2, n), *((code, 0, n) for code in range(1, 21))]
    assert peak_bytes < 60e6
