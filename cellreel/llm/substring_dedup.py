"""Exact substring deduplication across documents, using a distributed suffix sort.

Sorting every suffix would shuffle fifty times the corpus size. Instead, each window of ``length``
bytes is assigned an *anchor*: a position derived from the location of its minimum hash. Identical
windows have the same anchor offset, and about thirteen consecutive windows share one anchor.
Together they form a *snippet*. The algorithm is exact and runs in three stages:

1. Filter out snippets whose anchor bytes occur in no other document.
2. Sort the suffixes at the remaining anchors. Among identical snippets, keep those in the document
   with the lowest doc_id and mark the rest as duplicates.
3. Where adjacent suffixes share the anchor but not the whole snippet, such as at the ends of a
   copied passage, sort and compare the suffixes at the windows within their common prefix.
   This runs locally when a bucket holds all snippets of an anchor. Only the windows of anchors on
   a bucket boundary are shuffled, which also mitigates skew from very frequent anchors.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, flatten, lit

from cellreel.llm.arrays import RaggedArray, sliding_uint64, mix64, is_run_start, runs
from cellreel.llm.exchange import (
    BlockCodec,
    Records,
    choose_bucket_count,
    coalesce_records,
    hash_bucket,
)
from cellreel.llm.suffix_sort import (
    encode_keys,
    decode_doc_ids,
    multikey_quicksort,
    sort_suffixes,
)
from cellreel.llm.words import select_texts
from cellreel.operators.joins import lookup_join
from cellreel.workspace import materialize

# Maximum number of windows processed per chunk, regardless of text length.
_STRIDE = 1 << 16
_STRIDE_MASK = np.uint64(2**20 - 1)

# Anchors are bucketed by the full hash. Bucket size is bounded, so 32 bits suffice within a bucket.
# Hash collisions only add false candidates, which the byte comparison later rejects.
_ANCHORS = BlockCodec(
    hash=np.uint32, doc_id=np.int64, start=np.int32, size=np.uint16, shared=bool
)
# ``settled`` marks a confirmed duplicate span. Other spans are candidates that still need comparing.
_SPANS = BlockCodec(doc_id=np.int64, start=np.int32, size=np.uint16, settled=bool)
_SPAN_LISTS = "doc_id long, settled boolean, spans array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a lower doc_id.

    Texts are treated as UTF-8 bytes and matched against the original input. For each row, returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end exclusive) and the
    ``kept`` bytes. A span may split a character, so ``kept`` may not be valid UTF-8.

    Null texts are treated as empty. Texts shorter than ``length`` are unchanged, and long texts are
    not truncated. Repeats within a document are preserved, and duplicate rows count as one document.
    Rows with a null id are kept but never matched. Empty input produces empty output, and other
    columns are ignored.
    """
    if not 8 <= length <= 10_000:
        raise ValueError("length must be from 8 to 10000")
    texts = select_texts(docs).selectExpr("doc_id", "binary(text) as text")
    spans = materialize(
        _DuplicateSpanSearch(texts.where("doc_id is not null"), length).spans(),
        "removed-spans",
    )
    with_spans = lookup_join(texts, spans, ["doc_id"], "left")
    with_spans = with_spans.withColumn("spans", expr("coalesce(spans, array())"))
    gaps_sql = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(text)),
                       (start, end) -> string(substring(text, start + 1, end - start)))"""
    kept_sql = f"binary(array_join({gaps_sql}, '')) as kept"
    return with_spans.selectExpr(
        "doc_id", "bigint(length(text)) as n_bytes", "spans", kept_sql
    )


class _DuplicateSpanSearch:
    """Runs the three-stage search for duplicate spans on a corpus."""

    def __init__(self, texts: DataFrame, length: int):
        self._texts, self._length = texts, length
        [(n_bytes,)] = texts.selectExpr("coalesce(sum(length(text)), 0)").collect()
        self._n_buckets = choose_bucket_count(
            texts.sparkSession, n_bytes / _windows_per_snippet(length)
        )

    def spans(self) -> DataFrame:
        """Return (doc_id, spans) for each document that has spans to remove."""
        candidates = self._passages(self._shared_anchors())
        snippet_spans = materialize(self._compare_snippets(candidates), "snippet-spans")
        window_spans = self._compare_windows(
            self._passages(snippet_spans.where("not settled"))
        )
        spans_by_doc = (
            snippet_spans.where("settled").union(window_spans).groupBy("doc_id")
        )

        def merge_span_lists(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start, end = (
                    field.to_numpy() for field in batch["spans"].flatten().flatten()
                )
                doc_id = np.repeat(
                    batch["doc_id"].to_numpy(), batch["spans"].value_lengths()
                )
                spans = Records(
                    doc_id=doc_id, start=start, size=end - start, settled=end > 0
                )
                yield from _merge_spans(spans).to_batches()

        span_lists = spans_by_doc.agg(flatten(collect_list("spans")).alias("spans"))
        return span_lists.mapInArrow(merge_span_lists, _SPAN_LISTS).drop("settled")

    def _shared_anchors(self) -> DataFrame:
        length, n_buckets = self._length, self._n_buckets

        def partition_anchors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            snippets = (
                _extract_snippets(*chunk, length)
                for chunk in _iter_window_chunks(batches, length)
            )
            for anchors in coalesce_records(snippets):
                # Once an anchor is known to be shared, only one of its records needs to reach its
                # hash bucket. Salt the rest so that a hot key cannot overload a single bucket.
                anchors.shared = np.zeros(len(anchors), dtype=bool)
                anchors.shared, is_first = _find_shared_anchors(anchors)
                salt = mix64(anchors.doc_id + anchors.start) * (
                    anchors.shared & ~is_first
                )
                yield from _ANCHORS.pack(
                    anchors, hash_bucket(anchors.hash + salt, n_buckets)
                ).to_batches()

        def filter_shared(blocks: pa.Table) -> pa.Table:
            anchors = _ANCHORS.unpack(blocks)
            anchors.settled = np.zeros(len(anchors), dtype=bool)
            return _pack_spans_by_document(
                anchors[_find_shared_anchors(anchors)[0]], n_buckets
            )

        full_texts = self._texts.withColumn("offset", lit(0))
        buckets = full_texts.mapInArrow(partition_anchors, _ANCHORS.schema).groupBy(
            "bucket"
        )
        return _aggregate_spans(buckets.applyInArrow(filter_shared, _SPANS.schema))

    def _passages(self, span_lists: DataFrame) -> DataFrame:
        """Return a (doc_id, offset, text) row for each span."""
        spans = materialize(span_lists.drop("settled"), "spans")
        passage_sql = "struct(s.start as offset, substring(text, s.start + 1, s.end - s.start) as text)"
        passages = lookup_join(self._texts, spans, ["doc_id"]).selectExpr(
            "doc_id", f"inline(transform(spans, s -> {passage_sql}))"
        )
        return materialize(passages, "passages")

    def _n_windows(self, passages: DataFrame) -> int:
        n_windows_sql = f"greatest(length(text) - {self._length - 1}, 0)"
        return passages.selectExpr(f"coalesce(sum({n_windows_sql}), 0)").first()[0]

    def _compare_snippets(self, passages: DataFrame) -> DataFrame:
        length, n_buckets = self._length, self._n_buckets
        max_anchor_offset = length - _anchor_bytes(length)

        def extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
            """Key each snippet by its bytes from the anchor on, those before it, and both lengths."""
            for data, windows in _iter_window_chunks(batches, length):
                snippets = _extract_snippets(data, windows, length)
                counts = np.column_stack(
                    [snippets.size - snippets.before, snippets.before]
                )
                after = _gather_bytes(
                    data, snippets.place + snippets.before, counts[:, 0], length
                )
                before = _gather_bytes(
                    data, snippets.place, counts[:, 1], max_anchor_offset
                )
                key_bytes = np.hstack(
                    [after, before, counts.astype(np.uint16).view(np.uint8)]
                )
                yield Records(
                    key=encode_keys(key_bytes, snippets.doc_id), start=snippets.start
                )

        def compare_bucket(snippets: Records) -> pa.Table:
            snippets.doc_id, snippets.settled, is_first = _flag_duplicates(snippets.key)
            key_bytes = snippets.key.view(np.uint8)
            n_after, n_before = (
                key_bytes[:, length + max_anchor_offset :][:, :4]
                .copy()
                .view(np.uint16)
                .T
            )
            # A window cannot match past the longest common prefix (LCP) with a different suffix.
            lcp = _longest_common_prefixes(key_bytes[is_first, :length])[
                np.cumsum(is_first) - 1
            ]
            snippets.size = n_before + np.where(
                snippets.settled, n_after, np.minimum(n_after, lcp)
            )
            snippets.before = n_before.astype(np.int32)
            is_valid = (snippets.size >= length) & (snippets.start >= 0)
            is_local = (
                is_valid
                & ~snippets.settled
                & ~_at_bucket_boundary(snippets.key, length)
            )
            duplicates = _repeated_windows(snippets, np.flatnonzero(is_local), length)
            del snippets.key, snippets.before
            return _pack_spans_by_document(
                Records.concat([snippets[is_valid & ~is_local], duplicates]), n_buckets
            )

        n_snippets = int(self._n_windows(passages) / _windows_per_snippet(length))
        n_bytes = length + max_anchor_offset + 4
        spans = sort_suffixes(
            passages,
            extract_suffixes,
            n_snippets,
            n_bytes,
            compare_bucket,
            _SPANS.schema,
        )
        return _aggregate_spans(spans)

    def _compare_windows(self, passages: DataFrame) -> DataFrame:
        length, n_buckets = self._length, self._n_buckets

        def extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
            for data, windows in _iter_window_chunks(batches, length):
                key_bytes = sliding_window_view(data, length)[windows.place]
                yield Records(
                    key=encode_keys(key_bytes, windows.doc_id), start=windows.start
                )

        def compare_bucket(windows: Records) -> pa.Table:
            windows.doc_id, windows.settled, _ = _flag_duplicates(windows.key)
            windows.size = np.full(len(windows), length)
            return _pack_spans_by_document(windows[windows.settled], n_buckets)

        n_windows = self._n_windows(passages)
        spans = sort_suffixes(
            passages, extract_suffixes, n_windows, length, compare_bucket, _SPANS.schema
        )
        return _aggregate_spans(spans)


def _anchor_bytes(length: int) -> int:
    """Return the anchor size: about two thirds of a window, aligned to 64-bit key words."""
    return max(8, length // 12 * 8)


def _n_anchor_positions(length: int) -> int:
    return length - _anchor_bytes(length) + 1


def _n_seed_positions(length: int) -> int:
    """Return the largest multiple of the anchor position count that allows seeds of 8+ bytes."""
    return (length - 7) // _n_anchor_positions(length) * _n_anchor_positions(length)


def _windows_per_snippet(length: int) -> float:
    return (_n_seed_positions(length) + 1) / (
        _n_seed_positions(length) / _n_anchor_positions(length) + 1
    )


def _iter_window_chunks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[np.ndarray, Records]]:
    """Yield byte chunks with the ``place``, doc_id and ``start`` of each window that fits in a text."""
    for batch in batches:
        texts = RaggedArray.from_arrow(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        offsets = batch["offset"].to_numpy()
        n_positions = len(texts.values) - length + 1
        for chunk_start in range(0, n_positions, _STRIDE):
            positions = np.arange(chunk_start, min(chunk_start + _STRIDE, n_positions))
            low, high = np.searchsorted(texts.bounds, positions[[0, -1]], "right")
            bounds = texts.bounds[low - 1 : high + 1]
            rows = RaggedArray(
                positions,
                bounds.clip(chunk_start, chunk_start + len(positions)) - chunk_start,
            )
            rows = rows.where(positions + length <= rows.spread(bounds[1:]))
            windows = Records(
                place=rows.values - chunk_start,
                doc_id=rows.spread(doc_ids[low - 1 : high]),
                start=rows.values + rows.spread(offsets[low - 1 : high] - bounds[:-1]),
            )
            yield texts.values[
                chunk_start : chunk_start + len(positions) + length - 1
            ], windows


def _extract_snippets(data: np.ndarray, windows: Records, length: int) -> Records:
    """Return each snippet's first window, ``size``, anchor ``hash`` and anchor offset (``before``).

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the offset of the window's short
    *seed* with the minimum hash, modulo the number of anchor positions. A seed stays in the window
    longer than an anchor does, so the anchor changes less often than if chosen by its own hash.
    """
    word_hashes = mix64(sliding_uint64(data))
    n_seeds = _n_seed_positions(length)
    seed_hashes = _hash_windows(word_hashes, length - n_seeds + 1)

    # Pack the position into the low bits so that a sliding minimum picks the leftmost minimum hash.
    minima = seed_hashes & ~_STRIDE_MASK | np.arange(len(seed_hashes), dtype=np.uint64)
    width = 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    seed_offsets = (minima[windows.place] & _STRIDE_MASK).view(np.int64) - windows.place
    anchor_offsets = np.arange(n_seeds) % _n_anchor_positions(length)
    anchors = runs(windows.place + anchor_offsets[seed_offsets])
    first_windows = windows[anchors.bounds[:-1]]
    anchor_positions = anchors.values[anchors.bounds[:-1]]
    size = anchors.sizes + length - 1
    n_before = anchor_positions - first_windows.place
    hashes = _hash_windows(word_hashes, _anchor_bytes(length), anchor_positions)
    return Records(**vars(first_windows), size=size, before=n_before, hash=hashes)


def _hash_windows(
    word_hashes: np.ndarray, n_bytes: int, positions: np.ndarray | slice = np.s_[:]
) -> np.ndarray:
    """Hash the ``n_bytes`` starting at each position by combining precomputed 8-byte hashes."""
    hashes = word_hashes[n_bytes - 8 : len(word_hashes) - 7][positions].copy()
    for offset in range(0, n_bytes - 8, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset:][: len(word_hashes) - n_bytes + 1][positions]
    return hashes


def _gather_bytes(
    data: np.ndarray, positions: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Gather ``counts`` bytes starting at each position, zero-padded to ``width``."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[positions]
    return rows * (np.arange(width, dtype=np.int16) < counts.astype(np.int16)[:, None])


def _find_shared_anchors(anchors: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: anchors whose hash occurs in multiple documents, and one record per hash."""
    order = np.argsort(anchors.hash)
    groups = runs(anchors.hash[order])
    doc_ids = anchors.doc_id[order]
    is_other_doc = doc_ids != groups.spread(doc_ids[groups.bounds[:-1]])
    is_shared, is_first = np.zeros((2, len(order)), dtype=bool)
    is_shared[order] = groups.spread(
        groups.sum(is_other_doc | anchors.shared[order]) > 0
    )
    is_first[order[groups.bounds[:-1]]] = True
    return is_shared, is_first


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted keys, return doc ids and masks for cross-document duplicates and first occurrences."""
    doc_ids = decode_doc_ids(keys)
    is_first = is_run_start(*keys.view(np.uint64).T[:-1])
    return doc_ids, doc_ids != doc_ids[is_first][np.cumsum(is_first) - 1], is_first


def _at_bucket_boundary(keys: np.ndarray, length: int) -> np.ndarray:
    """Flag sorted snippets with the bucket's first or last anchor, which other buckets may share."""
    anchors = keys[:, : _anchor_bytes(length) // 8]
    return (anchors == anchors[0]).all(axis=1) | (anchors == anchors[-1]).all(axis=1)


def _repeated_windows(snippets: Records, indices: np.ndarray, length: int) -> Records:
    """Among the snippets at ``indices``, return settled spans of windows seen in a lower doc_id."""
    key_bytes = snippets.key.view(np.uint8)
    max_anchor_offset = length - _anchor_bytes(length)
    n_before = snippets.before[indices]
    n_windows = snippets.size[indices] - length + 1
    is_duplicate = np.zeros((len(indices), max_anchor_offset + 1), dtype=bool)

    # Identical windows have the same anchor offset, so each offset can be sorted independently.
    for offset in range(max_anchor_offset + 1):
        selected = np.flatnonzero(
            (offset <= n_before) & (n_before - offset < n_windows)
        )
        window_indices = n_before[selected] - offset
        rows = indices[selected]
        prefixes = sliding_window_view(key_bytes[:, length:], offset, axis=1)[
            rows, window_indices
        ]
        keys = encode_keys(
            np.hstack([prefixes, key_bytes[rows, : length - offset]]),
            snippets.doc_id[rows],
        )
        order = multikey_quicksort(keys)
        is_duplicate[selected[order], window_indices[order]] = _flag_duplicates(
            keys[order]
        )[1]

    selected, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
    rows = indices[selected[::2]]
    run_starts = edges[::2]
    run_ends = edges[1::2]
    return Records(
        doc_id=snippets.doc_id[rows],
        start=snippets.start[rows] + run_starts,
        size=run_ends - run_starts + length - 1,
        settled=np.ones(len(rows), dtype=bool),
    )


def _longest_common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Return each sorted row's maximum LCP length with a neighbor. The last row gets the full width."""
    next_lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.maximum(np.append(0, next_lcp), np.append(next_lcp, rows.shape[1]))


def _pack_spans_by_document(spans: Records, n_buckets: int) -> pa.Table:
    return _SPANS.pack(spans, hash_bucket(spans.doc_id, n_buckets))


def _aggregate_spans(blocks: DataFrame) -> DataFrame:
    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_spans(_SPANS.unpack(bucket))

    return blocks.groupBy("bucket").applyInArrow(merge_bucket, _SPAN_LISTS)


def _merge_spans(spans: Records) -> pa.Table:
    """Merge overlapping and adjacent spans into one sorted list per (doc_id, settled)."""
    doc_ids, doc_indices = np.unique(spans.doc_id, return_inverse=True)
    starts = (2 * doc_indices + spans.settled) << 32 | spans.start
    # With starts and ends sorted separately, gaps are exactly where a start exceeds the previous end.
    starts, ends = np.sort(starts), np.sort(starts + spans.size)
    is_new_span = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    groups = runs(starts >> 32)
    group_keys = groups.values[groups.bounds[:-1]]
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    merged = RaggedArray(
        pa.StructArray.from_arrays(fields, ["start", "end"]), groups.bounds
    ).to_lists()
    return pa.table(
        {
            "doc_id": doc_ids[group_keys >> 1],
            "settled": group_keys % 2 == 1,
            "spans": merged,
        }
    )
