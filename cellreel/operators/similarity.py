"""Exact top-k Jaccard similarity search over sets.

Overlaps (intersection sizes) are computed as a tiled sparse matrix product. Sets are hash
partitioned into blocks, and the task for a pair of blocks receives each member's two posting lists.
It encodes the lists as they arrive, counts pairs in bounded batches, and returns only the top k
neighbors per set.

Two kinds of skew are handled separately, without approximation:

* A member of very many sets (a hub) is excluded from the product and stored as one bit in each
  set's bitmask. Among sets with the same mask, only the smallest few can reach the top k on hubs
  alone.
* Very large sets go into separate blocks. Their tiles are partitioned by member, and the partial
  counts are summed afterwards.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from cellreel.operators.blocks import top_k_indices, coalesce_batches
from cellreel.operators.joins import fits_broadcast, lookup_join, split_hot_keys
from cellreel.operators.ranking import top_k_per_group
from cellreel.session import rows_per_task, tasks_for
from cellreel.workspace import create_local_df, materialize

HUB_DEGREE = 1_000
# There are 2 ** MAX_HUBS possible masks. Hubs beyond this limit are treated as regular members.
MAX_HUBS = 12
# Posting list entries are stored as raw integers, so a task can hold more entries than rows.
_ENTRIES_PER_ROW = 4
_PAIRS_IN_MEMORY = 250_000
_UNPACKED_LISTS = 50_000


def most_similar_sets(memberships: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return the ``k`` nearest neighbors of each set by Jaccard similarity.

    Takes (set_id, member) rows and returns (set_id, rank, other_id, n_common, similarity) rows.
    Neighbors must share at least ``min_common`` members, and ties go to the lower id. Duplicate
    rows and rows containing a null are ignored.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    memberships = materialize(
        memberships.select("set_id", "member").dropna(), "memberships"
    )
    members = materialize(_sets_by_member(memberships), "members")
    hubs, n_pairs = _find_hubs(_explode_memberships(members))
    sets = materialize(
        _summarize_sets(_explode_memberships(members), hubs, min_common), "sets"
    )

    non_hub_members = members.where(~col("member").isin(hubs))
    overlaps = _count_overlaps(non_hub_members, sets, n_pairs, k, min_common)
    if len(hubs) >= min_common:
        overlaps = overlaps.unionByName(_hub_only_candidates(sets, k, min_common))
    pairs = overlaps.groupBy("code", "other_code").agg(F.sum("n").alias("n"))

    left_sets = sets.select("code", "set_id", "size", "mask")
    right_sets = left_sets.toDF("other_code", "other_id", "other_size", "other_mask")
    scored = (
        lookup_join(
            pairs.join(left_sets, "code"), right_sets, ["other_code"], costly_rows=True
        )
        .withColumn("n_common", expr("n + bit_count(mask & other_mask)"))
        .withColumn("similarity", expr("n_common / (size + other_size - n_common)"))
        .where(col("n_common") >= min_common)
    )
    top_k = top_k_per_group(scored, ["set_id"], [desc("similarity"), "other_code"], k)
    return top_k.select("set_id", "rank", "other_id", "n_common", "similarity")


def _sets_by_member(memberships: DataFrame) -> DataFrame:
    """Build an inverted index from each member to its distinct ``set_ids``.

    ``busy`` flags members whose work must be spread across tasks. Each member gets one row, except
    hot keys too large for a single task, which get one row per set.
    """
    regular, hot = split_hot_keys(memberships, ["member"])
    grouped = regular.groupBy("member").agg(collect_set("set_id").alias("set_ids"))
    hot_rows = hot.distinct().selectExpr(
        "member", "array(set_id) as set_ids", "true as busy"
    )
    return grouped.withColumn("busy", F.size("set_ids") > HUB_DEGREE).unionByName(
        hot_rows
    )


def _explode_memberships(members: DataFrame) -> DataFrame:
    return members.select("member", explode("set_ids").alias("set_id"))


def _find_hubs(memberships: DataFrame) -> tuple[list, int]:
    """Return the hubs and the number of set pairs generated by the remaining members."""
    degrees = materialize(memberships.groupBy("member").count(), "degrees")
    candidates = degrees.where(col("count") > HUB_DEGREE).orderBy(
        desc("count"), "member"
    )
    hubs = [row.member for row in candidates.take(MAX_HUBS)]
    non_hubs = degrees.where(~col("member").isin(hubs))
    [(n_pairs,)] = non_hubs.selectExpr("coalesce(sum(pow(count, 2)), 0)").collect()
    return hubs, int(n_pairs)


def _summarize_sets(memberships: DataFrame, hubs: list, min_common: int) -> DataFrame:
    """Compute each set's size, hub bitmask and ``code``, a surrogate key that preserves id order.

    Sets with fewer than ``min_common`` members are dropped.
    """
    hub_bit = lit(0)
    for idx, hub in enumerate(hubs):
        hub_bit = when(col("member") == hub, 1 << idx).otherwise(hub_bit)
    size = count("*").alias("size")
    mask = bit_or(hub_bit).alias("mask")
    sets = memberships.groupBy("set_id").agg(size, mask)
    sorted_sets = sets.where(col("size") >= min_common).orderBy("set_id")
    return sorted_sets.withColumn("code", monotonically_increasing_id())


def _tiling(sets: DataFrame, n_pairs: int) -> tuple[Column, Column]:
    """Return expressions for a set's ``block`` and a tile's partition count, ``parts``.

    Each tile partition is sized to fit in one task. Blocks of large sets have negative ids.
    """
    spark = sets.sparkSession
    max_rows = rows_per_task(spark)
    max_entries = max_rows * _ENTRIES_PER_ROW
    [(n_small_entries, n_large_entries, max_set_size)] = sets.selectExpr(
        f"coalesce(sum(size) filter (where size <= {max_rows}), 1)",
        f"coalesce(sum(size) filter (where size > {max_rows}), 1)",
        "coalesce(max(size), 1)",
    ).collect()
    # A tile's entry count is bounded by both its blocks' memberships and its number of pairs.
    min_blocks = math.ceil(
        min(n_small_entries / max_entries, math.sqrt(n_pairs / max_entries))
    )
    n_small_blocks = max(
        min_blocks, math.isqrt(2 * spark.sparkContext.defaultParallelism)
    )
    n_large_parts = math.ceil(max_set_size / max_rows)
    n_large_blocks = math.ceil(n_large_entries / (max_entries * n_large_parts))

    small_block = pmod(F.hash("code"), lit(n_small_blocks))
    large_block = -1 - pmod(F.hash("code"), lit(n_large_blocks))
    block = when(col("size") > max_rows, large_block).otherwise(small_block)
    n_parts = (
        when(col("other_block") < 0, n_large_parts)
        .when(
            col("block") < 0, math.ceil(n_small_entries / n_small_blocks / max_entries)
        )
        .otherwise(1)
    )
    return block.alias("block"), n_parts.alias("parts")


def _count_overlaps(
    members: DataFrame, sets: DataFrame, n_pairs: int, k: int, min_common: int
) -> DataFrame:
    """Return partial counts (code, other_code, n) that sum to each top-k candidate's overlap."""
    block, n_parts = _tiling(sets, n_pairs)
    # Posting lists are flat arrays with two integers per set: its code, then packed size and mask.
    entry = array("code", shiftleft("size", MAX_HUBS) + col("mask")).alias("entry")
    entries = sets.select("set_id", entry, block)
    n_tasks = tasks_for(sets.sparkSession, n_pairs // _ENTRIES_PER_ROW)
    regular_lists = _lists_in_one_task(members.where("not busy"), entries, n_tasks)
    skewed_lists = _lists_across_tasks(members.where("busy"), entries, n_tasks)
    replicated = regular_lists.unionByName(skewed_lists).withColumn(
        "partner", explode("blocks")
    )
    tile_keys = ["block", "other_block", "parts", "part"]
    tiled_lists = (
        replicated.where("block != partner or size(sets) > 2")
        .withColumnRenamed("block", "own")
        .selectExpr(
            "*", "least(own, partner) as block", "greatest(own, partner) as other_block"
        )
        .select("*", n_parts)
        .withColumn("part", pmod(xxhash64("member"), "parts"))
        .select(*tile_keys, "member", "own", "sets")
    )

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, other_block, n_parts, _ = (value.as_py() for value in key)
        return _count_tile_overlaps(
            batches, (block, other_block), n_parts == 1, k, min_common
        )

    tiles = tiled_lists.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
    return tiles.applyInArrow(count_tile, "code bigint, other_code bigint, n bigint")


def _lists_in_one_task(
    members: DataFrame, entries: DataFrame, n_tasks: int
) -> DataFrame:
    """Build a posting list per (member, block), partitioned by member.

    Each row holds the member's ``sets`` in one ``block`` and all the ``blocks`` it appears in.
    """
    if fits_broadcast(entries):
        # A broadcast join preserves partitioning, so shuffle before exploding to move fewer rows.
        partitioned = members.repartition(n_tasks, "member")
        joined = lookup_join(_explode_memberships(partitioned), entries, ["set_id"])
    else:
        joined = lookup_join(_explode_memberships(members), entries, ["set_id"])
        joined = joined.repartition(n_tasks, "member")
    blocks = collect_list("block").over(Window.partitionBy("member"))
    return _lists_by_block(joined).withColumn("blocks", blocks)


def _lists_across_tasks(
    members: DataFrame, entries: DataFrame, n_tasks: int
) -> DataFrame:
    """Build the same rows as :func:`_lists_in_one_task`, partitioned by (member, block).

    This keeps a single task from generating all the list pairs of a skewed member.
    """
    joined = lookup_join(_explode_memberships(members), entries, ["set_id"])
    posting_lists = materialize(_lists_by_block(joined), "lists")
    blocks = posting_lists.groupBy("member").agg(collect_list("block").alias("blocks"))
    with_blocks = lookup_join(posting_lists, materialize(blocks, "blocks"), ["member"])
    return with_blocks.repartition(n_tasks, "member", "block")


def _lists_by_block(joined: DataFrame) -> DataFrame:
    return joined.groupBy("member", "block").agg(
        flatten(collect_list("entry")).alias("sets")
    )


class _PostingLists(NamedTuple):
    """One block's posting lists in a tile, stored as concatenated ``sets`` and list ``lengths``.

    ``by_member`` holds the indices that sort the lists by member. Both sides of a tile have the
    same members.
    """

    sets: np.ndarray
    lengths: np.ndarray
    by_member: np.ndarray


def _count_tile_overlaps(
    batches: Iterable[pa.RecordBatch],
    blocks: tuple[int, int],
    is_full_tile: bool,
    k: int,
    min_common: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each set's top ``k`` overlaps for a full tile, or all overlaps for a partial tile."""
    (codes, packed_size_masks), posting_lists = _pack_tile(batches, blocks)
    sizes, masks = np.divmod(packed_size_masks, 1 << MAX_HUBS)

    def count_common(overlaps: np.ndarray) -> np.ndarray:
        a, b, counts = overlaps
        return counts + np.bitwise_count(masks[a] & masks[b])

    def select_top_k(candidates: list[np.ndarray]) -> np.ndarray:
        overlaps = np.hstack(candidates)
        a, b, n_common = *overlaps[:2], count_common(overlaps)
        return overlaps[
            :,
            top_k_indices(
                a, [-n_common / (sizes[a] + sizes[b] - n_common), codes[b]], k
            ),
        ]

    def to_record_batch(overlaps: np.ndarray) -> pa.RecordBatch:
        a, b, counts = overlaps
        return pa.record_batch({"code": codes[a], "other_code": codes[b], "n": counts})

    candidates, n_unranked = [np.empty((3, 0), dtype=np.int64)], 0
    for overlaps in _count_list_overlaps(
        *(posting_lists[block] for block in blocks), len(codes)
    ):
        if not is_full_tile:
            yield from map(to_record_batch, (overlaps, overlaps[[1, 0, 2]]))
            continue
        overlaps = overlaps[:, count_common(overlaps) >= min_common]
        candidates += [overlaps, overlaps[[1, 0, 2]]]
        n_unranked += 2 * overlaps.shape[1]
        if n_unranked > _PAIRS_IN_MEMORY:
            candidates, n_unranked = [select_top_k(candidates)], 0
    yield to_record_batch(select_top_k(candidates))


def _pack_tile(
    batches: Iterable[pa.RecordBatch], blocks: tuple[int, int]
) -> tuple[np.ndarray, dict[int, _PostingLists]]:
    """Dictionary-encode a tile into its distinct entries and per-block lists of 32-bit indices."""
    dictionary = np.empty((2, 0), dtype=np.int64)
    chunks = {block: [] for block in blocks}
    for table in coalesce_batches(batches, _UNPACKED_LISTS):
        for block in chunks:
            block_rows = table.select(["member", "sets"]).filter(
                pc.equal(table["own"], block)
            )
            posting_lists = block_rows["sets"].combine_chunks()
            entries = np.hstack(
                [dictionary, posting_lists.flatten().to_numpy().reshape(-1, 2).T]
            )
            # Indices are assigned in order of first appearance, so existing codes keep theirs.
            encoded = pa.array(entries[0]).dictionary_encode()
            indices = encoded.indices.to_numpy()
            sets = indices[dictionary.shape[1] :].copy()
            dictionary = np.empty((2, len(encoded.dictionary)), dtype=np.int64)
            dictionary[:, indices] = entries
            lengths = posting_lists.value_lengths().to_numpy() // 2
            chunks[block].append((sets, lengths, block_rows["member"].combine_chunks()))

    def concat_chunks(block: int) -> _PostingLists:
        sets, lengths, members = zip(*chunks.pop(block))
        by_member = (
            pc.sort_indices(pa.chunked_array(members)).to_numpy().astype(np.int32)
        )
        return _PostingLists(np.concatenate(sets), np.concatenate(lengths), by_member)

    return dictionary, {block: concat_chunks(block) for block in list(chunks)}


def _count_list_overlaps(
    left: _PostingLists, right: _PostingLists, n_sets: int
) -> Iterator[np.ndarray]:
    """Yield batches of (a, b, count), emitting each pair of overlapping sets exactly once."""
    carryover = np.empty((2, 0), dtype=np.int64)
    for a, b in _iter_list_pairs(left, right):
        selector = a < b if left is right else slice(None)
        keys, counts = np.unique(
            a[selector] * np.int64(n_sets) + b[selector], return_counts=True
        )
        keys, counts = np.hstack([carryover, [keys, counts]])
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        totals = np.array(
            [keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
        )
        # Carry over the last set's counts, since its pairs may continue in the next batch.
        split_idx = np.searchsorted(totals[0], int(a[-1]) * n_sets)
        (keys, counts), carryover = np.hsplit(totals, [split_idx])
        yield np.array([*np.divmod(keys, n_sets), counts])
    yield np.array([*np.divmod(carryover[0], n_sets), carryover[1]])


def _iter_list_pairs(
    left: _PostingLists, right: _PostingLists
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cross join each member's left and right lists, in bounded batches sorted by left set."""
    right_list_ids = np.empty_like(right.by_member)
    right_list_ids[left.by_member] = right.by_member
    right_list_ids = right_list_ids.repeat(left.lengths)
    right_ends = np.cumsum(right.lengths)
    order = np.argsort(left.sets)
    for start in range(0, len(order), _PAIRS_IN_MEMORY):
        entries = order[start : start + _PAIRS_IN_MEMORY]
        batch_ids = (
            np.cumsum(right.lengths[right_list_ids[entries]]) // _PAIRS_IN_MEMORY
        )
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            repeats = right.lengths[right_list_ids[batch]]
            offsets = right_ends[right_list_ids[batch]] - np.cumsum(repeats)
            right_indices = offsets.repeat(repeats) + np.arange(repeats.sum())
            yield left.sets[batch].repeat(repeats), right.sets[right_indices]


def _hub_only_candidates(sets: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return the pairs that could reach the top k on shared hubs alone, with ``n`` set to zero.

    For a fixed number of shared hubs, similarity decreases with the neighbor's size. Only the k + 1
    smallest sets per mask are therefore collected, at most (k + 1) * 2 ** MAX_HUBS rows.
    """
    eligible = sets.where(bit_count("mask") >= min_common)
    smallest_sets = top_k_per_group(eligible, ["mask"], ["size", "code"], k + 1)
    sort_keys = [("size", "ascending"), ("code", "ascending")]
    table = smallest_sets.select("mask", "size", "code").toArrow().sort_by(sort_keys)
    masks = table["mask"].to_numpy()
    codes = table["code"].to_numpy()
    neighbors = {}
    for mask in np.unique(masks).tolist():
        n_shared = np.bitwise_count(masks & mask)
        hub_counts = range(min_common, mask.bit_count() + 1)
        neighbors[mask] = np.concatenate(
            [codes[n_shared == n][: k + 1] for n in hub_counts]
        )
    lookup = {
        "mask": pa.array(neighbors, pa.int32()),
        "partners": pa.array(neighbors.values(), pa.list_(pa.int64())),
    }
    joined = eligible.join(
        broadcast(create_local_df(sets.sparkSession, lookup)), "mask"
    )
    candidates = joined.selectExpr("code", "explode(partners) as other_code", "0L as n")
    return candidates.where("code != other_code")
