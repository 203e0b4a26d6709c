"""Sequence packing for tokenized documents using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from the length
histogram, whose size is bounded by the sequence capacity. Spark assigns row numbers to the pieces
of each length, and the row number determines a piece's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, lit, sort_array, struct

from cellreel.llm.tokenization import ID_TYPE
from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import with_running_totals
from cellreel.workspace import materialize


def pack_sequences(tokens: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack ``tokens`` (doc_id, ids) from ``tokenize`` into sequences of up to ``capacity`` tokens.

    Documents that fit in one sequence are not split. Longer ones are split into full sequences and
    a remainder. Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``ids``, ``sequence_id`` and ``offset``. Sequences are numbered from 0 and filled contiguously.

    Pieces of equal length are ordered by a hash of doc_id and start, regardless of partitioning.
    Duplicate rows are packed once per occurrence. Null or empty ``ids`` produce no pieces, empty
    input gives empty output, and other columns are ignored.
    """
    id_bytes = ID_TYPE.itemsize
    with_lengths = tokens.selectExpr(
        "doc_id", "ids", f"length(ids) div {id_bytes} as doc_tokens"
    )
    exploded = with_lengths.where("doc_tokens > 0").selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {capacity})) as start"
    )
    pieces = exploded.selectExpr(
        "monotonically_increasing_id() as piece",
        "doc_id",
        "start",
        f"least(doc_tokens - start, {capacity}) as length",
        "doc_tokens",
        f"substring(ids, int({id_bytes} * start + 1), {id_bytes * capacity}) as ids",
    )
    pieces = materialize(pieces, "pieces")

    histogram = dict(pieces.groupBy("length").count().collect())
    numbered = with_running_totals(
        pieces.selectExpr("piece", "length", "xxhash64(doc_id, start) as draw"),
        ["length"],
        ["draw", "piece"],
        {"number": lit(1)},
    )
    # Broadcast the plan: it has only a few rows per length, regardless of the number of pieces.
    slots = broadcast(_build_slot_table(tokens.sparkSession, histogram, capacity))
    matched = numbered.join(slots, "length").where(
        "number between first_number and last_number"
    )
    assignments = matched.selectExpr(
        "piece",
        "first_sequence + (number - first_number) div per_sequence as sequence_id",
        "first_offset + (number - first_number) % per_sequence * length as offset",
    )
    return lookup_join(pieces, materialize(assignments, "places"), ["piece"]).drop(
        "piece"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids``, ``doc_ids`` and ``offsets``."""
    entries = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(entries.alias("entries"))
        .selectExpr(
            "sequence_id",
            "aggregate(entries.ids, X'', (head, ids) -> concat(head, ids)) as ids",
            "entries.doc_id as doc_ids",
            "entries.offset as offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) and repeat counts that cover ``histogram``.

    Each pattern starts with the longest remaining piece, saving short pieces to fill gaps, and adds
    the pieces that minimize slack. It is repeated as many times as the remaining counts allow.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Backtracking uses
    as few of the later lengths as possible, so those listed first are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if length > capacity:
            continue
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slot_table(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build a lookup table mapping each length's row number ranges to sequences and offsets."""
    columns = "length first_number last_number per_sequence first_sequence first_offset".split()
    rows, n_assigned, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            row_range = (n_assigned[length] + 1, n_assigned[length] + count * repeats)
            rows.append(
                dict(zip(columns, (length, *row_range, count, sequence_id, offset)))
            )
            n_assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    schema = pa.schema((name, pa.int64()) for name in columns)
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
