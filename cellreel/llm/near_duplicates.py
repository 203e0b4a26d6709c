"""Near-duplicate detection using a size-aware Jaccard similarity join (Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two distinct but similar sets share two shingles in
their prefixes. Small sets are indexed by every pair of prefix shingles and matched to other small
sets on that pair. Large sets would generate too many pairs, so they probe the inverted index by
single shingle and count the matches per candidate. The size threshold between small and large sets
is chosen to minimize estimated cost. Every candidate pair is verified against the full sets.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least, lit

from cellreel.llm.arrays import RaggedArray, mix64, concat_ranges
from cellreel.llm.exchange import Records
from cellreel.llm.inverted_lists import (
    InvertedIndex,
    max_partner_size,
    min_overlap,
    prefix_lengths,
    required_matches,
)
from cellreel.llm.token_sets import (
    TOKEN_BITS,
    count_tokens,
    fingerprints,
    estimate_frequencies,
    rarest_token_prefixes,
    token_sets,
    with_token_sets,
)
from cellreel.llm.words import select_texts_with_id, map_texts
from cellreel.operators.components import connected_components, relabel
from cellreel.operators.joins import lookup_join
from cellreel.workspace import materialize

SUBSET_SIZE = 2
# Shuffling and sorting one posting costs about as much as scanning this many posting list entries.
POSTING_COST = 20
# Larger sets have thousands of subsets, so enumerating them is never worthwhile.
MAX_SIZE_THRESHOLD = 256


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    slot_bits: int = 22,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's min doc_id).

    Each document is represented as a set of ``width``-word shingles, with A-Z lowercased. A shorter
    text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``percent`` percent, and groups are the connected components of those matches. ``boundary``
    overrides the maximum size of a small set, and ``slot_bits`` sizes the shingle count table.
    Neither affects the result.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Duplicate rows are treated as one document and each receive its result. Rows with a
    null id are dropped, empty input gives empty output, and other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be from 51 to 100")
    texts = select_texts_with_id(docs)
    counts = count_tokens(texts, width, slot_bits)
    sets = materialize(_set_signatures(texts, counts, width, percent), "shingle-sets")

    # Deduplicate identical shingle sets: only the lowest doc_id enters the similarity join.
    key_cols = ["print_a", "print_b"]
    aggs = ("min(doc_id) as first_id", "count(*) as n")
    duplicates = (
        sets.where("size > 0").groupBy(*key_cols).agg(*map(expr, aggs)).where("n > 1")
    )
    sets = lookup_join(
        sets, materialize(duplicates.drop("n"), "repeated-sets"), key_cols, "left"
    )
    sets = sets.withColumn("node", coalesce("first_id", "doc_id"))
    representatives = sets.where("size > 0 and doc_id = node").withColumnRenamed(
        "doc_id", "id"
    )

    costs = _costs_by_size(representatives)
    boundary = choose_size_threshold(costs, percent) if boundary is None else boundary
    index = InvertedIndex(
        representatives.select("id", "size", "prefix"),
        lambda batch: _build_postings(batch, counts.value, percent, boundary),
        _count_postings(costs, percent, boundary),
        lambda ids: with_token_sets(
            lookup_join(texts.toDF("id", "text"), ids, ["id"]), width
        ),
        percent,
    )
    groups = _label_components(index)
    return lookup_join(
        sets.select("doc_id", "size", "node"), groups, ["node"], "left"
    ).selectExpr(
        "doc_id", "size as n_shingles", "coalesce(least_id, node) as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the lowest doc_id.

    All columns are preserved. Rows with a null id or no words match nothing and are retained.
    """
    groups = group_near_duplicates(docs, width, percent).groupBy("doc_id")
    stats = groups.agg(
        expr("min(component_id) = doc_id as is_first"), count("*").alias("n")
    )
    duplicates = materialize(stats.where("n > 1 or not is_first"), "surplus")
    unique_docs = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.where("is_first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    deduped = lookup_join(docs, repeated_ids, ["doc_id"], "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return unique_docs.union(deduped)


def choose_size_threshold(costs: Records, percent: int) -> int:
    """Return the size threshold that minimizes the estimated shuffle and scan cost."""

    def estimate_cost(boundary: int) -> float:
        scan_cost = np.where(
            costs.size <= boundary, costs.subset_scan, costs.shingle_scan
        ).sum()
        return POSTING_COST * _count_postings(costs, percent, boundary) + scan_cost

    return min(range(MAX_SIZE_THRESHOLD + 1), key=estimate_cost)


def _set_signatures(
    texts: DataFrame, counts: Broadcast, width: int, percent: int
) -> DataFrame:
    """Compute each set's size, fingerprint, prefix and scan cost under both indexing strategies."""

    def compute_signatures(chunk: pa.Array) -> dict:
        sets = token_sets(chunk, width)
        min_matches = required_matches(sets.sizes, percent, SUBSET_SIZE)
        prefix = rarest_token_prefixes(
            sets, counts.value, prefix_lengths(sets.sizes, percent, min_matches)
        )
        frequency = estimate_frequencies(prefix.values, counts.value).astype(float)
        # Equally frequent shingles tend to come from the same passage and co-occur, so estimate a
        # pair's frequency as that of its rarer shingle times the ratio of the two frequencies.
        cumsum_sq = np.append(0, np.cumsum(frequency**2))
        rarer_sum_sq = cumsum_sq[:-1] - prefix.spread(cumsum_sq[prefix.bounds[:-1]])
        return fingerprints(sets) | {
            "size": sets.sizes,
            "prefix": prefix.to_binary(),
            "n_prefix": prefix.sizes,
            "shingle_scan": prefix.sum(frequency),
            "subset_scan": prefix.sum(rarer_sum_sq / np.maximum(frequency, 1)),
        }

    columns = """print_a long, print_b long, size long, prefix binary, n_prefix long,
                 shingle_scan double, subset_scan double"""
    return map_texts(texts, compute_signatures, columns)


def _costs_by_size(sets: DataFrame) -> Records:
    """Aggregate costs by set size, with one bucket for all sizes above ``MAX_SIZE_THRESHOLD``."""
    totals = sets.groupBy(least("size", lit(MAX_SIZE_THRESHOLD + 1)).alias("size")).agg(
        expr("sum(n_prefix) as n_prefix"),
        expr("sum(double(n_prefix) * (n_prefix - 1) / 2) as n_subsets"),
        expr("sum(shingle_scan) as shingle_scan"),
        expr("sum(subset_scan) as subset_scan"),
    )
    table = totals.toArrow()
    return Records(**{name: table[name].to_numpy() for name in table.column_names})


def _needs_shingle_postings(
    sizes: np.ndarray, percent: int, boundary: int
) -> np.ndarray:
    """Return a mask of the large sets and the small sets that could match a large one."""
    return sizes >= min_overlap(boundary + 1, percent)


def _count_postings(costs: Records, percent: int, boundary: int) -> int:
    shingle_mask = _needs_shingle_postings(costs.size, percent, boundary)
    return int(
        costs.n_subsets[costs.size <= boundary].sum()
        + costs.n_prefix[shingle_mask].sum()
    )


def _build_postings(
    sets: pa.RecordBatch, counts: np.ndarray, percent: int, boundary: int
) -> Records:
    prefix = RaggedArray.from_arrow(sets["prefix"], np.int64)
    size = prefix.spread(sets["size"].to_numpy())
    positions = prefix.positions
    min_matches = required_matches(size, percent, SUBSET_SIZE)
    zeros = np.zeros(len(size), np.int8)
    shingles = Records(
        key=prefix.values,
        frequency=estimate_frequencies(prefix.values, counts),
        id=prefix.spread(sets["id"].to_numpy()),
        size=size,
        low=min_overlap(size, percent),
        high=max_partner_size(size, min_matches - 1 + size - positions, percent),
        need=min_matches,
        rank=zeros,
        parity_a=zeros,
        parity_b=zeros,
    )
    small_idx = np.flatnonzero(size <= boundary)
    rarer_idx = concat_ranges(small_idx - positions[small_idx], positions[small_idx])
    subsets = shingles[np.repeat(small_idx, positions[small_idx])]
    subsets.key ^= (mix64(shingles.key[rarer_idx]) >> (64 - TOKEN_BITS)).view(np.int64)
    subsets.frequency, subsets.need[:] = shingles.frequency[rarer_idx], 1
    # In single-shingle posting lists, small sets only need to match large sets.
    shingles.low[small_idx] = boundary + 1
    return Records.concat(
        [subsets, shingles[_needs_shingle_postings(size, percent, boundary)]]
    )


def _label_components(index: InvertedIndex) -> DataFrame:
    """Label each matched ``node`` with ``least_id``, the minimum id in its connected component."""
    groups = connected_components(index.first_links())
    edges = index.remaining_links(groups.toDF("id", "label"))
    if not edges.isEmpty():
        merged = connected_components(
            materialize(relabel(edges, ["a", "b"], groups), "links")
        )
        combined = relabel(groups, ["component"], merged).union(merged)
        groups = materialize(combined.distinct(), "groups")
    min_ids = groups.groupBy("component").agg(F.min("node").alias("least_id"))
    return materialize(
        lookup_join(groups, min_ids, ["component"]).drop("component"), "groups"
    )
