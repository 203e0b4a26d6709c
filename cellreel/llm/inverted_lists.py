"""Inverted-index candidate generation and verification for the exact Jaccard similarity joins.

Each set is added to the posting list of each of its keys. A posting stores the allowed size range
of a matching set, ``low`` to ``high``, which encodes the length and positional filters.

Pairs are enumerated directly only in lists with few likely matches. In a dense (*crowded*) list,
each set is first compared with two likely matches. The caller then labels the resolved sets, and
only pairs with different labels are enumerated. A cluster of near-duplicates therefore takes linear
work, without skipping any pair that affects the result.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr

from cellreel.llm.arrays import RaggedArray, mix64, concat_ranges, runs
from cellreel.llm.exchange import BlockCodec, Records, choose_bucket_count, hash_bucket
from cellreel.operators.joins import lookup_join
from cellreel.session import rows_per_task
from cellreel.workspace import materialize

# A posting list is dense if more than this many pairs of adjacent postings pass the filters.
CROWD = 8
# Maximum number of pairs that a task checks at once.
_PAIR_BLOCK = 1 << 18
_STRIPES_PER_TASK = 64
# Large sets can share a rare token by chance, so require one extra match per this many tokens.
TOKENS_PER_VOTE = 100
# Sets in a dense list differ little, so they need a wider parity bitmap of this many 64-bit words.
_WIDE_PARITIES = 16

_FIELDS = {
    "key": np.int64,
    "id": np.int64,
    # Non-decreasing from earlier to later sets.
    "rank": np.int64,
    "size": np.int32,
    "low": np.int32,
    "high": np.int32,
    # Required matches: two similar sets co-occur in at least min(x.need, y.need) posting lists.
    "need": np.int16,
    # Parity of the set's token count in each of 128 hash bins, or all 0. The Hamming distance is a
    # lower bound on the size of two sets' symmetric difference.
    "parity_a": np.int64,
    "parity_b": np.int64,
}
_POSTINGS = BlockCodec(**_FIELDS, split=bool)
_PAIR_FIELDS = ("a", "b", "votes", "proposals", "need", "tile")


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-sizes * percent // 100)


def required_matches(sizes: np.ndarray, percent: int, base_matches: int) -> np.ndarray:
    """Return how many single-token posting lists each set must share with a similar set."""
    return np.minimum(
        base_matches + sizes // TOKENS_PER_VOTE,
        min_overlap(sizes, percent).clip(1, 255),
    )


def parities(sets: RaggedArray, n_words: int) -> np.ndarray:
    """Return each set's bitmap of token count parities over 64 * ``n_words`` hash bins."""
    bins = sets.owners * (64 * n_words) + (sets.values % (64 * n_words)).astype(
        np.int64
    )
    bits = np.bincount(bins, minlength=64 * n_words * len(sets)).astype(np.uint8) & 1
    return np.packbits(bits).view(np.int64).reshape(-1, n_words)


def prefix_lengths(sizes: np.ndarray, percent: int, need: np.ndarray) -> np.ndarray:
    """Return the prefix length covering the first ``need`` tokens shared with any similar set."""
    return np.minimum(sizes - min_overlap(sizes, percent) + need, sizes)


def max_partner_size(
    sizes: np.ndarray, overlaps: np.ndarray, percent: int
) -> np.ndarray:
    """Return the maximum size of a similar set that shares at most ``overlaps`` tokens."""
    return np.minimum(overlaps, sizes) * (100 + percent) // percent - sizes


class InvertedIndex:
    """Scanned posting lists for a similarity join with a Jaccard threshold of ``percent``.

    ``build_postings`` converts a batch of ``sets`` to postings. Each also has a ``frequency``, an
    approximate upper bound on its list's length. A list too long for one task is split and treated
    as dense. ``load_tokens`` returns (id, sorted ``tokens``) for a DataFrame of ids to verify.

    A ``backward`` join only checks whether a set has an earlier match. It picks likely matches
    among earlier sets, and skips pairs whose later set already has a label.
    """

    def __init__(
        self,
        sets: DataFrame,
        build_postings: Callable[[pa.RecordBatch], Records],
        n_postings: int,
        load_tokens: Callable[[DataFrame], DataFrame],
        percent: int,
        backward: bool = False,
    ):
        spark = sets.sparkSession
        max_rows = rows_per_task(spark)
        n_buckets = choose_bucket_count(spark, n_postings)

        def assign_buckets(postings: Records) -> np.ndarray:
            salts = mix64(postings.id) % (1 + postings.frequency // max_rows).astype(
                np.uint64
            )
            return hash_bucket(postings.key + salts.view(np.int64), n_buckets)

        def generate_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
            for postings in map(build_postings, _slice_batches(batches)):
                yield Records(**vars(postings), split=postings.frequency >= max_rows)

        def pack_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _POSTINGS.pack_all(generate_postings(batches), assign_buckets)

        def scan_bucket(blocks: pa.Table) -> pa.Table:
            pairs, dense_postings = _scan_postings(
                _POSTINGS.unpack(blocks), percent, backward, max_rows
            )
            tables = [
                _to_int64_table(pairs, _PAIR_FIELDS),
                _to_int64_table(dense_postings, _FIELDS),
            ]
            return pa.concat_tables(tables, promote_options="default").combine_chunks()

        schema = ", ".join(
            f"{name} long" for name in dict.fromkeys([*_PAIR_FIELDS, *_FIELDS])
        )
        buckets = sets.mapInArrow(pack_postings, _POSTINGS.schema).groupBy("bucket")
        scanned = materialize(
            buckets.applyInArrow(scan_bucket, schema), "scanned-lists"
        )
        self._crowded = scanned.where("key is not null").select(*_FIELDS)
        self._pairs = _sum_match_counts(scanned.where("key is null"))
        self._tokens_of = load_tokens
        self._percent = percent
        self._backward = backward
        self._limit = max_rows

    def first_links(self) -> DataFrame:
        """Return the similar pairs (a, b) from sparse lists and likely matches in dense lists."""
        candidates = materialize(
            self._pairs.where("votes + proposals >= need"), "candidates"
        )
        sets = self._fetch(candidates.selectExpr("explode(array(a, b)) as id"))
        return materialize(verify(candidates, sets, self._percent), "links")

    def remaining_links(self, labels: DataFrame) -> DataFrame:
        """Return all other similar pairs, except those with equal ``labels`` (id, label)."""
        postings = self._hopeful_postings(labels)
        if postings.isEmpty():
            return postings.selectExpr("id as a", "id as b")
        sets = self._fetch(postings.select("id"))
        # Null votes mark the pairs already checked in the first pass.
        previous = self._pairs.withColumn(
            "votes", expr("if(votes + proposals < need, votes, null)")
        )
        matches = previous.unionByName(self._pairs_across_labels(postings, sets))
        totals = _sum_match_counts(matches, expr("every(votes is not null) as untried"))
        candidates = materialize(
            totals.where("untried and votes >= need"), "candidates"
        )
        return materialize(verify(candidates, sets, self._percent), "links")

    def _fetch(self, ids: DataFrame) -> DataFrame:
        sets = self._tokens_of(materialize(ids.distinct(), "compared"))
        return materialize(sets.where("length(tokens) > 0"), "compared-sets")

    def _hopeful_postings(self, labels: DataFrame) -> DataFrame:
        """Return dense-list postings that may match across labels, with tile grid dimensions."""
        labelled = lookup_join(self._crowded, labels, ["id"], "left")
        postings = labelled.withColumn("label", coalesce("label", "id"))
        aggregates = ("min(size) as least", "max(high) as reach", "sum(size) as tokens")
        label_stats = postings.groupBy("key", "label").agg(*map(expr, aggregates))
        list_stats = label_stats.groupBy("key").agg(
            expr("max_by(label, struct(tokens, label)) as commonest"),
            expr("min(least) as least"),
            expr("max(reach) as reach"),
            expr(f"ceil((sum(tokens) - max(tokens)) / {self._limit}) as n_rows"),
            expr(f"ceil(sum(tokens) / {self._limit}) as n_columns"),
        )
        multi_label_lists = materialize(list_stats.where("n_rows > 0"), "lists")
        tiled = lookup_join(postings, multi_label_lists, ["key"], costly_rows=True)
        return materialize(
            tiled.where("high >= least and size <= reach"), "hopeful-postings"
        )

    def _pairs_across_labels(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Self-join each posting list in tiles, excluding its dominant label from the left side."""

        def compute_parities(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                words = parities(
                    RaggedArray.from_arrow(batch["tokens"], np.uint64), _WIDE_PARITIES
                )
                wide = RaggedArray.of_sizes(
                    words.ravel(), np.full(len(batch), _WIDE_PARITIES)
                )
                yield pa.record_batch({"id": batch["id"], "wide": wide.to_lists()})

        bitmaps = materialize(
            sets.mapInArrow(compute_parities, "id long, wide array<long>"), "parities"
        )
        with_bitmaps = lookup_join(postings, bitmaps, ["id"])
        posting_columns = [*_FIELDS, "wide", "label", "commonest"]
        left = with_bitmaps.where("label != commonest").selectExpr(
            *posting_columns,
            "pmod(hash(id), n_rows) as row",
            "explode(sequence(0L, n_columns - 1)) as column",
        )
        right = with_bitmaps.selectExpr(
            *posting_columns,
            "pmod(hash(id), n_columns) as column",
            "explode(sequence(0L, n_rows - 1)) as row",
            "n_rows",
        )
        pairs = left.alias("x").join(
            right.alias("y").hint("merge"), ["key", "row", "column"]
        )
        return pairs.where(self._worth_comparing()).selectExpr(
            "least(x.id, y.id) as a",
            "greatest(x.id, y.id) as b",
            "1L as votes",
            "0L as proposals",
            "least(x.need, y.need) as need",
            "key + column * n_rows + row as tile",
        )

    def _worth_comparing(self) -> str:
        """Build the SQL predicate for postings ``x`` and ``y``, with the cheapest filters first."""

        def build_parity_filter(words: Iterable[str]) -> str:
            bits = " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in words)
            return f"{100 + self._percent} * ({bits}) <= {100 - self._percent} * (x.size + y.size)"

        later_unlabelled = "{0}.label = {0}.id and {0}.rank >= {1}.rank"
        filters = [
            "x.size between y.low and y.high and y.size between x.low and x.high",
            build_parity_filter(["parity_a", "parity_b"]),
            "x.label != y.label and (y.label = y.commonest or x.id < y.id)",
            (
                f"{later_unlabelled.format('x', 'y')} or {later_unlabelled.format('y', 'x')}"
                if self._backward
                else "true"
            ),
            build_parity_filter(f"wide[{word}]" for word in range(_WIDE_PARITIES)),
        ]
        return " and ".join(f"({condition})" for condition in filters)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs (a, b) whose ``sets`` (id, sorted tokens) meet the Jaccard threshold.

    The pairs in one ``tile`` reference a bounded number of sets. Each set is shuffled once per tile
    that needs it, rather than once per pair.
    """

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        matches = []
        for _, tile in groupby(rows, itemgetter(0)):
            tile = {
                set_id: (ids, np.frombuffer(data, np.uint64))
                for _, set_id, ids, data in tile
            }
            for a, (candidates, tokens) in tile.items():
                matches += [
                    (a, b)
                    for b in candidates
                    if _is_similar(tokens, tile[b][1], percent)
                ]
                if len(matches) >= _PAIR_BLOCK:
                    yield pa.record_batch(list(np.array(matches).T), ["a", "b"])
                    matches = []
        if matches:
            yield pa.record_batch(list(np.array(matches).T), ["a", "b"])

    endpoints = pairs.selectExpr("tile", "stack(2, a, b, b, null) as (id, partner)")
    adjacency = endpoints.groupBy("tile", "id").agg(
        collect_list("partner").alias("partners")
    )
    tiles = lookup_join(sets, materialize(adjacency, "tiles"), ["id"]).repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile").select(
        "tile", "id", "partners", "tokens"
    )
    return sorted_tiles.mapInArrow(verify_partition, "a long, b long")


def _is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
    return 100 * overlap >= percent * (len(a) + len(b) - overlap)


def _sum_match_counts(matches: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum match counts per pair. Pairs that share many lists mostly get the same minimum tile."""
    sums = (F.sum(name).alias(name) for name in ("votes", "proposals"))
    minima = (F.min(name).alias(name) for name in ("need", "tile"))
    return matches.groupBy("a", "b").agg(*sums, *minima, *extra_aggregates)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _to_int64_table(records: Records, names: Iterable[str]) -> pa.Table:
    return pa.table({name: getattr(records, name).astype(np.int64) for name in names})


def _scan_postings(
    postings: Records, percent: int, backward: bool, max_rows: int
) -> tuple[Records, Records]:
    """Return a bucket's candidate pairs with match counts, and the postings of its dense lists."""
    by_key = np.argsort(postings.key)
    lists = runs(postings.key[by_key])
    postings = postings[by_key[lists.spread(lists.sizes > 1) | postings.split[by_key]]]
    postings = postings[
        np.lexsort((postings.id, postings.rank, postings.size, postings.key))
    ]
    lists = runs(postings.key)
    indices = np.arange(len(postings))

    adjacent = np.flatnonzero(lists.positions)
    adjacent = adjacent[_filter_candidates(postings, adjacent - 1, adjacent, percent)]
    n_adjacent = np.bincount(lists.owners[adjacent], minlength=len(lists))
    is_dense = lists.spread((n_adjacent > CROWD) | (lists.sum(postings.split) > 0))

    adjacent = adjacent[is_dense[adjacent]]
    members, centers = _centers(postings, np.flatnonzero(is_dense), adjacent, backward)
    passed = _filter_candidates(postings, centers, members, percent)
    likely_pairs = [(adjacent - 1, adjacent), (centers[passed], members[passed])]
    x, y = map(
        np.concatenate,
        zip(*likely_pairs, *_candidate_pairs(postings, lists, ~is_dense, percent)),
    )
    # Partition each list's sets into stripes of bounded size. A tile is a pair of stripes.
    offsets = np.cumsum(postings.size, dtype=np.int64) - postings.size
    stripe = (
        (offsets - lists.spread(offsets[lists.bounds[:-1]]))
        * _STRIPES_PER_TASK
        // max_rows
    )
    pairs = Records(
        a=np.minimum(postings.id[x], postings.id[y]),
        b=np.maximum(postings.id[x], postings.id[y]),
        proposals=is_dense[x],
        need=np.minimum(postings.need[x], postings.need[y]),
        tile=postings.key[x] + (stripe[x] << 16) + stripe[y],
    )
    pairs = pairs[pairs.a != pairs.b]
    pairs = pairs[np.lexsort((pairs.tile, pairs.b, pairs.a))]
    groups = runs(pairs.a, pairs.b)
    totals = pairs[groups.bounds[:-1]]
    totals.votes, totals.proposals = groups.sum(~pairs.proposals), groups.sum(
        pairs.proposals
    )
    return totals, postings[is_dense]


def _centers(
    postings: Records, members: np.ndarray, adjacent: np.ndarray, backward: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each dense-list posting with its list's most central one (so far, if ``backward``).

    A set with few tokens rarer than the key overlaps the most with the other sets in the list.
    """
    centrality = np.zeros(len(postings), np.int64)
    high = postings.high[adjacent].astype(np.int64)
    centrality[adjacent] = 1024 * high // (high + postings.size[adjacent])
    members = members[np.lexsort((postings.rank[members], postings.key[members]))]
    lists = runs(postings.key[members])
    running_max = np.maximum.accumulate(
        lists.owners << 42 | centrality[members] << 32 | members
    )
    previous = np.arange(len(members)) - (lists.positions > 0)
    last = previous if backward else lists.spread(lists.bounds[1:] - 1)
    return members, running_max[last] & 0xFFFFFFFF


def _candidate_pairs(
    postings: Records, lists: RaggedArray, mask: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each posting in ``mask`` with the later ones in its list that fit its size range."""
    list_offsets = lists.owners << 32
    indices = np.arange(len(postings))
    sort_keys = list_offsets + postings.size
    start = np.maximum(
        np.searchsorted(sort_keys, list_offsets + postings.low), indices + 1
    )
    stop = np.searchsorted(sort_keys, list_offsets + postings.high, "right")
    n_pairs = np.maximum(stop - start, 0) * mask
    split_points = np.flatnonzero(np.diff(np.cumsum(n_pairs) // _PAIR_BLOCK)) + 1
    for block in np.split(indices, split_points):
        x = np.repeat(block, n_pairs[block])
        y = concat_ranges(start[block], n_pairs[block])
        passed = _filter_candidates(postings, x, y, percent)
        yield x[passed], y[passed]


def _filter_candidates(
    postings: Records, x: np.ndarray, y: np.ndarray, percent: int
) -> np.ndarray:
    """Return the indices of the pairs that pass the parity, length and positional filters."""
    hamming = np.bitwise_count(
        (postings.parity_a[x] ^ postings.parity_a[y]).view(np.uint64)
    )
    hamming += np.bitwise_count(
        (postings.parity_b[x] ^ postings.parity_b[y]).view(np.uint64)
    )
    total_size = postings.size[x].astype(np.int64) + postings.size[y]
    passed = np.flatnonzero(
        hamming * np.int64(100 + percent) <= total_size * (100 - percent)
    )

    def in_size_range(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = postings.size[right[passed]]
        return (postings.low[left[passed]] <= size) & (
            size <= postings.high[left[passed]]
        )

    return passed[in_size_range(x, y) & in_size_range(y, x)]
