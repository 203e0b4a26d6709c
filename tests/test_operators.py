"""Tests for relational operators against Python references, covering hot keys, ties and nulls."""

import math
from collections import Counter, defaultdict
from itertools import combinations, permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, spark_partition_id

from cellreel.operators import pairs, retrieval, selection, similarity
from cellreel.operators.components import connected_components
from cellreel.operators.joins import fits_broadcast, lookup_join
from cellreel.operators.neighbors import nearest_neighbors
from cellreel.operators.ranking import top_k_per_group, with_running_totals
from cellreel.session import MAX_BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_limits, how):
    keys = ["hot"] * 200 + [None] * 80 + ["lost"] * 80 + ["twice", "cold"]
    df = make_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, x long"
    )
    lookup_rows = [("hot", 1), ("twice", 2), ("twice", 3), (None, 4), ("unused", 5)]
    lookup_df = make_df(spark, lookup_rows, "key string, y long")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, tight_limits):
    df = spark.range(900).selectExpr("'hot' as key", "id")
    joined = lookup_join(
        df, make_df(spark, [("hot", 1)], "key string, y long"), ["key"]
    )
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 600


def test_fits_broadcast_accounts_for_value_size(spark):
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: 10_000}):
        assert fits_broadcast(
            spark.range(10).selectExpr("id", "array('short') as texts")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("array(repeat('x', 2000)) as texts")
        )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_with_null_groups_and_many_ties(spark, any_limits, group):
    rng = Random(1)
    keys = ["a", "a", "b", None]
    rows = [(rng.choice(keys), max(rng.randrange(60), 30)) for _ in range(400)]
    weights = {"position": lit(1), "mass": col("x")}
    df = make_df(spark, rows, "key string, x long")
    actual = with_running_totals(df, group, [desc("x")], weights)

    groups = defaultdict(list)
    for key, x in sorted(rows, key=lambda row: -row[1]):
        groups[(key,) if group else ()].append(x)
    expected = [
        (*key, x, n, sum(values[:n]), len(values), sum(values))
        for key, values in groups.items()
        for n, x in enumerate(values, start=1)
    ]
    columns = [*group, "x", "position", "mass", "position_total", "mass_total"]
    assert Counter(collect_sorted_rows(actual, *columns)) == Counter(expected)


def test_top_k_above_window_limit(spark, tight_limits):
    df = spark.range(6_000).selectExpr("id % 2 as key", "id")
    expected = [
        (key, 2 * index + key, index + 1) for key in (0, 1) for index in range(1_500)
    ]
    assert collect_sorted_rows(top_k_per_group(df, ["key"], ["id"], 1_500)) == expected


@pytest.mark.parametrize(
    ("share", "kept"),
    [
        (0.9, [0, 8, 9, 9, 18, 90]),
        (0.29, [0, 2, 2, 3, 5, 29]),
        (0, [0, 0, 0, 0, 0, 0]),
        (1, [1, 9, 10, 11, 20, 100]),
    ],
)
def test_flag_lowest_share_keeps_exact_floor_of_identical_rows(spark, share, kept):
    sizes = [1, 9, 10, 11, 20, 100]
    df = make_df(
        spark,
        [(size, 1.5) for size in sizes for _ in range(size)],
        "size long, x double",
    )
    flagged = selection.flag_lowest_share(df, "size", ["x"], share)
    counts = flagged.groupBy("size").agg(count("*"), count_if("kept"))
    assert collect_sorted_rows(counts) == list(zip(sizes, sizes, kept))


@pytest.mark.parametrize("tied_group", ["tied", None])
def test_keep_lowest_share_handles_extreme_tied_and_null_scores(
    spark, any_limits, tied_group
):
    sorted_scores = {
        "wide": [
            -math.inf,
            -1e300,
            -2.0,
            -1e-300,
            0.0,
            1e-300,
            3.0,
            1e300,
            math.inf,
            None,
        ],
        "narrow": [1 + n * 1e-12 for n in range(90)],
        "negative": [-100.0 + n for n in range(70)],
        tied_group: [1.0, *[math.inf] * 60, None],
    }
    rows = [
        (key, x, index)
        for key, xs in sorted_scores.items()
        for index, x in enumerate(xs)
    ]
    df = make_df(spark, rows, "key string, x double, place long")
    actual = selection.keep_lowest_share(df, "key", ["x", "place"], "2/3")
    expected = {
        (key, index)
        for key, xs in sorted_scores.items()
        for index in range(len(xs) * 2 // 3)
    }
    assert Counter(collect_sorted_rows(actual, "key", "place")) == Counter(expected)


@pytest.mark.parametrize("n_groups", [3, 2 * selection.MAX_INLINE_GROUPS])
@pytest.mark.parametrize(
    "select", [selection.flag_lowest_share, selection.sum_lowest_share]
)
def test_trimming_scans_source_twice(spark, select, n_groups):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = spark.range(10 * n_groups, numPartitions=2).mapInArrow(
        count_rows, "id long"
    )
    df = source.selectExpr(f"id % {n_groups} as key", f"double(id div {n_groups}) as x")
    retained_df = select(df, "key", ["x"], 0.9).where("kept")
    assert retained_df.agg(F.sum("x")).first()[0] == sum(range(9)) * n_groups
    assert rows_read.value == 2 * 10 * n_groups


def test_nearest_neighbors_on_grid_are_independent_of_partitioning(spark, any_limits):
    points = [*product(map(float, range(9)), repeat=2), (1e9, -1e9), (1e9 + 1, -1e9)]
    expected = [
        (*point, rank, *neighbor)
        for point in points
        for rank, neighbor in enumerate(
            sorted(points, key=lambda p: (squared_distance(p, point), p))[:4]
        )
        if rank
    ]
    actual = nearest_neighbors(
        make_df(spark, points * 2, "x double, y double"), ["x", "y"], k=3
    )
    assert sorted(collect_sorted_rows(actual.drop("dist_sq"))) == expected


def squared_distance(a, b):
    return sum((x - y) * (x - y) for x, y in zip(a, b))


def test_exact_share_rejects_out_of_range_value():
    with pytest.raises(ValueError, match="between 0 and 1"):
        selection.exact_share(1.1)


def test_connected_components_of_long_chain_star_and_isolated_node(spark, any_limits):
    chain, star = range(600), range(1_000, 1_300)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star] * 2,
        (5_000, 5_000),
    ]
    components = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [list(chain), list(star), [5_000]]


def test_pair_totals_with_sets_larger_than_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK_SIZE", 4)
    sets = {1: range(23), 2: range(23), 3: range(20, 26), 4: [0, 1], 5: [9]}
    rows = [
        (set_id, member, 10 * set_id)
        for set_id, members in sets.items()
        for member in members
    ]
    expected = Counter()
    for set_id, members in sets.items():
        expected.update(dict.fromkeys(combinations(members, 2), 10 * set_id))
    actual = pairs.pair_totals(
        make_df(spark, rows, "set_id long, m long, w long"), "m", ["w"]
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, weight) for pair, weight in expected.items()
    )


@pytest.mark.parametrize(
    "n_hubs", [2, 5, similarity.MAX_HUBS + 3, 5 * similarity.MAX_HUBS]
)
def test_similar_sets_with_hubs_and_large_sets(
    spark, tight_limits, monkeypatch, n_hubs
):
    monkeypatch.setattr(similarity, "HUB_DEGREE", 30)
    monkeypatch.setattr(similarity, "_PAIRS_IN_MEMORY", 10)
    rng = Random(n_hubs)
    sets = {
        str(n): set(rng.sample(range(60), rng.choice([0, 1, 3, 8]))) for n in range(90)
    }
    sets |= {f"large {n}": set(rng.sample(range(60), 45)) for n in range(8)}
    for members in sets.values():
        members.update(-hub for hub in range(1, n_hubs + 1) if rng.random() < 0.85)

    candidates_by_set = defaultdict(list)
    for a, b in permutations(sets, 2):
        if (overlap := len(sets[a] & sets[b])) >= 3:
            candidates_by_set[a].append((-overlap / len(sets[a] | sets[b]), b, overlap))
    expected = [
        (a, rank, b, overlap, -neg_jaccard)
        for a, candidates in candidates_by_set.items()
        for rank, (neg_jaccard, b, overlap) in enumerate(
            sorted(candidates)[:4], start=1
        )
    ]
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    df = make_df(
        spark, [*rows, *rows[:50], ("1", None), (None, 1)], "set_id string, member long"
    )
    actual = similarity.most_similar_sets(df, k=4, min_common=3)
    assert collect_sorted_rows(actual) == sorted(expected)


def test_top_unseen_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "TIER_SIZE", 8)
    rng = np.random.default_rng(2)
    user_vectors = np.vstack([np.zeros(3), rng.normal(size=(29, 3))])
    item_vectors = rng.normal(size=(100, 3)) * rng.exponential(size=(100, 1))
    priors = rng.exponential(size=100)
    seen = rng.random((30, 100)) < np.linspace(0, 1, 30)[:, None] ** 0.5

    unit_vectors = user_vectors / np.linalg.norm(
        user_vectors, axis=1, keepdims=True
    ).clip(min=1e-300)
    scores = unit_vectors @ item_vectors.T + priors
    expected = [
        (user, rank, item)
        for user, ranked_items in enumerate(np.argsort(-scores, axis=1))
        for rank, item in enumerate(
            ranked_items[~seen[user, ranked_items]][:5], start=1
        )
    ]
    actual = retrieval.top_unseen_items(
        make_df(
            spark,
            list(enumerate(user_vectors.tolist())),
            "user long, vector array<double>",
        ),
        make_df(
            spark,
            list(zip(range(100), item_vectors.tolist(), priors)),
            "item long, vector array<double>, prior double",
        ),
        make_df(spark, np.argwhere(seen).tolist(), "user long, item long"),
        k=5,
    )
    assert collect_sorted_rows(actual, "user", "rank", "item") == expected
