"""Exact top-k retrieval of unseen items by vector score, without scoring every user-item pair.

Items are sorted into tiers by an upper bound on their score. All users are scored against the
first tier. Later tiers are pruned per user unless they could still beat that user's k-th score
(Teflioudi, Gemulla and Mykytiuk, 2015).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import top_k_per_group, with_running_totals
from cellreel.session import tasks_for
from cellreel.workspace import materialize

TIER_SIZE = 512
_USERS_IN_MEMORY = 2_048


def top_unseen_items(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return (user, rank, item, score) for each user's top ``k`` items, excluding ``seen`` ones.

    ``users`` has (user, vector), ``items`` (item, vector, prior) and ``seen`` (user, item). The
    score is the item's prior plus the dot product of its vector with the user's unit vector.
    """
    users = materialize(
        scale_vectors(users.select("user", "vector"), lit(1.0)), "users"
    )
    items = materialize(_assign_tiers(items), "items")
    all_users = users.withColumn("tiers", array(lit(0)))
    scored = materialize(
        _score_tiers(all_users, items.where("tier = 0"), seen, k), "first-tier"
    )

    cutoffs = scored.groupBy("user").agg(
        when(count("*") == k, F.min("score")).alias("to_beat")
    )
    user_tiers = users.join(cutoffs, "user", "left").withColumn(
        "needed", _tiers_needed(items)
    )
    pending = user_tiers.where("needed > 1").withColumn(
        "tiers", expr("sequence(1, needed - 1)")
    )
    pending = materialize(pending, "unfinished")
    if not pending.isEmpty():
        pending_seen = lookup_join(seen, pending.select("user"), ["user"], "left_semi")
        scored = scored.unionByName(
            _score_tiers(pending, items.where("tier > 0"), pending_seen, k)
        )
    top_k = top_k_per_group(scored, ["user"], [desc("score"), "place"], k)
    return top_k.select("user", "rank", "item", "score")


def scale_vectors(df: DataFrame, norm: Column) -> DataFrame:
    """Scale each non-zero ``vector`` to the given L2 norm."""
    factor = coalesce(try_divide(norm, _length()), lit(0.0))
    return df.withColumn("vector", transform("vector", lambda x: x * factor))


def _assign_tiers(items: DataFrame) -> DataFrame:
    """Add each item's maximum score ``bound`` and the resulting rank (``place``), tier and slot."""
    bounded = items.withColumn("bound", _length() + col("prior"))
    ranked = with_running_totals(
        bounded, [], [desc("bound"), "item"], {"place": lit(1)}
    )
    tier = f"int((place - 1) div {TIER_SIZE})"
    slot = f"int((place - 1) % {TIER_SIZE})"
    return ranked.selectExpr("*", f"{tier} as tier", f"{slot} as slot")


def _length() -> Column:
    return sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))


def _tiers_needed(items: DataFrame) -> Column:
    """Count the tiers that could score above ``to_beat``, using the bounds of tiers 1, 2, 4, ..."""
    bounds = items.where("slot = 0 and bit_count(tier) = 1").select(
        "tier", "bound", "place_total"
    )
    bounds = sorted(bounds.collect(), reverse=True)
    n_tiers = lit(math.ceil(bounds[0].place_total / TIER_SIZE) if bounds else 1)
    for tier, bound, _ in bounds:
        n_tiers = when(col("to_beat") >= bound, tier).otherwise(n_tiers)
    return n_tiers


def _score_tiers(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items in each of their ``tiers``."""
    n_shards = tasks_for(users.sparkSession, users.count())
    shard = f"pmod(hash(user), {n_shards}) as shard"
    queries = users.selectExpr("user", "vector", shard, "explode(tiers) as tier")
    candidates = items.join(
        users.selectExpr(shard, "explode(tiers) as tier").distinct(), "tier"
    )
    seen_slots = (
        lookup_join(seen, items.select("item", "tier", "slot"), ["item"])
        .groupBy("user", "tier")
        .agg(collect_set("slot").alias("seen"))
    )
    queries = queries.join(seen_slots, ["user", "tier"], "left")

    def score_tier(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("slot")
        batches = users.to_batches(_USERS_IN_MEMORY)
        return pa.concat_tables(
            _top_k_in_tier(pa.table(batch), items, k) for batch in batches
        )

    dtypes = dict(users.dtypes + items.dtypes)
    schema = f"user {dtypes['user']}, item {dtypes['item']}, place bigint, score double"
    keys = ["tier", "shard"]
    left, right = (
        df.repartition(n_shards, *keys).groupBy(*keys) for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(score_tier, schema)


def _top_k_in_tier(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    user_vectors, item_vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for table in (users, items)
    )
    scores = user_vectors @ item_vectors.T + items["prior"].to_numpy()
    seen = users["seen"].combine_chunks()
    scores[seen.value_parent_indices().to_numpy(), seen.flatten().to_numpy()] = -np.inf

    user_idx, results = np.arange(len(users)), []
    for _ in range(k):
        slots = scores.argmax(axis=1)
        top_scores = scores[user_idx, slots]
        scores[user_idx, slots] = -np.inf
        top_items = (
            items.select(["item", "place"])
            .take(slots)
            .add_column(0, "user", users["user"])
        )
        results.append(
            top_items.append_column("score", [top_scores]).filter(top_scores > -np.inf)
        )
    return pa.concat_tables(results)
