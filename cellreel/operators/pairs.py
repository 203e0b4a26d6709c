"""Co-occurrence totals for pairs of members that share a set, for reports with one row per pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from cellreel.operators.joins import lookup_join
from cellreel.workspace import materialize

# Target number of members per chunk. Chunks are assigned by hash, so this is not a hard limit.
CHUNK_SIZE = 256


def pair_totals(
    memberships: DataFrame, member: str, weights: Sequence[str]
) -> DataFrame:
    """Sum ``weights`` over the sets shared by each pair ``<member>_a`` < ``<member>_b``.

    ``memberships`` has one row per ``set_id`` and distinct member, with the set's weights.

    Sets with identical members are pre-aggregated before pairs are generated, so a recurring set is
    exploded only once. Large sets are split into chunks, and chunk pairs are spread across tasks.
    """
    memberships = materialize(memberships, "memberships")
    n_chunks = ceil(count("*") / CHUNK_SIZE).alias("n_chunks")
    large_sets = memberships.groupBy("set_id").agg(n_chunks).where("n_chunks > 1")
    chunk_id = pmod(xxhash64(member), coalesce("n_chunks", lit(1)))
    chunks = (
        lookup_join(memberships, large_sets, ["set_id"], "left")
        .groupBy("set_id", chunk_id.alias("chunk"), *weights)
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    other_chunks = chunks.selectExpr(
        "set_id", "chunk as other_chunk", "members as others"
    )
    sums = [F.sum(weight).alias(weight) for weight in weights]
    chunk_pairs = (
        chunks.join(other_chunks, "set_id")
        .where("chunk <= other_chunk")
        .groupBy("members", "others", expr("chunk = other_chunk as same_chunk"))
        .agg(*sums)
    )
    # These few rows explode into many pairs, so AQE must not coalesce their small partitions.
    n_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        chunk_pairs.repartition(n_partitions, "members", "others")
        .select(explode("members").alias("x"), "others", "same_chunk", *weights)
        .select("x", explode("others").alias("y"), "same_chunk", *weights)
        .where("x < y or not same_chunk")
    )
    pair_keys = [
        least("x", "y").alias(f"{member}_a"),
        greatest("x", "y").alias(f"{member}_b"),
    ]
    return pairs.groupBy(*pair_keys).agg(*sums)
