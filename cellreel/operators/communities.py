"""Density-based community detection on the nearest-neighbor graph of low-dimensional points.

Points are binned on an adaptive grid that is finer in dense regions, and the bins become weighted
graph nodes. Each node follows its densest neighbor to a density peak, and nodes sharing a peak form
a basin. A basin remains a separate community only if its peak is significantly denser than the
saddle connecting it to a higher peak (Chazal, Guibas, Oudot and Skraba, 2013). Communities can have
any shape, size and number. There is no fixed bandwidth, so compact and rare groups are preserved.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from cellreel.operators.components import connected_components, relabel
from cellreel.operators.joins import lookup_join
from cellreel.operators.neighbors import nearest_neighbors
from cellreel.operators.ranking import with_running_totals
from cellreel.workspace import materialize

# The target number of points per bin is sqrt(n_points) / RESOLUTION.
RESOLUTION = 50
# Density is estimated from a node's 3 to 24 nearest neighbors, provided they hold enough points.
MIN_NEIGHBORS, MAX_NEIGHBORS = 3, 24
MIN_SUPPORT = 6
# Minimum peak-to-saddle density ratio, after allowing STANDARD_ERRORS of margin on each estimate.
MIN_PEAK_RATIO = 1.2
STANDARD_ERRORS = 3.5
# A basin smaller than a neighborhood is smoothed into its surroundings. It still stays separate if
# it has enough points and at most this fraction of its mutual edges lead to other basins.
MIN_ISOLATED_POINTS = 10
MAX_ISOLATED_CONNECTIVITY = 0.1


def density_communities(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each row's ``community``, numbered from 1 by descending ``community_size``."""
    binned, nodes = _bin_points(df, features)
    edges = materialize(
        _with_densities(_neighbor_edges(nodes, features), len(features)), "links"
    )
    densities = edges.where("a = b").selectExpr(
        "b", "height as height_b", "ceiling as ceiling_b"
    )
    reverse_edges = edges.selectExpr("b as a", "a as b", "bigint(a != b) as two_way")
    graph = materialize(
        edges.join(densities, "b").join(reverse_edges, ["a", "b"], "left"), "slopes"
    )
    ascent_edges = graph.groupBy("a").agg(F.max("height_b")["node"].alias("b"))
    labels = _merge_minor_peaks(connected_components(ascent_edges), graph)

    labeled = nodes.join(labels, "node")
    sizes = labeled.groupBy("component").agg(
        F.sum("mass").alias("community_size"),
        F.min(struct(*features)).alias("first_box"),
    )
    sort_keys = [desc("community_size"), "first_box"]
    community_ids = with_running_totals(sizes, [], sort_keys, {"community": lit(1)})
    label_cols = ["community", "community_size"]
    bin_labels = lookup_join(labeled, community_ids, ["component"]).select(
        "node", *label_cols
    )
    bin_labels = materialize(bin_labels.withColumnRenamed("node", "_box"), "box-labels")
    return lookup_join(binned, bin_labels, ["_box"]).select(*df.columns, *label_cols)


def _bin_points(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a bin id ``_box``, and a ``node`` per bin with mass, variance and center.

    All points start in one bin. Oversized bins are repeatedly split on a grid scaled to their spread.
    """
    variance = " + ".join(f"var_pop(`{name}`)" for name in features)
    aggs = [expr("count(*) as mass"), expr(f"{variance} as variance")]
    aggs += [avg(name).alias(name) for name in features]
    binned = df.withColumn("_box", lit(0).cast("long"))
    target_size = None
    while True:
        bins = materialize(binned.groupBy("_box").agg(*aggs), "boxes")
        target_size = (
            target_size
            or math.sqrt(bins.agg(F.sum("mass")).first()[0] or 1) / RESOLUTION
        )
        oversized = bins.where(f"mass > {4 * target_size} and variance > 0")
        if oversized.isEmpty():
            return binned, bins.withColumnRenamed("_box", "node")
        side_length = sqrt(col("variance") * 12 / len(features))
        width = side_length / F.pow(col("mass") / target_size, 1 / len(features))
        grids = oversized.select(
            "_box", array(*features).alias("_center"), width.alias("_width")
        )
        cell = (
            f"floor((`{x}` - _center[{axis}]) / _width)"
            for axis, x in enumerate(features)
        )
        child_bin = xxhash64("_box", *map(expr, cell)).alias("_box")
        binned = lookup_join(binned, grids, ["_box"], "left").select(
            *df.columns, child_bin
        )


def _neighbor_edges(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build ranked edges from each node ``a`` to itself and its neighbors ``b``.

    Each edge carries the mass and variance of ``b``.
    """
    neighbor_cols = [f"neighbor_{name}" for name in features]
    # Count identical points once, since duplicates are not evidence of a cluster.
    nodes = nodes.withColumn("mass", expr("if(variance > 0, mass, 1)"))
    src_nodes = nodes.select(*features, "node").toDF(*features, "a")
    stat_cols = ["mass", "variance"]
    dst_nodes = nodes.select(*features, "node", *stat_cols).toDF(
        *neighbor_cols, "b", *stat_cols
    )
    neighbors = nearest_neighbors(nodes, features, MAX_NEIGHBORS)
    edges = neighbors.join(src_nodes, list(features)).join(dst_nodes, neighbor_cols)
    self_loops = nodes.selectExpr(
        "node as a", "node as b", *stat_cols, "0L as rank", "0D as dist_sq"
    )
    return self_loops.unionByName(edges.select(*self_loops.columns))


def _with_densities(edges: DataFrame, n_features: int) -> DataFrame:
    """Add lower (``height``) and upper (``ceiling``) bounds on the log density at ``a``.

    Only edges within the neighborhood that maximizes the lower bound are kept. For a small, compact
    cluster that neighborhood is the cluster itself, so its long outgoing edges are pruned.
    """
    running_window = "over (partition by a order by rank)"
    node_window = "over (partition by a)"
    cumulative = edges.selectExpr(
        "*",
        f"sum(mass) {running_window} as support",
        f"sum(mass * (dist_sq + variance)) {running_window} / support + 1e-300 as spread",
        f"max(rank) {node_window} as last_rank",
    )
    is_eligible = (
        f"rank >= {MIN_NEIGHBORS} and support >= {MIN_SUPPORT} or rank = last_rank"
    )
    log_density = (
        f"if({is_eligible}, ln(support) - ln(spread) * {n_features} / 2, null)"
    )
    margin = f"{STANDARD_ERRORS} / sqrt(support)"
    with_bounds = cumulative.selectExpr(
        "*",
        f"max(struct({log_density} - {margin} as level, rank)) {node_window} as best",
        f"min({log_density} + {margin}) {node_window} as ceiling",
    )
    return with_bounds.where("rank <= best.rank").selectExpr(
        "a",
        "b",
        "mass",
        "struct(best.level as level, a as node) as height",
        "greatest(ceiling, best.level) as ceiling",
    )


def _merge_minor_peaks(labels: DataFrame, graph: DataFrame) -> DataFrame:
    """Merge each low-prominence basin into a basin with a higher peak, via the highest saddle."""
    nodes = graph.where("a = b").selectExpr(
        "a", "height as peak", "mass", "1L as nodes"
    )
    edges = graph.selectExpr("a", "b", "least(ceiling, ceiling_b) as level", "two_way")
    basins = relabel(nodes, ["a"], labels)
    saddles = relabel(edges, ["a", "b"], labels)
    saddles = saddles.selectExpr("stack(2, a, b, b, a) as (a, b)", "level", "two_way")
    basin_aggs = ("max(peak) as peak", "sum(mass) as mass", "sum(nodes) as nodes")
    saddle_aggs = ("max(level) as level", "coalesce(sum(two_way), 0) as two_way")
    excess_outgoing = f"(int(a != b) - {MAX_ISOLATED_CONNECTIVITY}) * two_way"
    is_isolated = (
        f"nodes <= {MAX_NEIGHBORS} and mass >= {MIN_ISOLATED_POINTS} and outward <= 0"
    )
    while True:
        basins = materialize(basins.groupBy("a").agg(*map(expr, basin_aggs)), "hills")
        saddles = materialize(
            saddles.groupBy("a", "b").agg(*map(expr, saddle_aggs)), "passes"
        )
        candidates = (
            saddles.selectExpr(
                "*", f"sum({excess_outgoing}) over (partition by a) as outward"
            )
            .join(basins, "a")
            .join(basins.selectExpr("a as b", "peak as beyond"), "b")
            .where(f"peak < beyond and peak.level - level <= ln({MIN_PEAK_RATIO})")
            .where(f"not ({is_isolated})")
        )
        merge_targets = candidates.groupBy("a").agg(
            F.max(struct("level", "b"))["b"].alias("b")
        )
        merges = materialize(merge_targets, "merges")
        if merges.isEmpty():
            return labels
        merged = connected_components(merges)
        labels = materialize(relabel(labels, ["component"], merged), "communities")
        basins = relabel(basins, ["a"], merged)
        saddles = relabel(saddles, ["a", "b"], merged)
