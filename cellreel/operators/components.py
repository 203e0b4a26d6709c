"""Connected components by randomized contraction.

In each round, every task merges the nodes connected by its local edges, and the edges are rewritten
between the merged nodes. Representatives are chosen at random, so even a long chain shrinks by a
constant factor per round (Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cellreel.operators.blocks import coalesce_batches
from cellreel.operators.joins import lookup_join
from cellreel.session import rows_per_task
from cellreel.workspace import RollingScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the non-null edges (a, b) with a representative of its ``component``.

    Use a self-loop to include an isolated node. The edges are read at most twice.
    """
    round_labels: list[DataFrame] = []
    scratch_table = RollingScratchTable(edges.sparkSession, "contracted")
    while True:
        representatives = materialize(
            _choose_representatives(edges, seed=len(round_labels)), "leaders"
        )
        round_labels.append(representatives.select("node", "component"))
        if representatives.where("disputed").isEmpty():
            break
        contracted = relabel(edges.select("a", "b"), ["a", "b"], representatives).where(
            "a != b"
        )
        canonical_edges = contracted.selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )
        edges = scratch_table.replace(canonical_edges.distinct())

    labels = round_labels.pop()
    for previous_labels in reversed(round_labels):
        labels = scratch_table.replace(relabel(previous_labels, ["component"], labels))
    return labels


def relabel(df: DataFrame, columns: Sequence[str], labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``columns`` with their components. Unlabeled nodes are unchanged."""
    for column in columns:
        lookup = labels.selectExpr(f"node as {column}", "component as _label")
        joined = lookup_join(
            df, lookup, [column], "left", costly_rows=column != columns[0]
        )
        df = joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
    return df


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash in its task-local components.

    A node is ``disputed`` if its tasks choose different representatives. The algorithm has
    converged when no node is disputed.
    """
    target_rows = rows_per_task(edges.sparkSession)

    def find_local_representatives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, target_rows):
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), dtype=np.int64)
            hashes[codes] = np.append(table["draw_a"], table["draw_b"])
            order = np.argsort(hashes)
            ranks = np.argsort(order)
            roots = order[
                _min_reachable_nodes(*ranks[codes].reshape(2, -1), len(nodes))[ranks]
            ]
            yield pa.record_batch(
                {"node": nodes, "leader": nodes.take(roots), "draw": hashes[roots]}
            )

    node_type = dict(edges.dtypes)["a"]
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b as a, a as b)))"
    )
    # Rebalancing keeps a node's edges in one partition, unless there are too many for one task.
    # Sorting makes the output deterministic across task retries.
    sorted_edges = symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a", "b")
    hashed = sorted_edges.selectExpr(
        "*", f"xxhash64({seed}, a) as draw_a", f"xxhash64({seed}, b) as draw_b"
    )
    candidates = hashed.mapInArrow(
        find_local_representatives, f"node {node_type}, leader {node_type}, draw bigint"
    )
    return candidates.groupBy("node").agg(
        expr("min_by(leader, draw) as component"),
        expr("min(leader) < max(leader) as disputed"),
    )


def _min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node id reachable from each node, given edges between zero-based ids."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
