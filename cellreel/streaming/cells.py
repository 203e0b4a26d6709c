"""Streaming researcher counts, cell labels and centroids computed from measurement lines."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.joins import lookup_join
from cellreel.operators.kmeans import Step, inlier_cutoffs
from cellreel.operators.online_kmeans import update_by_group
from cellreel.plans.clustering.common import DEFAULT_KEEP_FRACTION, read_centroids
from cellreel.plans.cytometry.common import (
    sum_researcher_counts,
    count_researcher_listings,
    parse_points,
    parse_scatter,
    read_points,
    count_valid_measurements,
)
from cellreel.sources.deliveries import with_line_numbers
from cellreel.sources.records import MEASUREMENT_CSV, get_rejected_lines
from cellreel.sources.tables import read_table, stream_table
from cellreel.sources.versioned import VersionedTables
from cellreel.streaming.runner import BatchChanges, current_table, start_stateful_query
from cellreel.workspace import new_scratch_path

COUNTS_SCHEMA = "researcher string, n bigint"
CELLS_SCHEMA = (
    "file_name string, line_no bigint, sample_id string,"
    " cluster_id bigint, dist_sq double, is_outlier boolean"
)


def maintain_researcher_counts(
    lines: DataFrame,
    experiments: DataFrame,
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``counts`` table of valid measurements per researcher.

    Lines that do not parse as measurements, including headers, go to the ``rejected`` table.
    """

    def process_batch(batch: DataFrame, state: VersionedTables) -> BatchChanges:
        batch = with_line_numbers(batch)
        batch_counts = sum_researcher_counts(
            count_researcher_listings(experiments),
            count_valid_measurements(parse_scatter(batch)),
        )
        counts = (
            state.read_with("counts", batch_counts)
            .groupBy("researcher")
            .agg(F.sum("n").alias("n"))
        )
        rejected = get_rejected_lines(batch, MEASUREMENT_CSV)
        return BatchChanges(replace={"counts": counts}, append={"rejected": rejected})

    return start_stateful_query(lines, state_dir, process_batch, interval)


def maintain_labeled_cells(
    lines: DataFrame,
    stored_cells: DataFrame,
    centroids: Centroids,
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming cell to the ``cells`` table with its cluster ID and an outlier flag.

    A cell is an outlier if it is farther from its centroid than the nearest 90% of the cluster's
    stored cells, or if the cluster has too few stored cells to compute a cutoff. Cutoffs are
    persisted on the first run and never recomputed.
    """
    initial_state = VersionedTables(lines.sparkSession, state_dir)
    initial_state.require_note("centroids", centroids.to_json())
    if "cutoffs" not in initial_state:
        cutoffs = inlier_cutoffs(
            assign_clusters(stored_cells, centroids), DEFAULT_KEEP_FRACTION
        )
        initial_state.commit(
            replace={"cutoffs": cutoffs}, notes={"centroids": centroids.to_json()}
        )

    def process_batch(batch: DataFrame, state: VersionedTables) -> BatchChanges:
        labeled = assign_clusters(
            parse_points(with_line_numbers(batch), also=["sample_id"]), centroids
        )
        cells = lookup_join(
            labeled, state.read("cutoffs"), ["cluster_id"], "left"
        ).selectExpr(
            "file_name",
            "line_no",
            "sample_id",
            "cluster_id",
            "dist_sq",
            "coalesce(dist_sq > cutoff, true) as is_outlier",
        )
        return BatchChanges(append={"cells": cells})

    return start_stateful_query(lines, state_dir, process_batch, interval)


def maintain_centroids(
    lines: DataFrame,
    initial_centroids: Centroids,
    state_dir: str,
    interval: str | None = None,
    shards_per_commit: int | None = None,
) -> StreamingQuery:
    """Maintain the ``centroids`` table with online k-means, updating after every shard.

    Each shard's cells are assigned using the centroids from before that shard. A centroid is the
    running mean of all cells assigned to it. ``lines`` must deliver all pending shards in one
    micro-batch so they are processed in file name order regardless of timestamp. Centroids are
    committed at the end of the micro-batch and after every ``shards_per_commit`` shards.
    """
    spark = lines.sparkSession

    def build_changes(
        totals: np.ndarray, last_shard: str | None = None
    ) -> BatchChanges:
        """Build the centroid update. An interrupted micro-batch resumes after ``last_shard``."""
        metadata = {
            "centroids": initial_centroids.to_json(),
            "totals": totals.tolist(),
            "last_shard": last_shard,
        }
        return BatchChanges(
            {"centroids": Step.from_totals(initial_centroids, totals).to_frame(spark)},
            notes=metadata,
        )

    def process_batch(batch: DataFrame, state: VersionedTables) -> BatchChanges:
        cells = parse_points(batch)
        totals = np.array(state.notes["totals"])
        if state.notes["last_shard"] is not None:
            cells = cells.where(col("file_name") > state.notes["last_shard"])
        for totals, last_shard in update_by_group(
            cells, "file_name", initial_centroids, totals, shards_per_commit
        ):
            if last_shard is not None:
                build_changes(totals, last_shard).commit_to(state)
        return build_changes(totals)

    initial_state = VersionedTables(spark, state_dir)
    initial_state.require_note("centroids", initial_centroids.to_json())
    if "centroids" not in initial_state:
        build_changes(
            np.zeros((len(initial_centroids.ids), 2 + len(initial_centroids.features)))
        ).commit_to(initial_state)
    return start_stateful_query(lines, state_dir, process_batch, interval)


def stream_researcher_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available lines and return valid measurement counts per researcher."""
    state_dir = state_dir or new_scratch_path(spark, "researcher-counts")
    lines = stream_table(spark, data_dir, "measurement_lines")
    experiments = read_table(spark, data_dir, "experiments")
    maintain_researcher_counts(lines, experiments, state_dir).awaitTermination()
    return current_table(spark, state_dir, "counts", COUNTS_SCHEMA)


def stream_label_cells(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each streamed cell with its cluster ID and an outlier flag based on stored cells."""
    state_dir = state_dir or new_scratch_path(spark, "labeled-cells")
    lines = stream_table(spark, data_dir, "measurement_lines")
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    maintain_labeled_cells(
        lines, read_points(spark, data_dir), known_centroids, state_dir
    ).awaitTermination()
    return current_table(spark, state_dir, "cells", CELLS_SCHEMA)


def stream_kmeans(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the known centroids updated with each available shard in file name order."""
    state_dir = state_dir or new_scratch_path(spark, "centroids")
    lines = stream_table(spark, data_dir, "measurement_lines")
    known_centroids = read_centroids(spark, data_dir, "known_centroids")
    maintain_centroids(lines, known_centroids, state_dir).awaitTermination()
    return VersionedTables(spark, state_dir).read("centroids")
