"""Tests that incremental and streaming results are unaffected by batching, failures and reruns.

The malformed lines are synthetic test data.
"""

import os
from contextlib import contextmanager
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellreel.operators.kmeans import Points
from cellreel.plans.clustering import sql as clustering_sql
from cellreel.plans.clustering.common import read_centroids
from cellreel.plans.clustering.fits import kmeans_history
from cellreel.plans.ingest import merges
from cellreel.plans.ingest import sql as ingest_sql
from cellreel.plans.sql import FEATURES, IS_POINT, parse_measurement_records
from cellreel.sources import filesystem
from cellreel.sources.tables import stream_table
from cellreel.streaming import cells, ratings
from cellreel.streaming import sql as stream_sql
from tests.brute_force import update_centers, nearest_centers
from tests.made_up import (
    MEASUREMENT_HEADER,
    make_line_rows,
    from_epoch_seconds,
    make_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

STREAMING_JOBS = [
    (
        ratings.stream_current_genre_averages,
        stream_sql.CURRENT_GENRE_AVERAGES,
        "ratings",
    ),
    (ratings.stream_weekly_genre_activity, stream_sql.WEEKLY_GENRE_ACTIVITY, "ratings"),
    (
        ratings.stream_top_movies_per_genre,
        stream_sql.TOP_MOVIES_PER_GENRE,
        "rating_lines",
    ),
    (cells.stream_researcher_counts, stream_sql.RESEARCHER_COUNTS, "measurement_lines"),
    (cells.stream_label_cells, stream_sql.LABELED_CELLS, "measurement_lines"),
]


def parametrize_jobs(jobs):
    names = [job.__name__ for job, _, _ in jobs]
    return pytest.mark.parametrize(("job", "sql", "source"), jobs, ids=names)


@contextmanager
def stopped_at_commit(number: int = 1, published: bool = False):
    """Inject and expect a failure just before commit `number`, or just after it if `published`."""
    original_publish = filesystem.publish_text
    commit_calls = []

    def publish_with_failure(*args):
        commit_calls.append(args)
        if len(commit_calls) < number or published:
            original_publish(*args)
        if len(commit_calls) == number:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(filesystem, "publish_text", publish_with_failure)
        yield


def split_into_three_batches(source: str) -> list[list[tuple]]:
    """Split a table's edge-case rows into three batches, keeping files whole and in name order."""
    rows = make_edge_case_tables()[source]
    if source == "ratings":
        return [rows[:200], rows[200:400], rows[400:]]
    names = sorted({row[0] for row in rows})
    return [
        [row for row in rows if row[0] in batch]
        for batch in (names[:1], names[1:2], names[2:])
    ]


@parametrize_jobs(STREAMING_JOBS)
def test_stream_matches_sql(spark, sample_dir, job, sql, source):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, sql))


def test_small_upsert_writes_only_changed_ratings(spark, tmp_path):
    existing_ratings = [
        (str(user), "m", 1.0, from_epoch_seconds(5)) for user in range(1_000)
    ]
    lines = make_line_rows(small=["7,m,4,6", "8,m,4,4"])
    input_dir = write_tables(tmp_path, ratings=existing_ratings, rating_lines=lines)
    merged = merges.upsert_ratings(spark, input_dir, str(tmp_path / "state"))
    files = sorted(tmp_path.glob("state/data/ratings/*/*/*.parquet"))
    assert [pq.read_metadata(path).num_rows for path in files] == [1_000, 1]
    action_counts = collect_sorted_rows(merged.groupBy("action", "rating").count())
    assert action_counts == [("kept", 1, 999), ("updated", 4, 1)]


def test_catalog_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    with stopped_at_commit():
        merges.merge_movie_catalog(spark, awkward_dir, str(tmp_path))
    merged = merges.merge_movie_catalog(spark, awkward_dir, str(tmp_path))
    rerun = merges.merge_movie_catalog(spark, awkward_dir, str(tmp_path))
    assert_same_rows(merged, run_sql(awkward_dir, ingest_sql.MERGE_MOVIE_CATALOG))
    assert_same_rows(rerun.drop("action"), merged.drop("action"))
    assert collect_sorted_rows(rerun.select("action").distinct()) == [
        ("absent",),
        ("unchanged",),
    ]


def test_interrupted_fit_resumes_from_last_checkpoint(
    spark, awkward_dir, sample_dir, tmp_path
):
    with stopped_at_commit(4, published=True):
        kmeans_history(spark, awkward_dir, str(tmp_path))
    with mock.patch.object(
        Points, "step", autospec=True, side_effect=Points.step
    ) as step_spy:
        resumed = kmeans_history(spark, awkward_dir, str(tmp_path))

    assert step_spy.call_count == 6
    assert_same_rows(resumed, run_sql(awkward_dir, clustering_sql.KMEANS_HISTORY))
    with pytest.raises(ValueError, match="other centroids"):
        kmeans_history(spark, sample_dir, str(tmp_path))


def expected_streaming_centroids(input_dir: str) -> np.ndarray:
    known_centroids = run_sql(
        input_dir, "FROM known_centroids ORDER BY cluster_id"
    ).to_pandas()
    records = run_sql(
        input_dir,
        f"FROM {parse_measurement_records('measurement_lines')} WHERE {IS_POINT}",
    )
    centers = known_centroids[FEATURES].values
    points = np.empty((0, 3))
    labels = np.empty(0, int)
    for _, shard in records.to_pandas().groupby("file_name"):
        labels = np.append(labels, nearest_centers(shard[FEATURES].values, centers)[0])
        points = np.vstack([points, shard[FEATURES].values])
        centers = update_centers(points, labels, centers)
    return np.column_stack(
        [
            known_centroids.cluster_id,
            np.bincount(labels, minlength=len(known_centroids)),
            centers,
        ]
    )


def test_streaming_kmeans_processes_shards_in_name_order(spark, data_dir):
    actual = collect_sorted_rows(cells.stream_kmeans(spark, data_dir))
    np.testing.assert_allclose(actual, expected_streaming_centroids(data_dir))


def test_streaming_kmeans_resumes_mid_batch(spark, tmp_path):
    first, second, third = split_into_three_batches("measurement_lines")
    input_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"measurement_lines": first}
    )
    state_dir = str(tmp_path / "state")
    cells.stream_kmeans(spark, input_dir, state_dir)
    write_tables(tmp_path, measurement_lines=second + third)
    lines = stream_table(spark, input_dir, "measurement_lines")
    known_centroids = read_centroids(spark, input_dir, "known_centroids")
    with stopped_at_commit(2, published=True):
        cells.maintain_centroids(
            lines, known_centroids, state_dir, shards_per_commit=1
        ).awaitTermination()
    actual = collect_sorted_rows(cells.stream_kmeans(spark, input_dir, state_dir))
    np.testing.assert_allclose(actual, expected_streaming_centroids(input_dir))
