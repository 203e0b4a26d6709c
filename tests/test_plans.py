"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from cellreel.operators.centroids import (
    MAX_INLINE_COORDINATES,
    Centroids,
    assign_clusters,
)
from cellreel.plans.clustering.common import read_labeled_cells
from cellreel.plans.clustering.populations import (
    cluster_silhouette,
    nearest_cells_per_cluster,
)
from cellreel.plans.cytometry.common import FEATURES, parse_points, read_points
from cellreel.plans.cytometry.steps import count_valid_per_sample
from cellreel.plans.ingest.audits import LAYOUTS
from cellreel.plans.movies.rankings import movie_popularity_ranking
from cellreel.plans.movies.steps import most_rated_per_genre
from cellreel.plans.movies.users import top_genres_per_user
from cellreel.sources.records import read_records
from cellreel.sources.tables import read_table
from tests.support import settings

# The JVM interprets larger methods instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    full_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 1_000,
    }
    with settings(spark, full_plan_conf):
        yield explain


def test_scan_pushes_down_scatter_filters_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(count_valid_per_sample(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(fsc_a,1)" in plan
        and "LessThanOrEqual(ssc_a,150000)" in plan
    )
    assert "ReadSchema: struct<sample_id:string,fsc_a:bigint,ssc_a:bigint>" in plan


def test_cluster_assignment_avoids_shuffles_joins_and_python_udfs(
    spark, sample_dir, plan_of
):
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(read_labeled_cells(spark, sample_dir))
    )


def test_filters_do_not_duplicate_line_split(spark, sample_dir, plan_of):
    points = parse_points(read_table(spark, sample_dir, "measurement_lines"))
    assert plan_of(points).count("split(") == 1


@pytest.mark.parametrize("report", [most_rated_per_genre, nearest_cells_per_cluster])
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of, report):
    assert re.search(
        "Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(report(spark, sample_dir))
    )


def test_global_ranking_avoids_single_partition(spark, sample_dir, plan_of):
    assert "SinglePartition" not in plan_of(movie_popularity_ranking(spark, sample_dir))


def test_catalog_over_broadcast_limit_uses_salted_join(
    spark, sample_dir, tight_limits, plan_of
):
    plan = plan_of(top_genres_per_user(spark, sample_dir))
    assert re.search(r"SortMergeJoin \[movie_id#\d+, _salt", plan)


def test_generated_methods_stay_under_jit_size_limit(spark, sample_dir, plan_of):
    max_inline_centroids = Centroids.uniform(
        MAX_INLINE_COORDINATES // len(FEATURES), FEATURES, seed=1
    )
    dfs = [
        assign_clusters(read_points(spark, sample_dir), max_inline_centroids).where(
            "cluster_id = 1"
        ),
        cluster_silhouette(spark, sample_dir),
    ]
    for name, layout in LAYOUTS.items():
        dfs.append(read_records(read_table(spark, sample_dir, name), layout))
    for df in dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
