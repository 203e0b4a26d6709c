"""Tests that every job expressible in SQL matches its reference query in DuckDB."""

import pytest

from cellreel.plans.clustering import sql as clustering_sql
from cellreel.plans.cytometry import sql as cytometry_sql
from cellreel.plans.ingest import sql as ingest_sql
from cellreel.plans.movies import sql as movie_sql
from cellreel.plans.reports import REPORTS
from tests.support import assert_same_rows, run_sql

EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for module in (ingest_sql, movie_sql, cytometry_sql, clustering_sql)
    for name in REPORTS
    if hasattr(module, name.upper())
} | {
    "load_ratings": ingest_sql.DELIVERED_RATINGS,
    "export_most_rated_lists": movie_sql.MOST_RATED_LISTS,
    "export_researcher_ranking": cytometry_sql.RESEARCHER_RANKING_LINES,
    "filter_valid_measurements": cytometry_sql.VALID_MEASUREMENTS,
    "assign_cells_to_centroids": clustering_sql.LABELED_CELLS,
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_result_matches_sql(spark, data_dir, name):
    expected = run_sql(data_dir, EXPECTED_SQL[name])
    assert len(expected) > 0
    assert_same_rows(REPORTS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    sorted(REPORTS.keys() - EXPECTED_SQL.keys() - {"gaussian_mixture_populations"}),
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []
