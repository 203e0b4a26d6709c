"""End-to-end tests of the CLI commands, from CSV input to output. All input is synthetic."""

import json
import logging
import os
from pathlib import Path

import pytest

from cellreel.cli import main
from tests import made_up
from tests.made_up import (
    from_epoch_seconds,
    make_cell,
    csv_line,
    make_experiment,
    write_csv_files,
    write_tables,
)
from tests.support import collect_sorted_rows

MOVIES = [
    "1,Alpha (1990),Drama| Comedy",
    '2,"Beta, The (1991)",Drama',
    "3,Gamma (1992),Fable",
    "4,Alpha (1990),Drama",
    "5,Unrated (1993),Heist",
    "6,too short",
]
RATINGS = [
    "10,1,4.0,1",
    "11,1,3.0,2",
    "10,2,5.0,3",
    "10,3,2.0,4",
    "12,4,1.0,5",
    "13,3,oops,6",
    "14,1",
]
EXPERIMENTS = [
    make_experiment("s1", "Ann; Bo"),
    make_experiment("s2", "Bo;Bo"),
    make_experiment("s3", "Cy"),
]
FIRST_SHARD_CELLS = [
    make_cell("s1", 0, fsc_a=1, ssc_a=1),
    make_cell("s1", 99, fsc_a=0),
    make_cell("s2", 2),
]
SECOND_SHARD_CELLS = [
    make_cell("s1", 3, ssc_a=150_000),
    make_cell("s3", 99, ssc_a=150_001),
    make_cell("s9", 10),
]

MOVIE_INPUT_ARGS = "--movies {}/movies.csv --ratings {}/ratings.csv"
MEASUREMENT_FILES = "--measurements {}/shard_*.csv"
EXPERIMENT_FILE = "--experiments {}/experiments.csv"
START_CENTROIDS_PATH = "{}/start_centroids.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``{}`` with a directory containing all test inputs."""
    header = made_up.MEASUREMENT_HEADER
    write_csv_files(
        tmp_path,
        movies=[made_up.MOVIE_HEADER, *MOVIES],
        ratings=[made_up.RATING_HEADER, *RATINGS],
        experiments=[
            made_up.EXPERIMENT_HEADER,
            *map(csv_line, EXPERIMENTS),
            "s1,cut short",
        ],
        shard_1=[header, *map(csv_line, FIRST_SHARD_CELLS), header],
        shard_2=[header, *map(csv_line, SECOND_SHARD_CELLS)],
    )
    write_tables(
        tmp_path,
        movies=[("1", "Alpha", "Drama")],
        ratings=[("10", "1", 2.0, from_epoch_seconds(0))],
        experiments=[make_experiment("s1", "Di")],
        measurements=[make_cell(" s1", 0), make_cell("s1", 1)],
        start_centroids=[(1, 0, 0, 0), (2, 3, 0, 0)],
    )
    return lambda command: main(
        [arg.replace("{}", str(tmp_path)) for arg in command.split()]
    )


def read_output_lines(output_dir: Path) -> list[str]:
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def read_output_records(output_dir: Path) -> list[tuple]:
    return sorted(
        tuple(json.loads(line).values()) for line in read_output_lines(output_dir)
    )


@pytest.mark.parametrize(
    ("option", "drama"), [("", (3.25, 4)), ("--no-quotes", (8 / 3, 3))]
)
def test_genre_averages(run, tmp_path, option, drama):
    assert (
        run(f"average_rating_per_genre {MOVIE_INPUT_ARGS} --output {{}}/out {option}")
        == 0
    )
    expected = [("Comedy", 3.5, 2), ("Drama", *drama), ("Fable", 2.0, 1)]
    assert read_output_records(tmp_path / "out") == expected


def test_title_totals_merge_duplicate_titles(run, tmp_path):
    assert (
        run(f"rating_totals_per_title_genre {MOVIE_INPUT_ARGS} --output {{}}/out") == 0
    )
    assert read_output_records(tmp_path / "out") == [
        ("Alpha (1990)", "Comedy", 7.0, 2),
        ("Alpha (1990)", "Drama", 8.0, 3),
        ("Gamma (1992)", "Fable", 2.0, 1),
    ]


def test_top_movies_count_lines_regardless_of_rating_value(run, tmp_path):
    assert (
        run(f"top_movies_per_genre {MOVIE_INPUT_ARGS} --top 2 --output {{}}/out") == 0
    )
    assert read_output_records(tmp_path / "out") == [
        ("Comedy", [{"title": "Alpha (1990)", "n": 2}]),
        (
            "Drama",
            [{"title": "Alpha (1990)", "n": 2}, {"title": "Alpha (1990)", "n": 1}],
        ),
        ("Fable", [{"title": "Gamma (1992)", "n": 2}]),
    ]


def test_researcher_counts(run, tmp_path):
    inputs = f"{MEASUREMENT_FILES} {EXPERIMENT_FILE} --strict"
    assert run(f"valid_measurements_per_researcher {inputs} --output {{}}/out") == 0
    assert read_output_lines(tmp_path / "out") == ["Bo\t4", "Ann\t2"]


def test_clusters_are_logged_written_and_resumed(run, tmp_path, caplog):
    fit_command = f"cluster_measurements {MEASUREMENT_FILES} --iterations 1"
    with caplog.at_level(logging.INFO, "cellreel"):
        assert (
            run(f"{fit_command} --start {START_CENTROIDS_PATH} --output {{}}/first")
            == 0
        )
    assert run(f"{fit_command} --resume {{}}/first --output {{}}/second") == 0
    assert (
        "iteration 1: {'1': [0.0, 0.0, 0.0], '2': [5.0, 0.0, 0.0]}" in caplog.messages
    )
    assert read_output_lines(tmp_path / "first") == [
        "1\t1\t0.0\t0.0\t0.0",
        "2\t3\t5.0\t0.0\t0.0",
    ]
    assert read_output_lines(tmp_path / "second") == [
        "1\t2\t1.0\t0.0\t0.0",
        "2\t2\t6.5\t0.0\t0.0",
    ]


def test_trimmed_clusters_with_random_initialization(run, tmp_path):
    options = "--clusters 1 --iterations 2 --keep 0.5"
    assert (
        run(
            f"cluster_measurements_trimmed {MEASUREMENT_FILES} {options} --output {{}}/out"
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["1\t2\t2.5\t0.0\t0.0"]


@pytest.mark.parametrize(
    "command",
    [
        f"valid_measurements_per_researcher {EXPERIMENT_FILE}",
        "cluster_measurements --iterations 1",
        "cluster_measurements_trimmed --iterations 1",
    ],
)
def test_malformed_line_fails_only_in_strict_mode(run, tmp_path, capsys, command):
    write_csv_files(tmp_path, shard_3=[csv_line(make_cell("s1", fsc_a="12.5"))])
    assert run(f"{command} {MEASUREMENT_FILES} --strict --output {{}}/out") == 1
    assert (
        f"malformed line (bad_number) in file:{tmp_path}/shard_3.csv"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()
    assert run(f"{command} {MEASUREMENT_FILES} --output {{}}/out") == 0


def test_existing_output_is_not_overwritten(run, tmp_path, capsys):
    write_csv_files(tmp_path / "out", precious=["keep me"])
    assert run(f"top_movies_per_genre {MOVIE_INPUT_ARGS} --output {{}}/out") == 1
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["precious.csv"]


@pytest.mark.parametrize(
    ("command", "table", "columns", "expected"),
    [
        ("audit_files --files {}/ratings.csv --layout rating_lines", "", "n_ok", [5]),
        ("load_lines --files {}/shard_2.csv", "", "line_no", [1, 2, 3, 4]),
        ("load_ratings --ratings {}/ratings.csv", "rejected", "line_no", [7, 8]),
        ("load_movie_genres --movies {}/movies.csv", "", "line_no", [2, 2, 3, 4, 5, 6]),
        (f"load_sample_researchers {EXPERIMENT_FILE}", "", "n_listings", [1, 1, 1, 2]),
        ("report filter_valid_measurements --data {}", "", "sample_id", ["s1", "s1"]),
        ("report kmeans_history --data {} --set iterations=1", "", "n", [0, 2]),
    ],
)
def test_commands_that_write_tables(
    spark, run, tmp_path, command, table, columns, expected
):
    assert run(f"{command} --output {{}}/out") == 0
    output_df = spark.read.parquet(str(tmp_path / "out" / table))
    assert [value for (value,) in collect_sorted_rows(output_df, columns)] == expected


MOVIE_TABLE = "--movie-table {}/movies.parquet"
RATING_TABLE = "--rating-table {}/ratings.parquet"
MEASUREMENT_TABLE = "--measurement-table {}/measurements.parquet"
EXPERIMENT_TABLE = "--experiment-table {}/experiments.parquet"
RATING_FILES = "--ratings {}/rating*.csv"
STATEFUL_JOB_CASES = [
    (
        f"load_measurement_shards {MEASUREMENT_FILES}",
        "measurements.ly6c",
        [0, 2, 3, 10, 99, 99],
    ),
    (
        f"upsert_ratings {RATING_TABLE} {RATING_FILES}",
        "ratings.rating",
        [1, 2, 3, 4, 5],
    ),
    (
        f"merge_movie_catalog {MOVIE_TABLE} --movies {{}}/movies.csv",
        "movies.movie_id",
        [*"12345"],
    ),
    (
        f"refresh_genre_averages {MOVIE_TABLE} {RATING_TABLE} {RATING_FILES}",
        "averages.n",
        [3],
    ),
    (
        f"refresh_researcher_counts {MEASUREMENT_TABLE} {EXPERIMENT_TABLE} {MEASUREMENT_FILES} {EXPERIMENT_FILE}",
        "credits.n_after",
        [0, 4, 6],
    ),
    (
        f"stream_current_genre_averages {MOVIE_TABLE} {RATING_TABLE}",
        "averages.avg_rating",
        [2],
    ),
    (f"stream_weekly_genre_activity {MOVIE_TABLE} {RATING_TABLE}", "weeks.n", [1]),
    (f"stream_top_movies_per_genre {MOVIE_TABLE} {RATING_FILES}", "top_movies.n", [2]),
    (
        f"stream_researcher_counts {MEASUREMENT_FILES} {EXPERIMENT_TABLE} --files-per-batch 1",
        "counts.n",
        [2],
    ),
    (
        f"stream_label_cells {MEASUREMENT_FILES} {MEASUREMENT_TABLE} --centroids {START_CENTROIDS_PATH}",
        "cells.line_no",
        [2, 2, 4, 4],
    ),
    (
        f"stream_kmeans {MEASUREMENT_FILES} --centroids {START_CENTROIDS_PATH}",
        "centroids.ly6c",
        [0, 5],
    ),
]


MONTHLY_REFRESH_CASES = [
    (
        f"refresh_genre_averages {MOVIE_TABLE} {RATING_TABLE} --ratings",
        "averages.n",
        [3],
    ),
    (
        f"refresh_researcher_counts {MEASUREMENT_TABLE} {EXPERIMENT_TABLE} {EXPERIMENT_FILE} --measurements",
        "credits.n_after",
        [0, 4, 4],
    ),
    ("load_measurement_shards --measurements", "measurements.line_no", [2, 2]),
    (
        f"stream_label_cells {MEASUREMENT_TABLE} --centroids {START_CENTROIDS_PATH} --measurements",
        "cells.line_no",
        [2, 2],
    ),
]


def test_daily_yields_order_days_numerically(spark, run, tmp_path):
    valid = csv_line(make_cell(" s"))
    invalid = csv_line(make_cell("s", fsc_a=0))
    write_csv_files(
        tmp_path / "day=10", p1=[made_up.MEASUREMENT_HEADER, valid], p2=[invalid]
    )
    write_csv_files(
        tmp_path / "day=9", p1=[valid, valid], p2=[valid, csv_line(make_cell(""))]
    )
    assert (
        run("sample_yield_by_delivery --measurements {}/day=*/p*.csv --output {}/out")
        == 0
    )
    actual = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    assert actual == [("", 9, 1, 1, 1), ("s", 9, 3, 3, 2), ("s", 10, 1, 4, 3)]
