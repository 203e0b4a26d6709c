"""Tests for reading text files, parsing lines and persisting state. All input is synthetic."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc

from cellreel.functions.text import WHITE_SPACE, trim
from cellreel.sources import filesystem
from cellreel.sources.deliveries import Delivery
from cellreel.sources.records import (
    MEASUREMENT_CSV,
    MOVIE_CSV,
    RATING_CSV,
    parse_lines,
    read_records,
)
from cellreel.sources.sinks import write_tsv_file
from cellreel.workspace import (
    RollingScratchTable,
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_dir,
)
from tests.made_up import make_line_rows, make_cell, csv_line, write_csv_files
from tests.support import make_df, collect_sorted_rows, settings


def make_lines_df(spark, *lines):
    return make_df(
        spark, make_line_rows(file=lines), "file_name string, line_no long, line string"
    )


def test_trim_removes_only_surrounding_whitespace(spark):
    texts = ["", "a", "~", "a \t b", "\xe9", "\N{ZERO WIDTH SPACE}a", "\x1fa\x00"]
    rows = [
        (f"{space}{text}{space}", text)
        for text in texts
        for space in ["", *WHITE_SPACE]
    ]
    trimmed = make_df(spark, rows, "padded string, text string").select(
        trim("padded"), "text"
    )
    assert all(actual == expected for actual, expected in trimmed.collect())


def test_quotes_are_parsed_unless_quoting_is_disabled(spark):
    lines = make_lines_df(
        spark, '1,"Beta, The",A', '2,"Say ""hi""",B', '3,stray",C', "4,,"
    )
    expected_parsed = [("1", "Beta, The"), ("2", 'Say "hi"'), ("4", "")]
    expected_raw = [("2", '"Say ""hi"""'), ("3", 'stray"'), ("4", "")]
    assert (
        collect_sorted_rows(read_records(lines, MOVIE_CSV), "movie_id", "title")
        == expected_parsed
    )
    assert (
        collect_sorted_rows(
            read_records(lines, MOVIE_CSV.with_quoting(False)), "movie_id", "title"
        )
        == expected_raw
    )


def test_parse_lines_validates_only_selected_fields_but_always_checks_shape(spark):
    lines = make_lines_df(spark, "1,2,3,4", "1,2,oops,4", "1,2,3", "\t")
    for columns, expected_problem in ((["movie_id"], None), (["rating"], "bad_number")):
        problems = collect_sorted_rows(
            parse_lines(lines, RATING_CSV, columns), "line_no", "problem"
        )
        assert problems == [
            (1, None),
            (2, expected_problem),
            (3, "bad_shape"),
            (4, "blank"),
        ]


def test_all_measurement_fields_are_cast_to_schema_types(spark):
    line = ",".join([" s ", "1", "-2", "ovf", *(f" {n}.5" for n in range(13))])
    [record] = read_records(make_lines_df(spark, line), MEASUREMENT_CSV).collect()
    assert record == ("file.csv", 1, "s", 1, -2, None, *(n + 0.5 for n in range(13)))


@pytest.mark.parametrize(
    "line", ["", csv_line(make_cell("s")[:-1]), csv_line(make_cell("s", fsc_a="12.5"))]
)
def test_strict_read_fails_on_malformed_line_even_if_filtered_out(spark, line):
    records = read_records(
        make_lines_df(spark, line), MEASUREMENT_CSV, ["fsc_a"], strict=True
    )
    with pytest.raises(SparkRuntimeException, match="malformed line .* in file.csv"):
        records.where("fsc_a > 100").count()


def test_header_is_read_from_first_nonempty_file_by_name(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path, a=[], b=["head", "x", "head"], c=["other", "head", "y" * 5_000]
    )
    delivery = Delivery.from_files(spark, f"{input_dir}/*.csv")
    assert delivery.header == "head"
    assert collect_sorted_rows(delivery.body(), "line") == [
        ("other",),
        ("x",),
        ("y" * 5_000,),
    ]
    assert Delivery.from_files(spark, input_dir, has_header=False).body().count() == 6


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 9 else "" for n in range(1, 400)]
    write_csv_files(tmp_path, **{"a b+c%": lines})
    (tmp_path / "windows.csv").write_bytes(b"one\r\ntwo")
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    other_rows = [
        *make_line_rows(windows=["one", "two"]),
        ("zipped.csv.gz", 1, "packed"),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        delivery = Delivery.from_files(spark, str(tmp_path))
        assert delivery.header == "line 1"
        expected = make_line_rows(**{"a b+c%": lines}) + other_rows
        expected_with_paths = [
            (f"file:{tmp_path}/{name}", *rest) for name, *rest in expected
        ]
        assert collect_sorted_rows(delivery.numbered().lines) == expected_with_paths


def test_files_with_same_name_are_numbered_independently(spark, tmp_path):
    write_csv_files(tmp_path / "may", shard=["a much longer first line", "x"])
    write_csv_files(tmp_path / "june", shard=["head", "y"])
    delivery = Delivery.from_files(spark, f"{tmp_path}/*/*.csv")
    assert delivery.header == "head"
    assert collect_sorted_rows(delivery.numbered().body()) == [
        (f"file:{tmp_path}/june/shard.csv", 2, "y"),
        (f"file:{tmp_path}/may/shard.csv", 1, "a much longer first line"),
        (f"file:{tmp_path}/may/shard.csv", 2, "x"),
    ]


def test_tsv_output_is_single_sorted_file_and_preserves_empty_fields(spark, tmp_path):
    df = (
        spark.range(50)
        .repartition(5)
        .selectExpr("id", "string(null) as gap", "'\"' as quote")
    )
    write_tsv_file(df, str(tmp_path / "out"), df.columns, [desc("id")])
    [part_file] = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines() == [
        f'{n}\t\t"' for n in reversed(range(50))
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        path = new_scratch_path(spark, "passing")
        spark.range(3).write.parquet(path)
    assert path.startswith(get_shared_dir(spark)) and not filesystem.exists(spark, path)
    assert outer_df.count() == 3


def test_previous_table_is_deleted_only_after_replacement_is_written(spark):
    rolling_table = RollingScratchTable(spark, "numbers")
    old_df = rolling_table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        rolling_table.replace(
            old_df.selectExpr("if(id < 2, id, raise_error('stopped')) as id")
        )
    with scratch_scope(spark):
        new_df = rolling_table.replace(
            materialize(old_df.selectExpr("id + 1 as id"), "raised")
        )
    assert collect_sorted_rows(new_df) == [(1,), (2,), (3,)]
    assert not any(filesystem.exists(spark, path) for path in old_df.inputFiles())


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
