"""Output writers. They never overwrite or delete data, and fail if the output path exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cellreel.functions.text import join_with_tabs
from cellreel.sources import filesystem


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` exists, before any work is spent computing the output."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"output {path} already exists")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines to a new directory and return a DataFrame that reads it back."""
    df.write.json(path, mode="errorifexists", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_tsv_file(
    df: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column | str]
) -> None:
    """Write a single sorted TSV part file to a new directory, without a header or quoting.

    A single task writes the file, so use this for final summaries rather than record-level data.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order)
    sorted_df.select(join_with_tabs(*columns)).write.mode("errorifexists").text(path)


def write_csv_file(df: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write a final summary to a new directory as one sorted RFC 4180 CSV file with a header."""
    sorted_df = df.repartition(1).sortWithinPartitions(*order)
    sorted_df.write.csv(path, mode="errorifexists", header=True, escape='"')
