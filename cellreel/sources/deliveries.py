"""Read delivered text files as one row per line, either directly or from a raw lines table."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from cellreel.operators.joins import lookup_join
from cellreel.sources.tables import build_file_stream_reader, read_table
from cellreel.workspace import materialize


@dataclass(frozen=True)
class Delivery:
    """The raw lines of a set of input files and their shared header.

    ``lines`` has ``file_name`` and ``line`` columns. ``file_name`` is the full path, which
    distinguishes files with the same name in different directories. The header is the first line
    of the first file by name. Files are often concatenated, so every line equal to it is treated
    as a header.
    """

    lines: DataFrame
    header: str | None = None

    @classmethod
    def from_files(
        cls, spark: SparkSession, pattern: str, has_header: bool = True
    ) -> "Delivery":
        """Read a file, a directory, or all files that match a glob pattern."""
        text_df = spark.read.text(pattern)
        return cls(
            _select_line_columns(text_df),
            _read_first_line(text_df) if has_header else None,
        )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Delivery":
        """Create a delivery from a DataFrame of (file_name, line_no, line) rows."""
        # The first scan reads two narrow columns; the second uses predicate pushdown to read
        # a single row group.
        sort_keys = ["file_name", "line_no"]
        first = lines.select(*sort_keys).orderBy(*sort_keys).first()
        if first is None:
            return cls(lines)
        is_first = (col("file_name") == first.file_name) & (
            col("line_no") == first.line_no
        )
        return cls(lines, lines.where(is_first).orderBy(*sort_keys).first().line)

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str, name: str) -> "Delivery":
        """Read one of the ``*_lines`` tables in a data directory."""
        return cls.from_lines(read_table(spark, data_dir, name))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession associated with ``lines``."""
        return self.lines.sparkSession

    def is_header(self) -> Column:
        """Return a predicate that matches lines equal to the header."""
        return col("line").eqNullSafe(self.header)

    def body(self) -> DataFrame:
        """Return the non-header lines."""
        return self.lines.where(~self.is_header())

    def numbered(self) -> "Delivery":
        """Return a copy of this delivery with a ``line_no`` column."""
        return Delivery(with_line_numbers(self.lines), self.header)


def read_line_stream(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive. A file is never split across micro-batches."""
    return _select_line_columns(
        build_file_stream_reader(spark, files_per_batch).text(pattern)
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` column with each line's 1-based position in its file.

    A large file is read as multiple input splits, so no task sees the whole file. A line's number
    is its position within its split plus the line counts of the preceding splits. The lines are
    materialized first so that counting and numbering see the same splits, even if the cluster is
    resized in between.
    """
    if "line_no" in lines.columns:
        return lines
    split_keys = ["file_name", "split_start"]
    indexed = materialize(
        lines.withColumn("serial", monotonically_increasing_id()), "lines"
    )
    stats = indexed.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = stats.select(
        *split_keys, (running_count - col("n") - col("first")).alias("shift")
    )
    with_offsets = lookup_join(indexed, materialize(offsets, "shifts"), split_keys)
    return with_offsets.selectExpr("file_name", "serial + shift + 1 as line_no", "line")


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes paths but leaves "+" as is, which url_decode would turn into a space.
    encoded_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(encoded_path).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def _read_first_line(text_df: DataFrame) -> str | None:
    for path in sorted(text_df.inputFiles(), key=unquote):
        # A URI without a host has three slashes in inputFiles() but one in _metadata.file_path.
        in_file = col("_metadata.file_path").isin(path, path.replace(":///", ":/", 1))
        if row := text_df.where(
            in_file & (col("_metadata.file_block_start") == 0)
        ).first():
            return row.value
    return None
