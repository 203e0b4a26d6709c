"""Schemas and readers for the stored tables.

Each table is a file or directory named ``<name>.parquet`` under the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# The marker channels of a measurement, in file order.
MARKERS = tuple("c04 c05 c06 sca1 cd11b c09 c10 c11 ly6c c13 c14 c15 c16 c17".split())
# The free-text columns of the experiment sheet, in file order.
EXPERIMENT_NOTE_COLUMNS = ("c02", "c03", "c04", "c05", "c06", "c07")

_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_CENTROIDS_SCHEMA = "cluster_id bigint, ly6c double, cd11b double, sca1 double"
_NOTE_COLUMNS_DDL = ", ".join(f"{name} string" for name in EXPERIMENT_NOTE_COLUMNS)
_MARKER_COLUMNS_DDL = ", ".join(f"{name} double" for name in MARKERS)

SCHEMAS = {
    "movie_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "experiment_lines": _LINES_SCHEMA,
    "measurement_lines": _LINES_SCHEMA,
    "movies": "movie_id string, title string, genres string",
    "ratings": "user_id string, movie_id string, rating double, ts timestamp",
    "experiments": f"sample_id string, {_NOTE_COLUMNS_DDL}, researchers string",
    "measurements": f"sample_id string, fsc_a bigint, ssc_a bigint, {_MARKER_COLUMNS_DDL}",
    "start_centroids": _CENTROIDS_SCHEMA,
    "known_centroids": _CENTROIDS_SCHEMA,
    "trial_starts": f"trial_id bigint, {_CENTROIDS_SCHEMA}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a stream of its existing files, followed by newly arriving ones."""
    # The braces make the path a glob pattern, which can match a single file or a directory.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", name)


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the table ``name``."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
