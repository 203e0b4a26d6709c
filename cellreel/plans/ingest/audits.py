"""Data quality audits that report records the jobs would silently drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from cellreel.functions.text import trim
from cellreel.plans.cytometry.common import read_measurements, valid
from cellreel.plans.movies.common import read_movie_tables
from cellreel.sources import records
from cellreel.sources.deliveries import Delivery
from cellreel.sources.tables import read_table

LAYOUTS = {
    "movie_lines": records.MOVIE_CSV,
    "rating_lines": records.RATING_CSV,
    "experiment_lines": records.EXPERIMENT_CSV,
    "measurement_lines": records.MEASUREMENT_CSV,
}
PROBLEMS = (records.BLANK, records.BAD_SHAPE, records.BAD_NUMBER)


def audit(files: Delivery, layout: records.Layout) -> DataFrame:
    """Count each file's lines by parse status and report its first malformed line number."""
    parsed = records.parse_lines(files.numbered().lines, layout, layout.required)
    status = when(files.is_header(), "header").otherwise(coalesce("problem", lit("ok")))
    status_names = ("header", *PROBLEMS, "ok")
    status_counts = [
        expr(f"count_if(verdict = '{name}') as n_{name}") for name in status_names
    ]
    first_bad_line = F.min(when(col("verdict").isin(*PROBLEMS), col("line_no")))
    return (
        parsed.withColumn("verdict", status)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *status_counts,
            first_bad_line.alias("first_bad_line"),
        )
    )


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file against its layout and count the lines jobs would drop or fail on."""
    reports = []
    for name, layout in LAYOUTS.items():
        report = audit(Delivery.from_table(spark, data_dir, name), layout)
        reports.append(report.select(lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched movie and sample ids, with the number of rows the jobs' joins drop for each."""
    movies, ratings = read_movie_tables(spark, data_dir)
    experiment_keys = read_table(spark, data_dir, "experiments").select(
        trim("sample_id")
    )
    measurement_keys = valid(read_measurements(spark, data_dir)).select("sample_id")
    unmatched_movie_ids = _find_unmatched_keys(
        movies=movies.select("movie_id"), ratings=ratings.select("movie_id")
    )
    return unmatched_movie_ids.unionByName(
        _find_unmatched_keys(experiments=experiment_keys, measurements=measurement_keys)
    )


def _find_unmatched_keys(**keys_by_source: DataFrame) -> DataFrame:
    """Return keys present in only one of two single-column DataFrames. Null keys never match."""
    left, right = (
        keys.toDF("join_key")
        .groupBy("join_key")
        .agg(expr(f"struct('{source}' as source, count(*) as n_rows) as {source}"))
        for source, keys in keys_by_source.items()
    )
    joined = left.join(right, "join_key", "full")
    unmatched = joined.where(
        " or ".join(f"{source} is null" for source in keys_by_source)
    )
    with_source = unmatched.withColumn("side", coalesce(*keys_by_source))
    return with_source.select("side.source", "join_key", "side.n_rows")
