"""Shared helpers for measurement validation, point selection and researcher attribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit, posexplode

from cellreel.functions.numbers import is_finite
from cellreel.functions.text import split_and_trim, trim
from cellreel.sources.records import MEASUREMENT_CSV, read_records
from cellreel.sources.tables import read_table

# Inclusive bounds for valid forward and side scatter.
MIN_SCATTER = 1
MAX_SCATTER = 150_000
SCATTER_COLUMNS = ("fsc_a", "ssc_a")
# Markers used as clustering features, in coordinate order.
FEATURES = ("ly6c", "cd11b", "sca1")
RESEARCHER_SEPARATOR = ";"


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements table and trim its sample ids."""
    return read_table(spark, data_dir, "measurements").withColumn(
        "sample_id", trim("sample_id")
    )


def valid(measurements: DataFrame) -> DataFrame:
    """Filter to rows whose forward and side scatter are both non-null and within bounds."""
    bounds = f"between {MIN_SCATTER} and {MAX_SCATTER}"
    return measurements.where(
        " and ".join(f"{name} {bounds}" for name in SCATTER_COLUMNS)
    )


def to_points(measurements: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Filter to valid rows in which all ``features`` are finite."""
    all_finite = lit(True)
    for name in features:
        all_finite &= is_finite(name)
    return valid(measurements).where(all_finite)


def read_points(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the valid stored measurements with finite ``features`` as points for clustering."""
    return to_points(read_measurements(spark, data_dir), features)


def parse_points(
    lines: DataFrame, also: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse measurement lines into points for clustering, including any extra fields in ``also``."""
    return to_points(
        read_records(
            lines, MEASUREMENT_CSV, [*also, *SCATTER_COLUMNS, *FEATURES], strict
        )
    )


def parse_scatter(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the sample id and scatter fields from measurement lines. Markers are not validated."""
    return read_records(lines, MEASUREMENT_CSV, ["sample_id", *SCATTER_COLUMNS], strict)


def explode_markers(markers: Sequence[str]) -> Column:
    """Explode marker columns into (marker, value) rows, using the marker's index as a cheap key."""
    return posexplode(array(*markers)).alias("marker", "value")


def marker_name(markers: Sequence[str]) -> Column:
    """Map the ``marker`` index from :func:`explode_markers` back to the marker name."""
    return lit(list(markers))[col("marker")]


def count_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Count valid measurements per sample as ``n``, omitting samples with none."""
    return valid(measurements).groupBy("sample_id").agg(count("*").alias("n"))


def explode_researchers(experiments: DataFrame) -> DataFrame:
    """Explode each sample's researcher list into rows, keeping empty and duplicate names."""
    names = explode(split_and_trim("researchers", RESEARCHER_SEPARATOR))
    return experiments.select(
        trim("sample_id").alias("sample_id"), names.alias("researcher")
    )


def count_researcher_listings(experiments: DataFrame) -> DataFrame:
    """Count listings per sample and researcher. Each listing is attributed the full sample."""
    listings = explode_researchers(experiments)
    return listings.groupBy("sample_id", "researcher").agg(
        count("*").alias("n_listings")
    )


def sum_researcher_counts(
    sample_listings: DataFrame, sample_counts: DataFrame
) -> DataFrame:
    """Sum the sample counts ``n`` for each researcher, weighted by ``n_listings``."""
    joined = sample_listings.join(sample_counts, "sample_id")
    return joined.groupBy("researcher").agg(expr("sum(n * n_listings) as n"))
