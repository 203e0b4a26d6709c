"""Individual steps of the counting job on the stored tables, for inspection and further analysis."""

from pyspark.sql import DataFrame, SparkSession

from cellreel.plans.cytometry.common import (
    FEATURES,
    SCATTER_COLUMNS,
    sum_researcher_counts,
    explode_researchers,
    count_researcher_listings,
    read_measurements,
    valid,
    count_valid_measurements,
)
from cellreel.plans.cytometry.researchers import in_credit_order
from cellreel.sources.sinks import write_table, write_tsv_file
from cellreel.sources.tables import read_table
from cellreel.workspace import new_scratch_path


def analysis_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sample id, scatter columns and three clustering features from all measurements."""
    return read_measurements(spark, data_dir).select(
        "sample_id", *SCATTER_COLUMNS, *FEATURES
    )


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis columns of valid measurements. Marker values do not affect validity."""
    return valid(analysis_columns(spark, data_dir))


def filter_valid_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid measurements as a table with the six analysis columns."""
    return write_table(
        valid_measurements(spark, data_dir), output or new_scratch_path(spark, "valid")
    )


def count_valid_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid measurements per sample, omitting samples with none."""
    return count_valid_measurements(read_measurements(spark, data_dir))


def explode_sample_researchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sample's researcher list into rows, keeping empty and duplicate names."""
    return explode_researchers(read_table(spark, data_dir, "experiments"))


def join_researchers_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join researcher listing counts to valid measurement counts on ``sample_id``."""
    listings = count_researcher_listings(read_table(spark, data_dir, "experiments"))
    return listings.join(count_valid_per_sample(spark, data_dir), "sample_id")


def sum_counts_per_researcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid stored measurements attributed to each researcher."""
    listings = count_researcher_listings(read_table(spark, data_dir, "experiments"))
    return sum_researcher_counts(listings, count_valid_per_sample(spark, data_dir))


def researcher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank researchers by their count of valid stored measurements, descending."""
    return in_credit_order(sum_counts_per_researcher(spark, data_dir))


def export_researcher_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the researcher ranking to a single TSV file and return its lines."""
    output = output or new_scratch_path(spark, "researcher-ranking")
    ranking = researcher_ranking(spark, data_dir)
    write_tsv_file(ranking, output, ranking.columns, order=["position"])
    return spark.read.text(output).toDF("line")
