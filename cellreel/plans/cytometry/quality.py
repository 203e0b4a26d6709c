"""Quality control of the stored measurements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from cellreel.functions.numbers import finite_or_null, zero_if_within
from cellreel.operators.joins import lookup_join
from cellreel.operators.selection import cumulative_counts
from cellreel.plans.cytometry.common import (
    FEATURES,
    MAX_SCATTER,
    MIN_SCATTER,
    SCATTER_COLUMNS,
    marker_name,
    explode_markers,
    read_measurements,
    read_points,
    valid,
)
from cellreel.sources.tables import MARKERS
from cellreel.workspace import materialize

SCATTER_BINS = 100
# The rank error of a quantile estimate is at most 1 / 500 of the sample's point count.
QUANTILE_ACCURACY = 500


def sample_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's valid rows, invalid rows by failure reason, and duplicate rows."""
    measurements = read_measurements(spark, data_dir)
    status = (
        when(isnull("fsc_a") | isnull("ssc_a"), "missing")
        .when(least(*SCATTER_COLUMNS) < MIN_SCATTER, "low")
        .when(greatest(*SCATTER_COLUMNS) > MAX_SCATTER, "high")
        .otherwise("valid")
    )
    distinct_rows = measurements.groupBy(*measurements.columns).count()
    status_counts = [
        expr(f"sum(if(verdict = '{name}', count, 0)) as n_{name}")
        for name in ("missing", "low", "high", "valid")
    ]
    return (
        distinct_rows.withColumn("verdict", status)
        .groupBy("sample_id")
        .agg(
            expr("sum(count) as n_rows"),
            *status_counts,
            expr("sum(if(verdict = 'valid', count, 0)) / sum(count) as valid_share"),
            expr("sum(count - 1) as n_repeats"),
        )
    )


def marker_stats_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range per marker over each sample's valid cells."""
    cells = valid(read_measurements(spark, data_dir)).where("sample_id is not null")

    def summarize_marker(marker: str) -> Column:
        return struct(
            lit(marker).alias("marker"),
            count(marker).alias("n"),
            (count("*") - count(marker)).alias("n_unusable"),
            zero_if_within(avg(marker), 1e-7).alias("mean_value"),
            zero_if_within(stddev_samp(marker), 1e-7).alias("sd_value"),
            F.min(marker).alias("min_value"),
            F.max(marker).alias("max_value"),
        )

    cleaned = cells.withColumns({marker: finite_or_null(marker) for marker in MARKERS})
    summaries = cleaned.groupBy("sample_id").agg(
        array(*map(summarize_marker, MARKERS)).alias("markers")
    )
    return summaries.select("sample_id", inline("markers"))


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100 x 100 forward/side scatter histogram. Bins -1 and 100 hold out-of-range values."""
    return (
        read_measurements(spark, data_dir)
        .dropna(subset=SCATTER_COLUMNS)
        .groupBy(
            _scatter_bin("fsc_a").alias("fsc_bin"),
            _scatter_bin("ssc_a").alias("ssc_bin"),
        )
        .agg(count("*").alias("n"), count_distinct("sample_id").alias("n_samples"))
    )


def sample_marker_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the pooled cells per sample and marker.

    A sample's empirical CDF is constant between its observed values, so the maximum difference
    occurs at or just below one of them. The pooled CDF is only looked up at those values.
    """
    points = read_points(spark, data_dir).where("sample_id is not null")
    marker_values = points.select("sample_id", explode_markers(FEATURES))
    cdf_exprs = ["n_up_to / n as up_to", "(n_up_to - n_equal) / n as below"]
    pooled_cdf = cumulative_counts(marker_values, ["marker"], "value").selectExpr(
        "marker", "value", *cdf_exprs
    )
    pooled_cdf = materialize(
        pooled_cdf.toDF("marker", "value", "pool_up_to", "pool_below"), "pool"
    )
    sample_counts = cumulative_counts(
        marker_values, ["sample_id", "marker"], "value", max_distinct=pooled_cdf.count()
    )
    return (
        lookup_join(
            sample_counts.selectExpr("*", *cdf_exprs), pooled_cdf, ["marker", "value"]
        )
        .groupBy("sample_id", "marker", "n")
        .agg(
            expr("max(greatest(up_to - pool_up_to, pool_below - below)) as ks_distance")
        )
        .withColumn("marker", marker_name(FEATURES))
    )


def approx_marker_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th marker percentiles per sample, for comparing staining."""
    points = read_points(spark, data_dir).where("sample_id is not null")
    quantile_exprs = [
        percentile_approx(name, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(name)
        for name in FEATURES
    ]
    return (
        points.groupBy("sample_id")
        .agg(count("*").alias("n"), *quantile_exprs)
        .unpivot(["sample_id", "n"], FEATURES, "marker", "p")
        .selectExpr(
            "sample_id", "marker", "n", "p[0] as p05", "p[1] as p50", "p[2] as p95"
        )
    )


def _scatter_bin(name: str) -> Column:
    bin_width = (MAX_SCATTER - MIN_SCATTER + 1) // SCATTER_BINS
    return (
        when(col(name) < MIN_SCATTER, -1)
        .when(col(name) > MAX_SCATTER, SCATTER_BINS)
        .otherwise(expr(f"int(({name} - {MIN_SCATTER}) div {bin_width})"))
    )
