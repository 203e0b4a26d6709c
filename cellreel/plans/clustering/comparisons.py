"""Comparisons of cell populations by signature markers, sorting gates and tissue abundance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from cellreel.functions.numbers import finite_or_null, zero_if_within
from cellreel.functions.statistics import t_test_p_value
from cellreel.functions.text import trim
from cellreel.operators.centroids import assign_clusters
from cellreel.operators.gates import fit_gates
from cellreel.operators.ranking import with_running_totals
from cellreel.plans.clustering.common import read_labeled_cells, read_centroids
from cellreel.plans.clustering.populations import cluster_shares_per_sample
from cellreel.plans.cytometry.common import (
    FEATURES,
    marker_name,
    explode_markers,
    read_points,
)
from cellreel.sources.sinks import require_path_absent, write_csv_file
from cellreel.sources.tables import MARKERS, read_table
from cellreel.workspace import cached, materialize, new_scratch_path

TISSUE_COLUMN = "c06"
# Standard errors and test results below this tolerance are treated as floating-point noise.
NEGLIGIBLE = 1e-9


def population_signature_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each population and marker.

    ``auc`` is the probability that one of the population's ``n`` finite values exceeds one of the
    ``n_rest`` others, counting ties as half. Deriving it from rank sums avoids comparing pairs.
    """
    cells = assign_clusters(
        read_points(spark, data_dir), read_centroids(spark, data_dir, "known_centroids")
    )
    value_counts = (
        cells.select("cluster_id", explode_markers(MARKERS))
        .groupBy("marker", finite_or_null("value").alias("value"), "cluster_id")
        .agg(count(finite_or_null("value")).alias("n"))
        .groupBy("marker", "value")
        .agg(
            F.sum("n").alias("tied"),
            expr("collect_list(struct(cluster_id, n)) as clusters"),
        )
    )
    ranked = with_running_totals(
        value_counts, ["marker"], ["value"], {"rank": col("tied")}
    )
    rank_sums = (
        ranked.select("marker", "tied", "rank", "rank_total", inline("clusters"))
        .groupBy("cluster_id", marker_name(MARKERS).alias("marker"), "rank_total")
        .agg(F.sum("n").alias("n"), expr("sum(n * (rank - tied / 2)) as below"))
        .selectExpr("*", "rank_total - n as n_rest")
    )
    auc = "try_divide(try_divide(below, n) - n / 2, n_rest) as auc"
    return rank_sums.selectExpr("cluster_id", "marker", "n", "n_rest", auc)


def population_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sorting gate (marker ranges) per population and report its purity, recovery and F1."""
    with cached(
        read_labeled_cells(spark, data_dir).select("cluster_id", *FEATURES)
    ) as cells:
        gates = fit_gates(cells, FEATURES)
    return gates.selectExpr(
        "*",
        "n_correct / n_gated as purity",
        "n_correct / n as recovery",
        "2 * n_correct / (n + n_gated) as f1",
    )


def compare_tissue_populations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each population for differential abundance by tissue, and write a single CSV file.

    Uses Welch's t-test of each tissue against all others, with samples as replicates. Samples with
    a missing or conflicting tissue in the experiments table are excluded.
    """
    output = output or new_scratch_path(spark, "tissue-comparison")
    require_path_absent(spark, output)
    experiments = read_table(spark, data_dir, "experiments")
    trimmed = experiments.select(
        trim("sample_id").alias("sample_id"), trim(TISSUE_COLUMN).alias("name")
    )
    unique_tissue = expr("if(min(name) = max(name), min(name), null) as tissue")
    tissues = (
        trimmed.where("name != ''").groupBy("sample_id").agg(unique_tissue).dropna()
    )
    shares = cluster_shares_per_sample(spark, data_dir).join(tissues, "sample_id")
    results = materialize(_welch_tests(_one_vs_rest_stats(shares)), "tissue-tests")
    write_csv_file(results, output, ["tissue", "cluster_id"])
    return results


def _one_vs_rest_stats(shares: DataFrame) -> DataFrame:
    """Summarize each cluster's shares for every tissue and for all other tissues combined.

    Both groups get a count, a mean and a sum of squared deviations.
    """
    moments = (
        "count(*) as n",
        "avg(share) as mean",
        "var_pop(share) * count(*) as squares",
    )
    bounds = ("min(share) as low", "max(share) as high")
    tissue_stats = shares.groupBy("tissue", "cluster_id").agg(
        *map(expr, moments + bounds)
    )
    preceding_frame = "rows between unbounded preceding and 1 preceding"
    preceding_window = (
        f"over (partition by cluster_id order by tissue {preceding_frame})"
    )
    following_window = (
        f"over (partition by cluster_id order by tissue desc {preceding_frame})"
    )
    cluster_window = "over (partition by cluster_id)"
    pooled = tissue_stats.selectExpr(
        "*",
        f"sum(n) {cluster_window} - n as n_rest",
        f"sum(n * mean) {cluster_window} / sum(n) {cluster_window} as pool_mean",
        f"least(min(low) {preceding_window}, min(low) {following_window}) as rest_low",
        f"greatest(max(high) {preceding_window}, max(high) {following_window}) as rest_high",
    )
    # Derive the rest by subtracting the tissue from the pooled totals. Special-case a rest whose
    # shares are all equal, where the subtraction would leave floating-point noise.
    sum_sq = "squares + n * pow(mean - pool_mean, 2)"
    rest_mean = "if(rest_low = rest_high, rest_low, pool_mean - shift) as rest_mean"
    rest_sum_sq = f"greatest(sum({sum_sq}) {cluster_window} - ({sum_sq}) - n_rest * shift * shift, 0)"
    return pooled.selectExpr(
        "*", "try_divide(n * (mean - pool_mean), n_rest) as shift"
    ).selectExpr(
        "*", rest_mean, f"if(rest_low = rest_high, 0, {rest_sum_sq}) as rest_squares"
    )


def _welch_tests(group_stats: DataFrame) -> DataFrame:
    t_stats = group_stats.selectExpr(
        "*",
        "try_divide(squares, n * (n - 1)) as own_error",
        "try_divide(rest_squares, n_rest * (n_rest - 1)) as rest_error",
        "own_error + rest_error as error",
        f"if(sqrt(error) >= {NEGLIGIBLE}, (mean - rest_mean) / sqrt(error), null) as t",
        "try_divide(pow(own_error, 2), n - 1) + try_divide(pow(rest_error, 2), n_rest - 1) spread",
    )
    p_value = t_test_p_value("t", expr("try_divide(error * error, spread)"))
    return t_stats.select(
        "tissue",
        "cluster_id",
        col("n").alias("n_samples"),
        col("mean").alias("mean_share"),
        col("rest_mean").alias("rest_share"),
        zero_if_within(col("t"), NEGLIGIBLE).alias("t_statistic"),
        zero_if_within(p_value, NEGLIGIBLE).alias("p_value"),
    )
