"""Quality filtering by outlier detection on text statistics, per language and source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, sqrt, to_json

from cellreel.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_squared_distance,
)
from cellreel.llm.text_statistics import text_statistics
from cellreel.llm.words import select_texts
from cellreel.operators.joins import lookup_join
from cellreel.workspace import materialize

# Maps each variance-stabilized statistic to its minimum standard deviation. Without this floor,
# a single symbol would make a document an outlier in a source that rarely contains any.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_non_letters / word_chars))": 0.07,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support: float = 0.75,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Documents that are too short or too repetitive fail the base rules. For the rest, ``distance``
    is the Mahalanobis distance from the robust estimate for their ``group_cols`` group. They are
    kept if the squared distance is at most the chi-square quantile at ``confidence``.

    Null texts are treated as empty, so they fail the base rules and have a null distance. Texts are
    not truncated. Null is a valid grouping value. Documents with identical statistics, such as
    duplicates, count once in the estimate and get the same result. A group's only document is never
    an outlier. Empty input gives empty output, and other columns are ignored.
    """
    cohort = to_json(array(*(col(name).cast("string") for name in group_cols)))
    stats = materialize(
        text_statistics(select_texts(docs, cohort.alias("cohort"))), "statistics"
    )
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {max(min_words, 1)} or {is_repetitive}"
    feature_cols = {
        f"x{i}": expr(f"if(base_failed, null, {x})") for i, x in enumerate(FEATURES)
    }
    featurized = stats.withColumn("base_failed", expr(fails_base_rules)).withColumns(
        feature_cols
    )

    points = (
        featurized.where("not base_failed").select("cohort", *feature_cols).distinct()
    )
    estimates = fit_mcd(materialize(points, "points"), list(FEATURES.values()), support)
    joined = lookup_join(featurized, estimates, ["cohort"], "left")
    cutoff = chi_square_quantile(confidence, len(FEATURES))
    return with_squared_distance(joined, len(FEATURES)).select(
        *stats.drop("cohort").columns,
        "base_failed",
        sqrt("dist_sq").alias("distance"),
        (~col("base_failed") & (col("dist_sq") <= cutoff)).alias("kept"),
    )
