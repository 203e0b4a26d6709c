"""Bias and low-rank models for a sparse matrix in coordinate format (two keys and a value).

Both models alternate between the two keys. Each half-step joins the entries with one side's
parameters and aggregates by the other key, so hot keys are combined before the shuffle and the
parameters stay distributed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit

from cellreel.operators.joins import RepeatedLookupJoin
from cellreel.operators.kmeans import validate_iterations
from cellreel.workspace import RollingScratchTable, cached, materialize


@dataclass(frozen=True)
class Biases:
    """The global ``mean`` (None for empty input) and a bias table for each of the two keys.

    Each table has the key, its bias ``offset``, and the count ``n`` and raw ``average`` of its values.
    """

    mean: float | None
    first: DataFrame
    second: DataFrame


def fit_biases(
    entries: DataFrame,
    first_key: str,
    second_key: str,
    value_col: str,
    damping: float,
    iterations: int,
) -> Biases:
    """Fit value = mean + first key's bias + second key's bias.

    Each iteration updates the first key's biases, then the second's, to
    sum(residuals) / (count + ``damping``). Damping shrinks the biases of rare keys towards zero.
    """
    validate_iterations(iterations)
    with (
        cached(entries.select(first_key, second_key, value_col)) as entries,
        RepeatedLookupJoin(entries, [first_key], iterations) as by_first,
        RepeatedLookupJoin(entries, [second_key], iterations) as by_second,
    ):
        [(mean,)] = entries.agg(avg(value_col)).collect()
        residual = col(value_col) - (mean or 0.0) - col("offset")
        bias = (F.sum(residual) / (count("*") + damping)).alias("offset")
        aggs = [bias, count("*").alias("n"), avg(value_col).alias("average")]

        with_second_bias = entries.withColumn("offset", lit(0.0))
        scratch_table = RollingScratchTable(entries.sparkSession, "offsets")
        for _ in range(iterations):
            first_biases = scratch_table.replace(
                with_second_bias.groupBy(first_key).agg(*aggs)
            )
            with_first_bias = by_first.join(first_biases.select(first_key, "offset"))
            second_biases = with_first_bias.groupBy(second_key).agg(*aggs)
            with_second_bias = by_second.join(
                second_biases.select(second_key, "offset")
            )
        return Biases(mean, first_biases, second_biases)


def truncated_svd(
    entries: DataFrame,
    row_key: str,
    col_key: str,
    value_col: str,
    rank: int,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Compute a factor ``vector`` for every row key and column key by truncated SVD.

    Missing entries are treated as zero. The dot product of a row and a column vector is the low-rank
    estimate of their entry. Uses block power iteration (Halko, Martinsson and Tropp, 2011).
    """
    validate_iterations(iterations)
    factor_cols = [f"f{i}" for i in range(rank)]
    products = [expr(f"sum(`{value_col}` * {name}) as {name}") for name in factor_cols]
    init_exprs = [
        f"hash({seed}, '{name}', `{col_key}`) / {2**31}D as {name}"
        for name in factor_cols
    ]
    with (
        cached(entries.select(row_key, col_key, value_col)) as entries,
        RepeatedLookupJoin(entries, [row_key], iterations) as by_row,
        RepeatedLookupJoin(entries, [col_key], iterations) as by_col,
    ):
        col_factors = entries.select(col_key).distinct().selectExpr("*", *init_exprs)
        scratch_table = RollingScratchTable(entries.sparkSession, "factors")
        for _ in range(iterations):
            row_factors = by_col.join(col_factors).groupBy(row_key).agg(*products)
            col_factors = scratch_table.replace(
                by_row.join(row_factors).groupBy(col_key).agg(*products)
            )
            col_factors = _orthonormalize(col_factors, col_key, factor_cols)
        row_factors = materialize(
            by_col.join(col_factors).groupBy(row_key).agg(*products), "factors"
        )
    vector = array(*factor_cols).alias("vector")
    return row_factors.select(row_key, vector), col_factors.select(col_key, vector)


def _orthonormalize(factors: DataFrame, key: str, factor_cols: list[str]) -> DataFrame:
    """Orthonormalize the factor columns. Linearly dependent directions become zero."""
    dot_products = ", ".join(
        f"coalesce(sum({a} * {b}), 0)" for a in factor_cols for b in factor_cols
    )
    [(gram,)] = factors.selectExpr(f"array({dot_products})").collect()
    eigenvalues, eigenvectors = np.linalg.eigh(np.reshape(gram, (len(factor_cols), -1)))
    norms = np.sqrt(
        np.where(eigenvalues > 1e-13 * eigenvalues.max(), eigenvalues, np.inf)
    )
    projections = [
        " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(weights, factor_cols)
        )
        for weights in (eigenvectors / norms).T.tolist()
    ]
    return factors.selectExpr(f"`{key}`", *projections).toDF(key, *factor_cols)
