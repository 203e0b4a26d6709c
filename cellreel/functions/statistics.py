"""Tail probability functions that are not built into Spark."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Enough terms of the continued fraction for double precision, at any degrees of freedom.
_MAX_TERMS = 400


def t_test_p_value(t: Column | str, dof: Column | str) -> Column:
    """Return the two-sided Student's t p-value for any positive ``dof``. Nulls propagate."""

    @arrow_udf("double")
    def p_value(t: pa.Array, dof: pa.Array) -> pa.Array:
        values = two_sided_tail(
            *(column.to_numpy(zero_copy_only=False) for column in (t, dof))
        )
        return pa.array(values, mask=np.isnan(values))

    return p_value(t, dof)


def two_sided_tail(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute the two-sided tail probability of Student's t via the incomplete beta function."""
    x = dof / (dof + t * t)
    complement = t * t / (dof + t * t)
    # The continued fraction converges fast on only one side of the mean; use symmetry on the other.
    use_symmetry = x > (dof + 2) / (dof + 5)
    a = np.where(use_symmetry, 0.5, dof / 2)
    b = np.where(use_symmetry, dof / 2, 0.5)
    x, complement = np.where(use_symmetry, complement, x), np.where(
        use_symmetry, x, complement
    )
    fraction = np.ones_like(x)
    for m in range(_MAX_TERMS, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    beta_cdf = (
        x**a
        * complement**b
        * np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b))
        / a
        / fraction
    )
    return np.where(use_symmetry, 1 - beta_cdf, beta_cdf)
