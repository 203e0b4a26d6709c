"""Minimum covariance determinant estimates for any number of groups, in built-in expressions.

The estimate is the mean and covariance of that share of a group's points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): take
the points nearest to the current estimate, and estimate again from them.

A step is one pre-aggregated pass. It sums the points' moments in thin shells of distance, then adds
up each group's shells from the inside out, so no task ever holds a group's points. The estimates
stay a table, with a mean ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of the covariance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, percentile_approx, struct

from cellreel.operators.joins import RepeatedLookupJoin
from cellreel.workspace import materialize

# Distances within about 2% of each other count as tied. Ties at the cut share its last places.
SHELLS_PER_DOUBLING = 16


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """One estimate for each ``cohort`` of the ``points``, whose coordinates are x0, x1 and so on.

    ``floors`` are the least standard deviations of the coordinates. Their squares are added to the
    covariance, which keeps it regular when most points agree in a coordinate or a group is tiny.
    Steps run from two starts, until no log-determinant falls by more than ``tolerance``.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    estimates = _initial_estimates(points, floors)
    with RepeatedLookupJoin(points, ["cohort"], max_steps) as lookup:
        for _ in range(max_steps):
            moments = _moments_of_nearest(lookup.join(estimates), len(floors), support)
            estimates = materialize(
                _estimates_from_moments(moments, floors, support), "robust-estimates"
            )
            if estimates.where(
                col("last_log_det") - col("log_det") > tolerance
            ).isEmpty():
                break
    parameters = estimates.drop("cohort", "start", "last_log_det").columns
    best = min_by(struct(*parameters), struct("log_det", "start"))
    return (
        estimates.groupBy("cohort").agg(best.alias("best")).select("cohort", "best.*")
    )


def with_squared_distance(rows: DataFrame, dims: int) -> DataFrame:
    """Add ``dist_sq``, the squared Mahalanobis distance of each point to the estimate beside it."""
    for i in range(dims):
        explained = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        rows = rows.selectExpr("*", f"(x{i} - m{i}{explained}) / l{i}_{i} as z{i}")
    return rows.selectExpr(
        "*", " + ".join(f"z{i} * z{i}" for i in range(dims)) + " as dist_sq"
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """The share of a normal distribution in ``dof`` dimensions within this squared distance."""
    half = value / 2
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(share: float, dof: int) -> float:
    """The inverse of ``chi_square_cdf``, by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _lower_triangle_indices(dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dims) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two balls around each group's median: scaled by the floors, and by the quartiles as well."""
    dims = range(len(floors))
    quartiles = points.groupBy("cohort").agg(
        *(
            percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in dims
        )
    )
    scales = [f"{floors[i]}D + start * (q{i}[2] - q{i}[0])" for i in dims]
    return quartiles.selectExpr("*", "explode(array(0, 1)) as start").selectExpr(
        "cohort",
        "start",
        "double('inf') as log_det",
        *(f"q{i}[1] as m{i}" for i in dims),
        *(
            f"{scales[i] if i == j else '0D'} as l{i}_{j}"
            for i, j in _lower_triangle_indices(len(floors))
        ),
    )


def _moments_of_nearest(rows: DataFrame, dims: int, support: float) -> DataFrame:
    """The means ``m<i>`` and mean products ``p<i>_<j>`` of each estimate's nearest points."""
    terms = {f"m{i}": f"x{i}" for i in range(dims)}
    terms |= {f"p{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(dims)}
    shell = expr(f"floor({SHELLS_PER_DOUBLING} * log2(dist_sq + 1e-6)) as shell")
    shells = (
        with_squared_distance(rows, dims)
        .groupBy("cohort", "start", "log_det", shell)
        .agg(
            expr("count(*) as n"),
            *(expr(f"sum({t}) as {name}") for name, t in terms.items()),
        )
    )
    wanted = f"ceil({support} * sum(n) over (partition by cohort, start))"
    inside = "sum(n) over (partition by cohort, start order by shell) - n"
    weighted = shells.selectExpr(
        "*", f"least(double({wanted} - ({inside})) / n, 1) as share"
    )
    means = (expr(f"sum(share * {name}) / sum(share * n) as {name}") for name in terms)
    nearest = weighted.where("share > 0").groupBy("cohort", "start")
    return nearest.agg(F.max("log_det").alias("last_log_det"), *means)


def _estimates_from_moments(
    moments: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Turn mean products into the Cholesky factor and log-determinant of the covariance."""
    dims = len(floors)
    # The inner part of a normal distribution is narrower than the whole by this factor.
    widening = support / chi_square_cdf(chi_square_quantile(support, dims), dims + 2)

    def unexplained(i: int, j: int) -> str:
        earlier = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        return f"({widening}D * (p{i}_{j} - m{i} * m{j}){earlier})"

    for j, floor in enumerate(floors):
        pivot = f"sqrt({unexplained(j, j)} + {floor**2}D)"
        below = (
            f"{unexplained(i, j)} / {pivot} as l{i}_{j}" for i in range(j + 1, dims)
        )
        moments = moments.selectExpr("*", f"{pivot} as l{j}_{j}", *below)
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(dims))
    products = (f"p{i}_{j}" for i, j in _lower_triangle_indices(dims))
    return moments.selectExpr("*", f"{log_det} as log_det").drop(*products)
