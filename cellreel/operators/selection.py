"""Exact order statistics (trimming and quantiles) for groups too large for one task."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import with_running_totals
from cellreel.session import tasks_for
from cellreel.sources.sinks import write_table
from cellreel.workspace import materialize, new_scratch_path

Share = Fraction | float | str

# Cutoffs for up to this many groups are inlined as literals. Beyond that, they are joined.
MAX_INLINE_GROUPS = 32


def exact_share(share: Share) -> Fraction:
    """Parse ``share`` as an exact fraction, so that 0.29 of 100 rows is 29 rather than 28."""
    fraction = Fraction(str(share))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return fraction


def flag_lowest_share(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    share: Share,
    in_fit: bool = False,
) -> DataFrame:
    """Add a ``kept`` flag, true for exactly the first floor(share * n) rows of each group of n.

    ``order`` names a numeric score and then the tie-breakers, all ascending with nulls last.

    A score histogram locates the narrow bucket containing each group's cutoff. A second pass writes
    those rows to a separate partition. Only they are shuffled and ranked; the rest are flagged
    without a shuffle.

    Set ``in_fit`` when the rows come from cached points and the groups are clusters. Rescanning the
    cache is then cheaper than the partitioned write, and the cutoffs are few enough to collect.
    """
    bucketed = rows.withColumn("_bucket", _score_bucket(order[0]))
    cutoffs = _find_cutoffs(bucketed.groupBy(group, "_bucket").count(), group, share)
    tagged, max_at_cutoff, total_at_cutoff = _with_cutoffs(
        bucketed, group, cutoffs, in_fit
    )
    tagged = tagged.withColumn("_at_cut", expr("_bucket = _cut_bucket"))
    if not in_fit:
        tagged = write_table(
            tagged, new_scratch_path(rows.sparkSession, "placed"), ["_at_cut"]
        )
    resolved = tagged.where("not _at_cut").selectExpr(
        "*", "_bucket < _cut_bucket as kept"
    )
    at_cutoff = _flag_at_cutoff(tagged.where("_at_cut"), group, order, max_at_cutoff)
    # Coalesce because a cached result keeps its partitions, each costing a task in every later pass.
    at_cutoff = at_cutoff.coalesce(tasks_for(rows.sparkSession, total_at_cutoff))
    return resolved.select(*rows.columns, "kept").union(
        at_cutoff.select(*rows.columns, "kept")
    )


def sum_lowest_share(
    rows: DataFrame, group: str, order: Sequence[str], share: Share
) -> DataFrame:
    """Return partial sums of the ``order`` columns with their ``count``, cluster and ``kept`` flag.

    The sums are aggregated with the histogram, so the second pass only needs the cutoff buckets.
    """
    bucketed = rows.select(group, *order, _score_bucket(order[0]).alias("_bucket"))
    sums = [count("*").alias("count"), *(F.sum(name).alias(name) for name in order)]
    histogram = materialize(bucketed.groupBy(group, "_bucket").agg(*sums), "histogram")
    combined = histogram.unionByName(bucketed, allowMissingColumns=True)
    tagged, max_at_cutoff, _ = _with_cutoffs(
        combined, group, _find_cutoffs(histogram, group, share), True
    )
    resolved = tagged.where("count is not null and _bucket != _cut_bucket")
    raw_rows = tagged.where("count is null and _bucket = _cut_bucket").fillna(
        1, ["count"]
    )
    at_cutoff = _flag_at_cutoff(raw_rows, group, order, max_at_cutoff).select(
        *tagged.columns, "kept"
    )
    return resolved.selectExpr("*", "_bucket < _cut_bucket as kept").union(at_cutoff)


def keep_lowest_share(
    rows: DataFrame, group: str, order: Sequence[str], share: Share
) -> DataFrame:
    """Return only the rows that :func:`flag_lowest_share` flags as ``kept``."""
    return flag_lowest_share(rows, group, order, share).where("kept").drop("kept")


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Share],
) -> DataFrame:
    """Return each group's non-null count ``n`` and, per quantile p, the value at rank ceil(p * n).

    Duplicate values are pre-aggregated before the shuffle, and no task holds all values of a group.
    """
    counts = cumulative_counts(rows.where(isnotnull(value_col)), group, value_col)
    agg_exprs = []
    for name, share in quantiles.items():
        rank = col("n") - _floor_share("n", 1 - exact_share(share))
        agg_exprs.append(
            F.min(when(col("n_up_to") >= rank, col(value_col))).alias(name)
        )
    return counts.groupBy(*group, "n").agg(*agg_exprs)


def cumulative_counts(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    max_distinct: float = math.inf,
) -> DataFrame:
    """Return the empirical distribution of ``value_col`` per group, one row per distinct value.

    ``n_equal`` counts the rows with the value, ``n_up_to`` those at or below it, and ``n`` the whole
    group. ``max_distinct`` is an optional upper bound on the number of distinct values per group.
    """
    counts = rows.groupBy(*group, value_col).agg(count("*").alias("n_equal"))
    weights = {"n_up_to": col("n_equal")}
    totals = with_running_totals(counts, group, [value_col], weights, max_distinct)
    return totals.withColumnRenamed("n_up_to_total", "n")


def _floor_share(count_col: str, share: Fraction) -> Column:
    return expr(
        f"cast({count_col} as decimal(19, 0)) * {share.numerator} div {share.denominator}"
    )


def _score_bucket(score_col: str) -> Column:
    """Map the score to order-preserving, log-scale buckets that are about 0.8% wide.

    There are at most 200,001 buckets. NaN and null go in the last one, matching their sort order.
    """
    log_score = f"signum(`{score_col}`) * log1p(abs(`{score_col}`) * 1e9) * 128"
    return expr(f"floor(greatest(least({log_score}, 1e5), -1e5))")


def _flag_at_cutoff(
    rows: DataFrame, group: str, order: Sequence[str], max_rows: int
) -> DataFrame:
    sort_keys = [asc_nulls_last(name) for name in order]
    ranked = with_running_totals(rows, [group], sort_keys, {"_rank": lit(1)}, max_rows)
    return ranked.selectExpr("*", "_rank <= _cut_places as kept")


def _find_cutoffs(histogram: DataFrame, group: str, share: Share) -> DataFrame:
    """Find the bucket of each group's last kept row, with that bucket's kept and total counts."""
    partition_clause = f"partition by `{group}`"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(count) over ({partition_clause} order by _bucket) - count as _below",
        f"sum(count) over ({partition_clause}) as _size",
    )
    n_to_keep = _floor_share("_size", exact_share(share)) - col("_below")
    return (
        cumulative.withColumn("_cut_places", n_to_keep)
        .where("_cut_places <= count and (_cut_places > 0 or _below = 0)")
        .selectExpr(
            f"`{group}`", "_bucket as _cut_bucket", "_cut_places", "count as _cut_rows"
        )
    )


def _with_cutoffs(
    rows: DataFrame, group: str, cutoffs: DataFrame, collect_all: bool
) -> tuple[DataFrame, int, int]:
    """Return the rows with their group's cutoff, and the maximum and total cutoff bucket size."""
    cutoffs = cutoffs if collect_all else materialize(cutoffs, "cuts")
    collected = (
        cutoffs.collect() if collect_all else cutoffs.take(MAX_INLINE_GROUPS + 1)
    )
    groups, buckets, n_to_keep, sizes = (
        [row[name] for row in collected] for name in cutoffs.columns
    )
    if 0 < len(collected) <= MAX_INLINE_GROUPS and None not in groups:
        index = array_position(lit(groups), col(group)).cast("int") - 1
        inlined = {
            "_cut_bucket": lit(buckets)[index],
            "_cut_places": lit(n_to_keep)[index],
        }
        return rows.withColumns(inlined), max(sizes), sum(sizes)

    cutoffs = (
        rows.sparkSession.createDataFrame(collected, cutoffs.schema)
        if collect_all
        else cutoffs
    )
    # Wrap the group key in a struct to make the join null-safe.
    cutoffs = cutoffs.withColumn("_key", struct(group)).drop(group)
    [counts] = cutoffs.selectExpr(
        "nvl(max(_cut_rows), 0)", "nvl(sum(_cut_rows), 0)"
    ).collect()
    return (
        lookup_join(rows.withColumn("_key", struct(group)), cutoffs, ["_key"]),
        *counts,
    )
