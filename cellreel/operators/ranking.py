"""Skew-resistant ranks and running totals that do not require a group to fit in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cellreel.session import rows_per_task
from cellreel.workspace import materialize

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Ties never add extra rows.

    Spark limits each partition to ``k`` rows per group before the shuffle, but only up to a
    threshold. A larger ``k`` falls back to range-partitioned ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = with_running_totals(df, group_cols, order_by, {"rank": lit(1)})
        return ranked.where(col("rank") <= k).drop("rank_total")
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_k = df.withColumn("rank", rank).where(col("rank") <= k)
    return top_k.withColumn("rank", col("rank").cast("long"))


def sorted_list(fields: Sequence[str], sort_keys: Order) -> Column:
    """Aggregate ``fields`` into an array of structs, sorted by ``sort_keys`` ascending."""
    entry = struct(*sort_keys, struct(*fields).alias("entry"))
    return sort_array(collect_list(entry))["entry"]


def top_k_lists(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    fields: Sequence[str],
    name: str,
) -> DataFrame:
    """Return one row per group, with the ``fields`` of its top ``k`` rows in the array ``name``."""
    top_k = top_k_per_group(df, group_cols, order_by, k)
    return top_k.groupBy(*group_cols).agg(sorted_list(fields, ["rank"]).alias(name))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Add a running sum and a total for each weight, over groups of any size or the whole table.

    ``<name>`` sums the weight up to and including the current row, and ``<name>_total`` over its
    group. A weight of 1 gives a row number and a count. The order of tied rows is unspecified.

    Rows are range-partitioned. Each partition computes local running sums, which are then offset
    by the group's subtotals from preceding partitions. If ``max_group_rows`` shows that every group
    fits in one task, a plain window is used instead.
    """
    if group_cols and max_group_rows <= rows_per_task(df.sparkSession):
        return _with_window_totals(df, group_cols, order_by, weights)

    # Salt with the source partition id so that range partitioning can split many tied rows.
    salted = df.withColumn("_source", spark_partition_id())
    repartitioned = salted.repartitionByRange(*group_cols, *order_by, "_source").drop(
        "_source"
    )
    sliced = materialize(
        repartitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    if len(sliced.inputFiles()) <= 1:
        return _with_window_totals(
            sliced, ["_slice", *group_cols], order_by, weights
        ).drop("_slice")

    # Wrap the group key in a struct to make the join below null-safe.
    sliced = sliced.withColumn("_group", struct(*(group_cols or [isnull("_slice")])))
    keys = ["_slice", "_group"]
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals, offset_cols, running = [], [], {}
    for name, weight in weights.items():
        subtotals.append(F.sum(weight).alias(name))
        offset_cols.append(F.sum(name).over(preceding_window).alias(name))
        offset_cols.append(F.sum(name).over(group_window).alias(f"{name}_total"))
        running[name] = zeroifnull(name) + F.sum(weight).over(
            _cumulative_window(keys, order_by)
        )
    offsets = sliced.groupBy(*keys).agg(*subtotals).select(*keys, *offset_cols)
    return sliced.join(offsets, keys).withColumns(running).drop(*keys)


def _with_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
) -> DataFrame:
    running_window = _cumulative_window(group_cols, order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, weight in weights.items():
        totals[name] = F.sum(weight).over(running_window)
        totals[f"{name}_total"] = F.sum(weight).over(group_window)
    return df.withColumns(totals)


def _cumulative_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
