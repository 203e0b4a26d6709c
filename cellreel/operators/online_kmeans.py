"""Single-pass online k-means that updates the centroids after each group of points."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.joins import lookup_join
from cellreel.operators.kmeans import Step, assigned_totals
from cellreel.operators.ranking import with_running_totals
from cellreel.workspace import materialize, new_scratch_path


def update_by_group(
    points: DataFrame,
    group_col: str,
    start: Centroids,
    totals: np.ndarray,
    pause_interval: int | None = None,
) -> Iterator[tuple[np.ndarray, object]]:
    """Accumulate groups, in ascending order, into the cluster ``totals`` of size, error and sums.

    Groups run sequentially because each depends on the last. Assignment and aggregation within a
    group are distributed.

    Yields (totals, pause key) after each group. The pause key is the group's key after every
    ``pause_interval`` groups, except for the final group, and None otherwise.
    """
    spark = points.sparkSession
    points = materialize(points.select(group_col, *start.features), "points")
    ranked = with_running_totals(
        points.select(group_col).distinct(), [], [group_col], {"step": lit(1)}
    )
    interval = pause_interval or "step_total"
    pause_key = (
        f"if(step % {interval} = 0 and step < step_total, `{group_col}`, null) as pause"
    )
    groups = materialize(
        ranked.selectExpr(f"`{group_col}`", "step", pause_key), "groups"
    )

    # Write one partition directory per group, so each step lists and reads only its own files.
    path = new_scratch_path(spark, "steps")
    points_with_step = lookup_join(
        points, groups.select(group_col, "step"), [group_col]
    )
    points_with_step.write.parquet(path, partitionBy="step")
    for step, pause_key in (
        groups.select("step", "pause").orderBy("step").toLocalIterator()
    ):
        batch_df = spark.read.schema(points.schema).parquet(f"{path}/step={step}")
        centroids = Step.from_totals(start, totals).after
        totals = totals + assigned_totals(
            assign_clusters(batch_df, centroids), centroids
        )
        yield totals, pause_key
