"""Daily and cumulative counts of valid measurements per sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    regexp_extract,
)

from cellreel.plans.cytometry.common import parse_scatter, valid
from cellreel.sources.deliveries import Delivery
from cellreel.sources.sinks import require_path_absent, write_table

_DAY_PARTITION_PATTERN = r".*/day=([0-9]+)/"


def write_daily_yields(shards: Delivery, output: str) -> DataFrame:
    """Write valid measurement counts per sample and ``day``, with running row and file totals.

    A shard's day comes from its innermost day partition directory, such as ``day=12``. A valid
    measurement outside such a directory fails the job.
    """
    require_path_absent(shards.spark, output)
    per_file = (
        valid(parse_scatter(shards.body())).groupBy("sample_id", "file_name").count()
    )
    missing_day_error = raise_error(
        concat(col("file_name"), lit(" lies in no day= folder"))
    )
    day = coalesce(
        regexp_extract("file_name", _DAY_PARTITION_PATTERN, 1).try_cast("long"),
        missing_day_error,
    )
    per_day = per_file.groupBy("sample_id", day.alias("day")).agg(
        F.sum("count").alias("n"), count("*").alias("n_files")
    )
    running_window = Window.partitionBy("sample_id").orderBy("day")
    totals = {
        f"{name}_to_date": F.sum(name).over(running_window) for name in ("n", "n_files")
    }
    return write_table(per_day.withColumns(totals).drop("n_files"), output)
