"""SparkSession defaults and the two size thresholds that operators use to choose a strategy."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES_KEY = "spark.cellreel.maxBroadcastBytes"
ROWS_PER_TASK_KEY = "spark.cellreel.rowsPerTask"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries accept arbitrarily late data, so their state may exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "cellreel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle settings are left to ``spark-submit``."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single group. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to process ``n_rows`` rows.

    The count is rounded up to a multiple of the default parallelism to keep every core busy.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(n_rows / rows_per_task(spark) / parallelism))
