"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellreel.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_dirs: dict[tuple[str, str], filesystem.ManagedDirectory] = {}
_scratch_scope: ContextVar[filesystem.ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster does not, since its
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellreel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, deleted when the scratch scope or run ends."""
    return f"{_get_scratch_dir(spark).path}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit."""
    scratch_dir = filesystem.ManagedDirectory(spark, _get_run_dir(spark).path)
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in the given session.

    This truncates lineage like ``checkpoint()``. Parquet also gives downstream plans accurate size
    statistics, column pruning and filter pushdown. Upstream shuffle files are deleted immediately.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, new_scratch_path(spark, label), spark)


class RollingScratchTable:
    """A scratch table for iterative jobs that retains only its latest version.

    The final version is deleted with the scratch scope in which this object was created.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._parent = _get_scratch_dir(spark)
        self._version: filesystem.ManagedDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may read the previous version, then delete that version."""
        version_dir = filesystem.ManagedDirectory(self._spark, self._parent.path)
        materialized = _write_and_reload(
            rows, f"{version_dir.path}/{self._label}", self._spark
        )
        if self._version:
            self._version.remove()
        self._version = version_dir
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(spark: SparkSession, columns: Mapping[str, Sequence]) -> DataFrame:
    """Create a small local relation of model parameters that can be read without running tasks."""
    return spark.createDataFrame(pa.table(dict(columns)))


def _write_and_reload(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> filesystem.ManagedDirectory:
    return _scratch_scope.get() or _get_run_dir(spark)


def _get_run_dir(spark: SparkSession) -> filesystem.ManagedDirectory:
    shared_dir = get_shared_dir(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    if run_key not in _run_dirs:
        _run_dirs[run_key] = filesystem.ManagedDirectory(spark, shared_dir)
        _run_dirs[run_key].remove_on_exit()
    return _run_dirs[run_key]
