"""Join a large, possibly skewed table with a lookup table.

A lookup is broadcast only after its size has been measured. Larger lookups use a shuffle join,
with each hot key salted across as many tasks as its row count requires.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cellreel.session import max_broadcast_bytes, rows_per_task
from cellreel.workspace import cached, materialize

# Keys outside the 10,000 most frequent hold under 0.01% of the rows each and are not salted.
MAX_HOT_KEYS = 10_000

_VARIABLE_WIDTH = (ArrayType, BinaryType, MapType, StringType, StructType)
# Random suffixes avoid collisions with the caller's column names.
_SALT, _TASKS = (f"_{name}_{uuid4().hex[:8]}" for name in ("salt", "tasks"))


def fits_broadcast(lookup: DataFrame, n_broadcasts: int = 1) -> bool:
    """Return whether ``n_broadcasts`` uncompressed copies of ``lookup`` fit the broadcast limit."""
    size_exprs = [
        (
            f"16L + coalesce(octet_length(cast(`{field.name}` as string)), 0)"
            if isinstance(field.dataType, _VARIABLE_WIDTH)
            else "8L"
        )
        for field in lookup.schema
    ]
    [(n_bytes,)] = lookup.selectExpr(
        f"coalesce(sum(16L + {' + '.join(size_exprs)}), 0)"
    ).collect()
    return n_bytes * n_broadcasts <= max_broadcast_bytes(lookup.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Equi-join a skewed ``df`` with a ``lookup`` of any size.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is read twice, so
    materialize it if it is expensive to compute. If it is too large to broadcast, ``df`` is also
    read twice, first to find hot keys; set ``costly_rows`` to materialize ``df`` in that case.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if costly_rows:
        df = materialize(df, "join-input")
    hot_keys = _find_hot_keys(df, keys)
    return _join_salted(_add_salt(df, hot_keys, keys), lookup, hot_keys, keys, how)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular rows, hot-key rows), with at most ``MAX_HOT_KEYS`` hot keys.

    A key is hot if it exceeds the per-task row limit. Rows with a null key count as regular.
    """
    hot_keys = broadcast(_find_hot_keys(df, keys))
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


class RepeatedLookupJoin(ExitStack):
    """Joins the same DataFrame with successive versions of a lookup, for iterative fits.

    The join strategy is chosen from the first version, so later ones must be the same size. Every
    broadcast is first collected on the driver, so the limit applies to all ``versions`` combined.
    If they exceed it, ``df`` is salted, repartitioned and cached until the ``with`` block ends,
    and each join shuffles only the lookup.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], versions: int = 1):
        super().__init__()
        self._rows = df
        self._keys = list(keys)
        self._versions = versions
        self._planned = False
        self._hot: DataFrame | None = None

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the DataFrame with this version of the lookup."""
        if not self._planned:
            lookup = materialize(lookup, "first-lookup")
            if not fits_broadcast(lookup, self._versions):
                self._partition_rows()
            self._planned = True
        if self._hot is None:
            return self._rows.join(broadcast(lookup), self._keys)
        return _join_salted(self._rows, lookup, self._hot, self._keys, "inner")

    def _partition_rows(self) -> None:
        self._hot = _find_hot_keys(self._rows, self._keys)
        salted = _add_salt(self._rows, self._hot, self._keys)
        n_partitions = int(salted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = salted.repartition(n_partitions, *self._keys, _SALT)
        self._rows = self.enter_context(
            cached(partitioned.sortWithinPartitions(*self._keys, _SALT))
        )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys too large for one task, with task counts in ``_TASKS``."""
    n_tasks = ceil(count("*") / rows_per_task(df.sparkSession)).cast("int")
    hot_keys = df.groupBy(*keys).agg(n_tasks.alias(_TASKS)).where(col(_TASKS) > 1)
    return materialize(hot_keys.orderBy(desc(_TASKS)).limit(MAX_HOT_KEYS), "hot-keys")


def _add_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Salts must be deterministic across task retries, which rules out rand() and computed doubles.
    # Hashing the source partition ID distributes rows that are otherwise identical.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "int", "bigint", "timestamp")
    ]
    row_hash = F.hash(spark_partition_id(), *(f"`{name}`" for name in hash_cols))
    # Null keys never match, so they can go to any partition.
    has_null_key = expr(" or ".join(f"`{key}` is null" for key in keys))
    salt = when(has_null_key, row_hash).otherwise(
        pmod(row_hash, coalesce(_TASKS, lit(1)))
    )
    return (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn(_SALT, salt)
        .drop(_TASKS)
    )


def _join_salted(
    salted: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    salts = explode(sequence(lit(0), coalesce(_TASKS, lit(1)) - 1))
    replicated = lookup.join(broadcast(hot_keys), list(keys), "left").withColumn(
        _SALT, salts
    )
    return salted.join(replicated.drop(_TASKS).hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )
