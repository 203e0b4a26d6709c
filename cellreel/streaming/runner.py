"""Apply streaming micro-batches to versioned state tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellreel.sources.layers import Upsert
from cellreel.sources.versioned import VersionedTables
from cellreel.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class BatchChanges:
    """The table overwrites, appends, upserts and commit metadata for one micro-batch."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, Upsert] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def commit_to(self, state: VersionedTables, **extra_metadata: object) -> None:
        """Commit these changes to ``state`` as a single new version."""
        state.commit(
            self.replace, self.append, {**self.notes, **extra_metadata}, self.upsert
        )


def start_stateful_query(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, VersionedTables], BatchChanges],
    interval: str | None = None,
    aggregated: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``process_batch(batch, state)`` for each micro-batch.

    Spark replays any batch not checkpointed as complete. The batch ID is committed with the
    tables, which makes replays idempotent. Without a trigger ``interval`` such as
    ``"1 minute"``, the query stops after processing all available data.

    If the stream is ``aggregated``, each batch contains the updated groups. It is fully consumed
    exactly once, even on replay, because Spark only commits the aggregation state once it is read.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if aggregated:
                batch = materialize(batch, "batch", spark)
            state = VersionedTables(spark, state_dir)
            if batch_id > state.notes.get("batch_id", -1):
                process_batch(batch, state).commit_to(state, batch_id=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def current_table(
    spark: SparkSession, state_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns of a state table. The result is empty before the first batch."""
    state = VersionedTables(spark, state_dir)
    if name not in state:
        return spark.createDataFrame([], schema)
    return state.read(name).select(*StructType.fromDDL(schema).names)
