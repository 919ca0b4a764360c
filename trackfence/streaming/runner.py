"""Stream Parquet files from an input directory and apply each micro-batch to the state store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfence.runtime.workspace import new_scratch_path
from trackfence.sources.missing_columns import fail_on_sentinels, schema_with_sentinels
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.sources.tables import Source

BatchPlan = Callable[[Snapshot, DataFrame], Iterable[Update]]


class CheckpointError(RuntimeError):
    """A stream's checkpoint doesn't match the state store, e.g. because only one of them was restored from a backup."""


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, using the table's declared schema.

    A micro-batch fails if one of its files has a missing column or a column type incompatible with the schema.
    """
    reader = spark.readStream.schema(schema_with_sentinels(table))
    stream_df = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)
    return fail_on_sentinels(stream_df, table)


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: StateStore,
    plan_batch: BatchPlan,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits the updates ``plan_batch`` returns for each micro-batch.

    For an aggregation, a batch contains only the rows that changed. No batch is ever skipped: every plan is
    key-based and idempotent, so Spark can safely replay a batch after a failure.
    The Spark checkpoint is stored in the state directory, so restarting a stream with the same name resumes it.
    The checkpoint ID and batch number are committed with the tables, and the stream fails with a
    :class:`CheckpointError` if the checkpoint doesn't resume from those values.

    Args:
        trigger_interval: a processing-time interval such as ``"1 minute"``. If omitted, the stream processes all
            available data and stops.
    """
    checkpoint_id: Future[str] = Future()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        counter_key = f"{name}.batches.{checkpoint_id.result()}"
        n_committed = snapshot.counters.get(counter_key, 0)
        if any(
            key.startswith(f"{name}.batches")
            for key in snapshot.counters.keys() - {counter_key}
        ):
            raise CheckpointError(
                f"{store.folder} was filled by another checkpoint of {name}; restore its _streams"
            )
        if batch_id not in (n_committed - 1, n_committed):
            raise CheckpointError(
                f"{store.folder} holds {n_committed} batches of {name}, but batch {batch_id} is next"
            )
        snapshot.commit(
            *plan_batch(snapshot, batch_df),
            Update(counters={counter_key: batch_id + 1}),
        )

    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )
    checkpoint_id.set_result(query.id)
    return query


def backfill(
    source: Source,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay a whole source table through a stream, hash-partitioned into roughly equal batches with no time ordering.

    The stream is started for each batch and stops after it, as it would under a scheduler.
    """
    source_df = source[table]
    input_dir = new_scratch_path(source_df.sparkSession, "inbox")
    hash_bucket = F.pmod(F.xxhash64(*source_df.columns), F.lit(n_batches))
    for batch_index in range(n_batches):
        source_df.filter(hash_bucket == batch_index).write.mode("append").parquet(
            input_dir
        )
        start_query(
            read_file_stream(source_df.sparkSession, input_dir, table)
        ).awaitTermination()
