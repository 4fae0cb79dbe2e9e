"""Run a streaming query with exactly-once semantics across restarts.

On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Each step
reads a snapshot of its tables from *before* that batch and tags its commit with the batch ID.
Completed commits are therefore skipped, and incomplete ones are retried with the original inputs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapwing.sources.scratch import resolve_hadoop_path, scratch_scope
from lapwing.sources.tables import MicroBatch
from lapwing.sources.warehouse import Warehouse

# Spark generates this ID when it creates a checkpoint, and sets it on each micro-batch's thread.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_interval: str | None,
) -> None:
    """Pass each micro-batch of `stream_df` to `process_batch`, resuming from the checkpoint.

    Without `trigger_interval`, return once all available files have been processed. With an
    interval such as ``"1 minute"``, poll for new files until the query is stopped.
    """
    spark = warehouse.spark

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY), batch_id
        )
        _bind_to_checkpoint(warehouse, name, batch.query)
        try:
            with scratch_scope(spark):
                # Cache batches after the first: they are reread for key lookups in stored tables.
                process_batch(batch_df.persist() if batch_id > 0 else batch_df, batch)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints.{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_to_checkpoint(warehouse: Warehouse, name: str, query_id: str) -> None:
    """Bind the stream's tables to one checkpoint, since no other can recover a partial batch."""
    marker_dir = warehouse.path(f"state.fed_by.{name}.{query_id}")
    file_system, marker_path = resolve_hadoop_path(warehouse.spark, marker_dir)
    if not file_system.exists(marker_path):
        if file_system.exists(marker_path.getParent()):
            raise ValueError(
                f"the tables of stream {name} were fed before a checkpoint reset"
            )
        file_system.mkdirs(marker_path)
