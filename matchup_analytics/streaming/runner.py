"""Run streaming queries over all available data, with checkpoints stored alongside their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from matchup_analytics.runtime import checkpoint, create_local_dataframe
from matchup_analytics.store.table import Table


def process_available_batches(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call ``process_batch`` on each available micro-batch, then return. The checkpoint is stored under ``table``.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_updates(
    aggregate_df: DataFrame, table: Table, process_batch: Callable[[DataFrame], None]
) -> None:
    """Like ``process_available_batches``, for a streaming aggregate: ``process_batch`` receives the updated rows.

    The rows are checkpointed so that state is updated only once. They are also rebound to the caller's session,
    because a stateful stream's session runs without adaptive query execution and therefore without skew handling.
    """
    spark = aggregate_df.sparkSession
    caller_session_df = create_local_dataframe(spark, [], aggregate_df.schema)

    def process_in_caller_session(updates_df: DataFrame) -> None:
        process_batch(
            caller_session_df.union(
                checkpoint(updates_df.coalesce(spark.sparkContext.defaultParallelism))
            )
        )

    process_available_batches(aggregate_df, table, process_in_caller_session)
