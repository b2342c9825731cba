"""Helpers for starting and awaiting streaming queries.

Every query takes ``poll_seconds``. If it is None, the query processes all available data and then
stops; otherwise, it keeps polling for new data at that interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstone.runtime import create_local_dataframe, session_settings
from tillstone.scratch import short_lived

POLL_SECONDS = 30

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Per-order state outgrows the heap, so store it on disk in RocksDB and checkpoint only the changes.
ORDER_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per-batch state is tiny, so a cluster-sized shuffle would leave most partitions empty.
BATCH_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def start(
    writer: DataStreamWriter, checkpoint_dir: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_dir``."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{poll_seconds} seconds").start()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_seconds: int | None,
    state_config: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's new or changed rows to ``handler``.

    An interrupted micro-batch is replayed with the same epoch ID and rows, so ``handler`` must be
    idempotent. ``state_config`` holds the Spark settings for the stateful aggregation, if any.
    """
    spark = stream_df.sparkSession

    def run_in_original_session(micro_batch_df: DataFrame, epoch_id: int) -> None:
        # The query's cloned session disables adaptive query execution, which skewed joins need. A
        # union runs in its left side's session, so start from an empty DataFrame in the original.
        with short_lived(spark):
            handler(
                create_local_dataframe(spark, [], micro_batch_df.schema).unionByName(
                    micro_batch_df
                ),
                epoch_id,
            )

    with session_settings(spark, state_config or {}):
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            run_in_original_session
        )
        return start(writer, checkpoint_dir, poll_seconds)


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
