"""Helper for starting streaming queries that checkpoint to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.session import temporary_settings
from quotemill.sources.warehouse import Warehouse

# Use RocksDB so that unbounded state spills to disk instead of filling the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `handle_batch` on each micro-batch of `stream_df`, resuming from the warehouse checkpoint `name`.

    With a trigger interval in `every`, such as '5 minutes', the query runs indefinitely; otherwise it stops after
    processing all available data. An interrupted batch is replayed, so `handle_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.stream_checkpoints / name))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: handle_batch(batch_df))
    )
    with temporary_settings(warehouse.spark, _STATE_SETTINGS):
        return writer.start()
