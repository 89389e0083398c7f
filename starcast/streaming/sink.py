"""Shared sink for all streaming jobs. Each micro-batch is committed as exactly one store version."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.session import default_settings
from starcast.sources.store import Store, StoreVersion

# Late rows must never be dropped, so state is never evicted and has to be stored off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for the duration of the block to avoid recomputing it for each write."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def start_store_sink(
    store: Store,
    stream_df: DataFrame,
    write_batch: Callable[[StoreVersion, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each batch of new or updated rows to the next store version using ``write_batch``.

    Writes are idempotent: the batch ID is committed with the rows, so a committed batch that Spark replays
    after a restart is skipped. With a trigger ``interval`` such as ``"1 minute"`` the query keeps running.
    Without one, it stops after processing all available data.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get("last_batch", -1):
            # Spark commits a batch's state only if all its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.update() as version:
            write_batch(version, batch)
            version.notes["last_batch"] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(store.spark, _STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", f"{store.root}/_stream").start()
