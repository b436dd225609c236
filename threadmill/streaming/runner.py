"""Start streaming queries from their checkpoints, and replay stored tables through them."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.session import fallback_settings
from threadmill.sinks.warehouse import Warehouse
from threadmill.workspace import ScratchSpace

NUM_DELIVERIES = 3

# Without a watermark, state is unbounded, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint stored in the warehouse under ``name``.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    the available data and terminates. State is stored in RocksDB unless the session overrides it. The
    number of state partitions is fixed on first start: ``spark.sql.shuffle.partitions`` on a cluster,
    which may scale out, and one per core in local mode if that setting is unset.
    """
    spark = warehouse.spark
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": sc.defaultParallelism}
    settings = _STATE_SETTINGS | (
        local_settings if sc.master.startswith("local") else {}
    )
    with _SETTINGS_LOCK, fallback_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=(warehouse.root / "streams" / name).uri
        )


class ReplayFeed:
    """Replays a table as a file stream, hash-partitioned by key into batches that are moved to the source directory."""

    def __init__(
        self,
        table: DataFrame,
        row_key: Sequence[str],
        scratch: ScratchSpace,
        n_batches: int = NUM_DELIVERIES,
    ):
        feed_dir = scratch.subfolder()
        self.deliveries = n_batches
        self._waiting = feed_dir / "waiting"
        self._landed = (feed_dir / "landed").make()
        batched_rows = table.withColumn(
            "delivery", F.pmod(F.xxhash64(*row_key), F.lit(n_batches))
        )
        batched_rows.write.partitionBy("delivery").parquet(self._waiting.uri)
        reader = table.sparkSession.readStream.schema(table.schema)
        self.stream = reader.parquet(self._landed.uri, recursiveFileLookup=True)

    def deliver(self, batch_index: int) -> None:
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._landed / str(batch_index))


def replay_feeds(
    feeds: Sequence[ReplayFeed], start_stream: Callable[[], StreamingQuery]
) -> None:
    """Deliver one batch from each feed per round, restarting the query and running it to completion each time."""
    for batch_index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(batch_index)
        start_stream().awaitTermination()
