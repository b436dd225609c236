"""Tables updated incrementally by a stream, at a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.times import DAY
from threadmill.layouts import TableSpec
from threadmill.operators.key_ranges import coalesce_ranges, in_ranges
from threadmill.sinks.warehouse import Warehouse
from threadmill.streaming.runner import start

BATCHES_PER_COMPACTION = 32
DAYS_PER_FOLDER = 32


def partition_by_time(spec: TableSpec, seconds: str) -> TableSpec:
    """Partition and sort a table by a column of non-negative epoch seconds, so that it can be read by day.

    A batch of late records can span hundreds of days, so each partition covers multiple days. Its files
    are sorted by time, which lets a scan skip the days it does not need.
    """
    return replace(
        spec, partition=f"{seconds} div {DAYS_PER_FOLDER * DAY}", order=seconds
    )


class BatchLog:
    """A table to which a stream appends rows tagged with their ``batch_id``. Batch retries are idempotent."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._table = warehouse.table(
            replace(spec, ddl=f"{spec.ddl}, batch_id bigint", key=())
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append a batch. Periodically compact the partitions that have grown, reducing their rows with ``fold``."""
        if self._table.last_label() == str(batch_id):
            # Spark commits a batch's state only after all of its rows have been consumed.
            rows.write.save(format="noop", mode="append")
            return
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self._table.compact(fold)
        self._table.append(
            rows.withColumn("batch_id", F.lit(batch_id)), label=str(batch_id)
        )

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Return all rows, or at least those of the given epoch ``days`` (requires ``partition_by_time``)."""
        if days is None:
            return self._table.read()
        rows = self._table.read(partitions={day // DAYS_PER_FOLDER for day in days})
        time_ranges = coalesce_ranges((day * DAY, (day + 1) * DAY - 1) for day in days)
        return rows.filter(in_ranges(self._table.layout.order, time_ranges))

    def last_batch(self) -> DataFrame:
        """Return the most recently appended batch, reading only its files."""
        return self._table.written_since(self._table.version() - 1)


class LiveTable:
    """A merge-on-read table. Each batch writes only its upserted rows, and reads return the latest version per key."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._log = BatchLog(warehouse, spec)
        self._layout = spec

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        self._log.append(changes, batch_id, fold=self.latest)

    def read(self) -> DataFrame:
        return self.latest(self._log.read()).select(*self._layout.columns)

    def versions(
        self, before_batch: int, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return all row versions written before ``before_batch``, or at least those of the given ``days``."""
        return self._log.read(days).filter(F.col("batch_id") < before_batch)

    def latest(self, versions: DataFrame) -> DataFrame:
        # Keys are unique within a batch, so max_by takes every column from the same row.
        agg_exprs = (
            F.max_by(name, "batch_id").alias(name)
            for name in versions.columns
            if name not in self._layout.key
        )
        return versions.groupBy(*self._layout.key).agg(*agg_exprs)


class LiveAggregate:
    """A streaming aggregation whose changed groups are upserted into a table after every batch."""

    def __init__(
        self,
        aggregate: DataFrame,
        key: tuple[str, ...],
        warehouse: Warehouse,
        name: str,
    ):
        self._table = LiveTable(warehouse, TableSpec.of(name, aggregate.dtypes, key))
        self._aggregate = aggregate
        self._warehouse = warehouse
        self._name = name

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )
        return start(writer, self._warehouse, self._name, interval)

    def read(self) -> DataFrame:
        """Return the aggregate across all batches so far."""
        return self._table.read()
