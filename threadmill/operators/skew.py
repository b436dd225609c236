"""Joins and running totals that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.workspace import materialize

# Approximate row count at which a key is considered hot. Only the most frequent keys are salted. Any
# others each hold under 1% of the rows, and adaptive query execution splits their partitions.
HOT_KEY_ROWS = 20_000
MOST_HOT_KEYS = 100
_PROBE_SHARE = 0.01
_MIN_SALT_BUCKETS = 64

MOST_BROADCAST_VALUES = 500_000

# Spark assigns at least this many bytes to a scan task, regardless of the per-row processing cost.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and overestimates joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *row_key: str) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    A scan that already has enough splits is returned unchanged, so large inputs are never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions, *row_key)
        if n_partitions > 1 and n_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def get_broadcastable_values(hashes: DataFrame) -> DataFrame | None:
    """Return the distinct values of a single bigint column with a broadcast hint, or None if there are too many."""
    values = hashes.distinct().limit(MOST_BROADCAST_VALUES + 1).toArrow()
    if len(values) > MOST_BROADCAST_VALUES:
        return None
    return F.broadcast(hashes.sparkSession.createDataFrame(values, hashes.schema))


def _prefilter_by_join_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """If ``rows`` is small, filter ``table`` with a broadcast semi-join to avoid shuffling the whole table."""
    key_hash = F.xxhash64(*on)
    broadcast_keys = (
        get_broadcastable_values(rows.select(key_hash.alias("_key")))
        if can_broadcast(rows)
        else None
    )
    return (
        table
        if broadcast_keys is None
        else table.join(broadcast_keys, key_hash == F.col("_key"), "left_semi")
    )


class HotKeys:
    """Join keys, including null, that are frequent enough to need salting.

    They are estimated from a small sample, which only affects partitioning, never the join result.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._on = list(on)
        key_counts = (
            rows.select(F.xxhash64(*on).alias("key"))
            .sample(_PROBE_SHARE, seed=0)
            .groupBy("key")
            .count()
        )
        hot_keys = key_counts.filter(
            F.col("count") >= HOT_KEY_ROWS * _PROBE_SHARE
        ).orderBy(F.desc("count"))
        self._hashes = [row.key for row in hot_keys.take(MOST_HOT_KEYS)]

    def join(
        self, rows: DataFrame, table: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join with hot keys salted by ``spread_by``, replicating only their ``table`` rows to every salt bucket."""
        if not self._hashes:
            return rows.join(table, self._on, how)
        is_hot = F.xxhash64(*self._on).isin(self._hashes)
        n_buckets = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
        salt = F.when(
            is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(n_buckets)).cast("int")
        ).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, n_buckets - 1).otherwise(0))
        )
        salted = rows.withColumn("_salt", salt).join(
            table.withColumn("_salt", all_salts), [*self._on, "_salt"], how
        )
        return salted.drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    The table is broadcast if it fits the threshold; otherwise hot keys are salted by ``spread_by``.
    If the inputs are themselves joins, pass simpler DataFrames to estimate from: ``probe`` must
    contain all the keys of ``rows``, and ``bounded_by`` must be at least as large as ``table``.
    """
    if can_broadcast(table if bounded_by is None else bounded_by):
        return rows.join(F.broadcast(table), list(on), how)
    probe = rows if probe is None else probe
    return HotKeys(probe, on).join(
        rows, _prefilter_by_join_keys(table, probe, on), how, spread_by
    )


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: Column,
    block: Column,
) -> DataFrame:
    """Add each row's ``running_total`` of ``weight`` within its group, and the ``group_total``.

    A plain window would sort an entire group in one task. Instead, ``block`` splits each group into
    blocks that are summed independently and then offset by the totals of the preceding blocks.
    ``block`` must be non-decreasing in ``order``. ``rows`` is read twice.
    """
    rows = rows.withColumns({"_block": block, "_weight": weight})
    block_keys = [*group, "_block"]
    group_window = Window.partitionBy(*group)
    offsets = (
        rows.groupBy(*block_keys)
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *block_keys,
            (
                F.sum("_total").over(group_window.orderBy("_block")) - F.col("_total")
            ).alias("_before"),
            F.sum("_total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(offsets, block_keys)
        .withColumn(
            "running_total", F.col("_before") + F.sum("_weight").over(running_window)
        )
        .drop("_block", "_weight", "_before")
    )


def running_total_by_range(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``running_total`` with range partitions as blocks, for sort keys of unknown distribution."""
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return running_total(
        materialize(partitioned), group, order, weight, F.col("_range")
    ).drop("_range")
