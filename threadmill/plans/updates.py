"""Upsert jobs that overwrite stored values with incoming ones, and a dry-run preview of their changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import (
    COMMENTS,
    TABLE_SPEC_BY_KIND,
    LINEAGE_COLUMNS,
    SUBMISSIONS,
    TableSpec,
)
from threadmill.operators.keys import (
    last_per_key,
    split_by_incoming_keys,
    union_by_kind,
)
from threadmill.operators.normalize import to_table_rows
from threadmill.operators.screen import loadable_records
from threadmill.plans.ingest import load_one_kind
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.results import all_posts
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sources.dataset import Dataset
from threadmill.workspace import run_concurrently, materialize


def compare_with_stored(
    updates: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the upsert ``outcome``, ``changed_columns`` and ``score_change`` for each update.

    ``updates`` must have one row per id.
    """

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return timestamps_to_seconds(df).select(
            "id", F.struct(*spec.updatable).alias(name)
        )

    candidates, _ = split_by_incoming_keys(stored, updates, spec.key)
    is_stored = F.col("old").isNotNull()
    column_diffs = (
        F.expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in sorted(spec.updatable)
    )
    changed_columns = F.when(is_stored, F.concat_ws(",", *column_diffs)).otherwise("")
    outcome = (
        F.when(~is_stored, "insert")
        .when(F.col("changed_columns") == "", "unchanged")
        .otherwise("update")
    )
    return (
        pack_columns(updates, "new")
        .join(pack_columns(candidates, "old"), "id", "left")
        .withColumn("changed_columns", changed_columns)
        .select(
            "id",
            outcome.alias("outcome"),
            "changed_columns",
            F.try_subtract(F.col("new.score").cast("bigint"), "old.score").alias(
                "score_change"
            ),
        )
    )


def split_in_file_order(lines: DataFrame, n_deliveries: int) -> list[DataFrame]:
    """Split the lines at file boundaries into at most ``n_deliveries`` batches of similar size, in path order."""
    partitioned = lines.select("path").repartitionByRange(n_deliveries, "path")
    bounds = sorted(
        path
        for _, path in partitioned.groupBy(F.spark_partition_id())
        .agg(F.min("path"))
        .collect()
    )
    batches = [lines.filter(F.col("path") >= lower) for lower in bounds]
    return [
        batch.filter(F.col("path") < upper) for batch, upper in zip(batches, bounds[1:])
    ] + batches[-1:]


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows an upsert would insert or update, and which columns would change. Nothing is written."""
    dataset = Dataset(spark, data_dir)

    def preview_kind(kind: str) -> DataFrame:
        rows = to_table_rows(
            loadable_records(dataset.lines, dataset.allow_list, kind), kind
        )
        updates = materialize(last_per_key(rows, ["id"], LINEAGE_COLUMNS))
        return compare_with_stored(
            updates, dataset.by_kind[kind], TABLE_SPEC_BY_KIND[kind]
        )

    return union_by_kind(
        run_concurrently(
            spark, {kind: partial(preview_kind, kind) for kind in TABLE_SPEC_BY_KIND}
        )
    )


def upsert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last input record for each submission, preserving its stored subreddit_id, and return the table."""
    return load_one_kind(
        spark, data_dir, LoadOptions(kind=SUBMISSION, on_conflict="update")
    )


def upsert_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last input record for each comment and return the table."""
    return load_one_kind(
        spark, data_dir, LoadOptions(kind=COMMENT, on_conflict="update")
    )


def merge_newest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping crawls, keeping the most recently retrieved version of each comment, and return the table."""
    return load_one_kind(
        spark, data_dir, LoadOptions(kind=COMMENT, on_conflict="newest")
    )


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into both tables in one pass, populating subreddit_id for new submissions, and return both tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS)
    Loader(
        warehouse,
        dataset.allow_list,
        LoadOptions(on_conflict="update", keep_subreddit_id=True),
    ).load(dataset.lines)
    return all_posts(warehouse)


def upsert_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into both tables in batches, deleting superseded directories after each batch, and return both tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS, keep_versions=0)
    loader = Loader(warehouse, dataset.allow_list, LoadOptions(on_conflict="update"))
    for batch in split_in_file_order(dataset.lines, n_deliveries=3):
        loader.load(batch)
    return all_posts(warehouse)
