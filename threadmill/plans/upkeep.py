"""Maintenance jobs for a warehouse's Parquet tables: allow-list sync, schema migration and deduplication."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community
from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY
from threadmill.operators.allow_list import AllowList, get_allowed_communities
from threadmill.operators.audit import conform_to_schema, differences
from threadmill.operators.keys import union_all, union_by_kind
from threadmill.operators.skew import lookup
from threadmill.plans.loader import Loader
from threadmill.plans.results import Additions
from threadmill.records import COMMENT
from threadmill.sinks.table import Table
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def sync_with_allow_list(
    lines: DataFrame, allow_list_entries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Delete communities that are no longer on the allow-list, and backfill allowed ones that have no rows yet.

    All lines are read, regardless of the ledger. Rows without a subreddit are kept. Returns the row
    counts (before, deleted, added and after) per kind and community.
    """
    allow_list = AllowList(allow_list_entries)
    tables = warehouse.by_kind
    stored = union_by_kind(
        {
            kind: table.read().select(community()).dropna()
            for kind, table in tables.items()
        }
    )
    tasks = {
        kind: partial(_delete_unlisted, table, allow_list)
        for kind, table in tables.items()
    }
    tasks["count"] = lambda: materialize(
        stored.groupBy("kind", "community").agg(F.count("*").alias("rows_before"))
    )
    counts_before = run_concurrently(warehouse.spark, tasks)["count"]

    new_communities = get_allowed_communities(allow_list_entries).join(
        counts_before, "community", "left_anti"
    )
    additions = Additions(warehouse)
    Loader(warehouse, AllowList(new_communities.toDF("subreddit"))).load(lines)

    changes = [
        allow_list.mark(counts_before, row_key=["kind"]).selectExpr(
            "*", "IF(listed, 0, rows_before) AS rows_deleted"
        ),
        additions.rows().select("kind", community(), F.lit(1).alias("rows_added")),
    ]
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_deleted", "rows_added")
    )
    row_counts = union_all(changes).groupBy("kind", "community").agg(*totals)
    return row_counts.selectExpr(
        "*", "rows_before - rows_deleted + rows_added AS rows_after"
    )


def _delete_unlisted(table: Table, allow_list: AllowList) -> None:
    rows = allow_list.mark(
        table.read_for_rewrite().withColumn("community", community()), row_key=["id"]
    )
    table.replace(rows.filter("listed OR community IS NULL"))


def compact_summary(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the summary table.

    Returns the distinct rows with their number of ``copies`` and a ``conflicting`` flag, which is
    true when a different row has the same id.
    """
    truncated_timestamp = F.timestamp_seconds(F.unix_seconds("created_utc"))
    rows = warehouse.summary.read().withColumn("created_utc", truncated_timestamp)
    deduplicated = materialize(
        rows.groupBy(*SUMMARY.columns).agg(F.count("*").alias("copies"))
    )
    warehouse.summary.keep_last_lines()
    warehouse.summary.replace(deduplicated)
    conflicting_ids = (
        deduplicated.groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr("id", "true AS conflicting")
    )
    return lookup(
        deduplicated, conflicting_ids, ["id"], spread_by=SUMMARY.columns
    ).fillna({"conflicting": False})


def migrate_legacy_table(legacy_df: DataFrame, kind: str, warehouse: Warehouse) -> int:
    """Insert the rows of a table with schema drift, skipping existing ids, and return the number inserted.

    Rows with a value that cannot be cast to the target schema are quarantined.
    """
    table = warehouse.by_kind[kind]
    for schema_diff in differences(dict(legacy_df.dtypes), table.layout.types):
        log.warning(
            "the table to migrate departs from %s: %s", table.layout.name, schema_diff
        )
    conformed = conform_to_schema(legacy_df, table.layout)
    warehouse.quarantine_table_rows(
        table.layout, conformed.filter(F.size("violations") > 0)
    )
    return table.insert_new(conformed.filter(F.size("violations") == 0))


def apply_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the tables with a changed allow-list: delete removed subreddits and backfill added ones."""
    dataset = Dataset(spark, data_dir)
    return sync_with_allow_list(
        dataset.lines,
        dataset.allow_list_entries,
        dataset.working_copy(SUBMISSIONS, COMMENTS),
    )


def summary_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate summary rows left by replayed loads, and flag ids with conflicting rows."""
    return timestamps_to_seconds(
        compact_summary(Dataset(spark, data_dir).working_copy(SUMMARY))
    )


def legacy_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy comments into the current comments table and return that table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(COMMENTS)
    migrate_legacy_table(dataset.legacy_comments, COMMENT, warehouse)
    return timestamps_to_seconds(warehouse.comments.read())
