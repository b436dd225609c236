"""Propagate deletions by redacting stored values that any crawl shows as deleted or removed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import DELETED, REMOVED, is_named
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY, TableSpec
from threadmill.operators.decode import decode, field
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.database import DatabaseTable
from threadmill.sinks.table import Table
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import STORED_NAMES, Dataset
from threadmill.workspace import (
    ScratchSpace,
    run_concurrently,
    materialize_with_metrics,
)

# Record kind and text column for each table.
_KIND_AND_TEXT_COLUMN = {
    SUBMISSIONS: (SUBMISSION, "selftext"),
    COMMENTS: (COMMENT, "body"),
    SUMMARY: (SUBMISSION, None),
}


def extract_deletion_notices(lines: DataFrame) -> DataFrame:
    """Return one notice per ``kind`` and ``id`` whose author or text is deleted or removed in any valid line.

    Each notice has an ``author_deleted`` flag and the text's ``marker``. Deletion takes precedence over
    removal. The subreddit and crawl time are ignored.
    """
    text = F.when(F.col("kind") == SUBMISSION, field("selftext")).otherwise(
        field("body")
    )
    deletion_flags = (
        decode(lines)
        .filter("valid")
        .select(
            "kind",
            field("id").alias("id"),
            (field("author") == DELETED).alias("author_deleted"),
            F.when(text.isin(DELETED, REMOVED), text).alias("marker"),
        )
    )
    by_record = deletion_flags.filter("author_deleted OR marker IS NOT NULL").groupBy(
        "kind", "id"
    )
    return by_record.agg(
        F.bool_or("author_deleted").alias("author_deleted"),
        F.min("marker").alias("marker"),
    )


def apply_deletion_notices(
    lines: DataFrame, warehouse: Warehouse
) -> dict[TableSpec, DataFrame]:
    """Apply the lines' deletion notices to the three tables, rewriting only the partitions or rows that change.

    This is idempotent: rows are never added or dropped, and values are never restored. Returns a DataFrame
    per table listing each changed ``id`` with its updated row count (``n_rows``), ``author_erased`` and the
    ``text_marker`` written. Superseded Parquet directories retain the old values until their owner deletes them.
    """
    get_table = (warehouse.database or warehouse).table
    with ScratchSpace(warehouse.spark) as scratch:
        notices = scratch.save(extract_deletion_notices(lines))
        tasks = {
            spec.name: partial(
                _redact_table,
                get_table(spec),
                notices,
                scratch,
                *_KIND_AND_TEXT_COLUMN[spec],
            )
            for spec in _KIND_AND_TEXT_COLUMN
        }
        return dict(
            zip(
                _KIND_AND_TEXT_COLUMN, run_concurrently(warehouse.spark, tasks).values()
            )
        )


def _redact_table(
    table: Table | DatabaseTable,
    notices: DataFrame,
    scratch: ScratchSpace,
    kind: str,
    text: str | None,
) -> DataFrame:
    notices = notices.filter(F.col("kind") == kind)
    has_text = ~F.col(text).isin("", DELETED, REMOVED) if text else F.lit(False)

    def flag_redactions(rows: DataFrame) -> DataFrame:
        author_erased = F.coalesce("author_deleted", F.lit(False)) & is_named()
        joined = lookup(rows, notices, ["id"], spread_by=SUMMARY.columns)
        return joined.withColumns(
            {
                "author_erased": author_erased,
                "text_marker": F.when(has_text, F.col("marker")),
            }
        )

    def redact_rows(rows: DataFrame) -> DataFrame:
        rows = flag_redactions(rows).withColumn(
            "author", F.when(F.col("author_erased"), DELETED).otherwise(F.col("author"))
        )
        return rows.withColumn(text, F.coalesce("text_marker", text)) if text else rows

    affected = flag_redactions(table.read_near(notices, scratch=scratch)).filter(
        "author_erased OR text_marker IS NOT NULL"
    )
    redaction_aggs = (
        F.max(name).alias(name) for name in ("author_erased", "text_marker")
    )
    changes, metrics = materialize_with_metrics(
        affected.groupBy("id").agg(F.count("*").alias("n_rows"), *redaction_aggs),
        ids=F.count("*"),
    )
    if metrics["ids"] and isinstance(table, Table):
        table.rewrite_near(changes, redact_rows)
    elif metrics["ids"]:
        table.overwrite("author", DELETED, changes.filter("author_erased"))
        for marker in (DELETED, REMOVED) if text else ():
            table.overwrite(
                text, marker, changes.filter(F.col("text_marker") == marker)
            )
    return changes


def propagate_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact author names and text that any crawl shows as deleted from all tables, and return the changes."""
    dataset = Dataset(spark, data_dir)
    changes = apply_deletion_notices(
        dataset.lines, dataset.working_copy(*_KIND_AND_TEXT_COLUMN)
    )
    return union_all(
        rows.select(F.lit(STORED_NAMES[spec]).alias("table_name"), "*")
        for spec, rows in changes.items()
    )
