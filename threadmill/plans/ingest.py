"""Append-only ingestion of decompressed dump lines. Existing rows are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import (
    COMMENTS,
    TABLE_SPEC_BY_KIND,
    LEDGER,
    LINEAGE_COLUMNS,
    SUBMISSIONS,
    SUMMARY,
)
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import (
    OUT_OF_RANGE,
    decode,
    with_record_kind,
    violations_where,
)
from threadmill.operators.keys import union_all
from threadmill.operators.normalize import normalize
from threadmill.operators.screen import belongs_in_summary, evidence
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.results import Additions, all_posts
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, run_concurrently


def load_summary(lines: DataFrame, warehouse: Warehouse) -> int:
    """Append a summary row for every submission line, regardless of subreddit, and return the row count.

    The summary table has no key, so duplicates are appended too. Lines that produce no row are quarantined.
    """
    warehouse.summary.create()
    date_violations = violations_where(
        {"created_utc": F.col("valid") & ~belongs_in_summary()}, OUT_OF_RANGE
    )
    validated = normalize(decode(lines, SUBMISSION)).withColumn(
        "violations", F.concat("violations", date_violations)
    )
    with ScratchSpace(warehouse.spark, "staged") as scratch:
        staged = scratch.save(
            validated.select(*LINEAGE_COLUMNS, *SUMMARY.columns, *evidence())
        )
        writes = {
            "summary": lambda: warehouse.summary.append(
                staged.filter(F.size("violations") == 0)
            ),
            "quarantine": lambda: warehouse.quarantine_lines(staged),
        }
        return run_concurrently(warehouse.spark, writes)["summary"]


def simulate_crash_recovery(
    lines: DataFrame,
    allow_list: AllowList,
    warehouse: Warehouse,
    first_stage_lines: int = 20,
) -> None:
    """Exercise crash recovery by loading in three runs, interrupting the second just before its checkpoint.

    The first run commits the start of every file. The second writes the rest without saving a
    checkpoint. The third resumes from the last checkpoint and completes the load.
    """
    Loader(
        warehouse,
        allow_list,
        LoadOptions(summary=True, max_lines_per_file=first_stage_lines),
    ).resume(lines)
    interrupted_loader = Loader(warehouse, allow_list, LoadOptions(summary=True))
    with interrupted_loader.stage(
        interrupted_loader.pending(lines), by_target=True
    ) as batch:
        interrupted_loader.write(batch, resumed=True)
    Loader(warehouse, allow_list, LoadOptions(summary=True)).resume(lines)


def count_written_per_file(warehouse: Warehouse) -> DataFrame:
    """Return the checkpoint of each source ``path`` and its row counts in the warehouse's Parquet tables."""
    table_dfs = [
        warehouse.ledger.read(),
        *(
            table.read(with_origin=True).selectExpr("path", "true AS loaded")
            for table in warehouse.by_kind.values()
        ),
        warehouse.summary.read(with_origin=True).selectExpr(
            "path", "true AS summarised"
        ),
        warehouse.quarantine.read().select(*LINEAGE_COLUMNS).distinct(),
    ]
    rows_with_path = union_all(table_dfs).filter("path IS NOT NULL")
    return rows_with_path.groupBy("path").agg(
        F.max("total_lines").alias("total_lines"),
        F.max("total_read").alias("total_read"),
        (F.count_if("is_done") > 0).alias("is_done"),
        F.count("loaded").alias("loaded_rows"),
        F.count("summarised").alias("summary_rows"),
        F.count("line_no").alias("quarantined_lines"),
        F.min("line_no").alias("first_quarantined_line"),
    )


def load_one_kind(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    """Load the dump lines of ``options.kind`` into a copy of the existing table, and return that table."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(TABLE_SPEC_BY_KIND[options.kind])
    Loader(warehouse, data.allow_list, options).load(data.lines)
    return timestamps_to_seconds(warehouse.by_kind[options.kind].read())


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first occurrence of each new submission in allow-listed subreddits and return the updated table."""
    return load_one_kind(spark, data_dir, LoadOptions(kind=SUBMISSION))


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first occurrence of each new comment in allow-listed subreddits and return the updated table."""
    return load_one_kind(spark, data_dir, LoadOptions(kind=COMMENT))


def load_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load: create both tables and insert the first occurrence of each id."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_workspace(spark)
    Loader(warehouse, data.allow_list).load(data.lines)
    return all_posts(warehouse)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append submissions from all subreddits to the existing summary table and return the updated table."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(SUMMARY)
    load_summary(data.lines, warehouse)
    return timestamps_to_seconds(warehouse.summary.read())


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new summary table from the dumps alone and return it with lineage columns."""
    warehouse = Warehouse.in_workspace(spark)
    load_summary(Dataset(spark, data_dir).lines, warehouse)
    return timestamps_to_seconds(warehouse.summary.read(with_origin=True))


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load from its ledger checkpoints and return one row per inserted record."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS, LEDGER)
    additions = Additions(warehouse)
    Loader(warehouse, data.allow_list).resume(data.lines)
    return additions.receipt()


def ingest_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a staged load before its checkpoint, restart it, and return the written row counts per file."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_workspace(spark)
    simulate_crash_recovery(data.lines, data.allow_list, warehouse)
    return count_written_per_file(warehouse).drop("first_quarantined_line")


def ingest_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file all-or-nothing, refusing files with any rejected line, and return each file's status."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS)
    Loader(warehouse, data.allow_list, LoadOptions(on_error="refuse_file")).resume(
        data.lines
    )
    return with_record_kind(count_written_per_file(warehouse)).selectExpr(
        "path",
        "kind",
        "IF(is_done, 'loaded', 'refused') AS status",
        "quarantined_lines AS rejected_lines",
        "first_quarantined_line AS first_rejected_line",
        "loaded_rows AS inserted",
    )
