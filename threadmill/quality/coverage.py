"""Coverage, duplicate and gap reports for the dumps, and reconciliation against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.times import (
    to_plausible_seconds,
    is_plausible_time,
    timestamps_to_seconds,
    utc_day,
)
from threadmill.layouts import COMMENTS, LINEAGE_COLUMNS, SUBMISSIONS
from threadmill.operators.allow_list import get_allowed_communities
from threadmill.operators.decode import decode, field
from threadmill.operators.keys import union_all
from threadmill.operators.normalize import storable_records
from threadmill.operators.progress import with_progress
from threadmill.records import SUBMISSION
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize

BASELINE_DAYS = 7

# Gaps are detected hierarchically: within blocks of 2^16 ids, then between those blocks within larger ones,
# up to the 63 bits of the longest id. This limits each window partition to 2^16 rows.
_GAP_BLOCK_BITS = (16, 32, 48, 63)


def catalog_communities(records: DataFrame, allow_list_entries: DataFrame) -> DataFrame:
    """Return the size, spelling count and time range of each community in the valid records or on the allow-list."""
    community_stats = records.groupBy("community").agg(
        F.count_distinct(F.when(F.col("kind") == SUBMISSION, F.col("id"))).alias(
            "submissions"
        ),
        F.count_distinct(F.when(F.col("kind") != SUBMISSION, F.col("id"))).alias(
            "comments"
        ),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line")).alias("n_bytes"),
        F.count_distinct("subreddit").alias("spellings"),
        F.min(to_plausible_seconds()).alias("first_created"),
        F.max(to_plausible_seconds()).alias("last_created"),
    )
    allowed = get_allowed_communities(allow_list_entries).withColumn(
        "listed", F.lit(True)
    )
    defaults = {"listed": False} | dict.fromkeys(
        ("submissions", "comments", "n_lines", "n_bytes", "spellings"), 0
    )
    return allowed.join(community_stats, "community", "full").fillna(defaults)


def find_duplicates(records: DataFrame) -> DataFrame:
    """Find ids that have more than one valid record.

    Returns each id's number of copies, files and distinct row versions, and its first and last source location.
    """
    # Compare versions by the SHA-256 hash of the row to avoid shuffling the text columns.
    submission_json, comment_json = (
        F.to_json(F.struct(*spec.columns)) for spec in (SUBMISSIONS, COMMENTS)
    )
    row_hash = F.unhex(
        F.sha2(
            F.when(F.col("kind") == SUBMISSION, submission_json).otherwise(
                comment_json
            ),
            256,
        )
    )
    hashed = timestamps_to_seconds(records).select(
        "kind", "id", *LINEAGE_COLUMNS, row_hash.alias("version")
    )
    id_stats = hashed.groupBy("kind", "id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("path").alias("n_files"),
        F.count_distinct("version").alias("versions"),
        F.min(F.struct(*LINEAGE_COLUMNS)).alias("first"),
        F.max(F.struct(*LINEAGE_COLUMNS)).alias("last"),
    )
    lineage_exprs = (
        f"{prefix}.{name} AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name in LINEAGE_COLUMNS
    )
    return id_stats.filter("copies > 1").selectExpr(
        "kind", "id", "copies", "n_files", "versions", *lineage_exprs
    )


def find_gaps(ids: DataFrame) -> DataFrame:
    """Return the numeric ranges missing between the base-36 ``id`` values of each ``kind``."""
    numeric_id = F.conv("id", 36, 10).cast("bigint").alias("low")
    parsed_ids = ids.filter(F.col("id").rlike(r"\A[0-9a-z]{1,12}\z")).select(
        "kind", numeric_id
    )
    ranges = materialize(parsed_ids.distinct()).withColumn("high", F.col("low"))
    gaps = []
    for bits in _GAP_BLOCK_BITS:
        block_key = ["kind", F.shiftright("low", bits)]
        gap_start = (
            F.lag("high").over(Window.partitionBy(*block_key).orderBy("low")) + 1
        )
        gaps.append(
            ranges.select(
                "kind",
                gap_start.alias("first_missing"),
                (F.col("low") - 1).alias("last_missing"),
            )
        )
        ranges = ranges.groupBy(*block_key).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_all(gaps)
        .selectExpr("*", "last_missing - first_missing + 1 AS n_missing")
        .filter("n_missing > 0")
    )


def compute_daily_volume(records: DataFrame) -> DataFrame:
    """Count distinct ids per kind and day, including empty days, and compare with the preceding week's median."""
    dated_records = records.filter(is_plausible_time())
    daily_counts = dated_records.groupBy("kind", utc_day().alias("day")).agg(
        F.count_distinct("id").alias("ids")
    )
    # The window partitions below are small: at most one row per day in the plausible date range.
    next_day = F.lead("day").over(Window.partitionBy("kind").orderBy("day"))
    date_ranges = daily_counts.withColumn(
        "days", F.sequence("day", F.coalesce(F.date_sub(next_day, 1), "day"))
    )
    gap_filled = date_ranges.withColumn("created_day", F.explode("days")).selectExpr(
        "kind", "created_day", "IF(created_day = day, ids, 0) AS n_records"
    )
    baseline_window = (
        Window.partitionBy("kind")
        .orderBy("created_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    week = F.sort_array(F.collect_list("n_records").over(baseline_window))
    report = gap_filled.withColumn(
        "baseline",
        F.when(F.size(week) == BASELINE_DAYS, F.get(week, BASELINE_DAYS // 2)),
    )
    return report.withColumn("ratio", F.try_divide("n_records", "baseline"))


def audit_ledger(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return actual and recorded counts, with a reconciliation ``status``, for each path in the lines or the ledger."""
    line_sizes = lines.select(*LINEAGE_COLUMNS, F.octet_length("line").alias("n_bytes"))
    actual_counts = (
        with_progress(line_sizes, ledger)
        .groupBy("path")
        .agg(
            F.count("*").alias("actual_lines"),
            F.sum("n_bytes").alias("actual_bytes"),
            F.expr("count_if(line_no <= after_line_no) AS passed_lines"),
            F.expr("sum(IF(line_no <= after_line_no, n_bytes, 0)) AS passed_bytes"),
        )
    )
    status_expr = """CASE
        WHEN actual_lines IS NULL THEN 'absent'
        WHEN is_done IS NULL THEN 'new'
        WHEN is_done AND total_lines = actual_lines AND total_read = actual_bytes THEN 'done'
        WHEN is_done THEN 'done_mismatch'
        WHEN total_lines = passed_lines AND total_read = passed_bytes THEN 'resumable'
        ELSE 'resume_mismatch' END AS status"""
    joined = actual_counts.join(ledger, "path", "full")
    return joined.selectExpr(
        "path", status_expr, "actual_lines", "actual_bytes", "total_lines", "total_read"
    )


def subreddit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every subreddit in the dumps, to help build an allow-list and find unmatched entries."""
    dataset = Dataset(spark, data_dir)
    return catalog_communities(
        storable_records(dataset.lines), dataset.allow_list_entries
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the dumps and whether their records conflict."""
    return find_duplicates(storable_records(Dataset(spark, data_dir).lines))


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the sequential ids to measure how many records the dumps are missing."""
    return find_gaps(
        decode(Dataset(spark, data_dir).lines)
        .filter("valid")
        .select("kind", field("id"))
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily volume of the dumps with the preceding week to reveal outages and spikes."""
    return compute_daily_volume(storable_records(Dataset(spark, data_dir).lines))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the dumps to find files that were replaced or marked done too early."""
    dataset = Dataset(spark, data_dir)
    return audit_ledger(dataset.dump_lines, dataset.ledger)
