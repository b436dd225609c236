"""Size statistics, schema audits, column profiles and reconciliation for the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community
from threadmill.functions.times import is_too_early, timestamps_to_seconds
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY
from threadmill.operators.allow_list import get_allowed_communities
from threadmill.operators.audit import audit_schema, parquet_stats
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.sources.dataset import STORED_NAMES, Dataset

TARGETS = (SUBMISSIONS, COMMENTS, SUMMARY)

# Loader defaults for missing or unparseable values, as formatted by ``_cast_to_string``.
_FALLBACK_STRINGS = {"string": "", "timestamp": "0", "boolean": "false"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, loader default and exact distinct counts, and maximum string length in bytes.

    A single scan unpivots the table into (column, value) pairs, which are partially aggregated before the shuffle.
    """
    values = F.array(*(_cast_to_string(name, sql_type) for name, sql_type in df.dtypes))
    value_counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = column_indexes.selectExpr("int(id) AS place", "0L AS count")

    def get_for_column(items: list) -> Column:
        return F.lit(items)[F.col("place")]

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    types = [sql_type for _, sql_type in df.dtypes]
    profile = (
        union_all([value_counts, zero_counts])
        .groupBy("place")
        .agg(
            get_for_column(df.columns).alias("column_name"),
            F.sum("count").alias("n_rows"),
            count_where(F.col("value").isNull()).alias("n_null"),
            count_where(
                F.col("value")
                == get_for_column([_FALLBACK_STRINGS.get(t) for t in types])
            ).alias("n_default"),
            F.count("value").alias("n_distinct"),
            F.when(get_for_column(types) == "string", F.max(F.octet_length("value")))
            .cast("bigint")
            .alias("max_bytes"),
        )
    )
    return profile.drop("place")


def _cast_to_string(name: str, sql_type: str) -> Column:
    return (F.unix_micros(name) if sql_type == "timestamp" else F.col(name)).cast(
        "string"
    )


def reconcile(
    summary: DataFrame, submissions: DataFrame, allow_list_entries: DataFrame
) -> DataFrame:
    """Count the ids in the summary and submission tables, and those missing from either, per allowed community."""
    summary_rows = (
        summary.filter("id IS NOT NULL")
        .select("id", community(), F.lit("summary").alias("side"))
        .distinct()
    )
    stored_rows = submissions.select("id", community(), F.lit("table").alias("side"))
    stored_ids = stored_rows.selectExpr("id", "true AS in_both")
    summary_ids = summary.select("id").distinct().withColumn("in_both", F.lit(True))
    joined_dfs = [
        lookup(
            summary_rows, stored_ids, ["id"], spread_by=["community"], probe=summary
        ),
        stored_rows.join(summary_ids, "id", "left"),
    ]
    counts = (
        union_all(joined_dfs)
        .groupBy("community")
        .agg(
            F.expr("count_if(side = 'summary') AS summary_ids"),
            F.expr("count_if(side = 'summary' AND in_both IS NULL) AS not_loaded"),
            F.expr("count_if(side = 'table') AS stored_ids"),
            F.expr("count_if(side = 'table' AND in_both IS NULL) AS not_in_summary"),
        )
    )
    report = (
        get_allowed_communities(allow_list_entries)
        .join(counts, "community", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "*", "try_divide(summary_ids - not_loaded, summary_ids) AS loaded_share"
    )


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def broken_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored submissions dated before 1990, which includes those with an unparseable timestamp."""
    return timestamps_to_seconds(
        Dataset(spark, data_dir).submissions.filter(is_too_early())
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and storage size of each target table."""
    dataset = Dataset(spark, data_dir)
    return _union_table_reports(
        {
            STORED_NAMES[spec]: parquet_stats(spark, dataset.locations(spec))
            for spec in TARGETS
        }
    )


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tables with their declared schemas, and count the rows affected by each difference."""
    dataset = Dataset(spark, data_dir)
    audits = {
        STORED_NAMES[spec]: audit_schema(dataset.as_found(spec), spec)
        for spec in TARGETS
    }
    if dataset.has("legacy_comments"):
        audits["legacy_comments"] = audit_schema(dataset.legacy_comments, COMMENTS)
    return _union_table_reports(audits)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the target tables for nulls, loader defaults and distinct values."""
    dataset = Dataset(spark, data_dir)
    return _union_table_reports(
        {STORED_NAMES[spec]: profile_columns(dataset.stored(spec)) for spec in TARGETS}
    )


def summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the submission table with the summary, counting the ids missing from either per allowed subreddit."""
    dataset = Dataset(spark, data_dir)
    return reconcile(dataset.summary, dataset.submissions, dataset.allow_list_entries)
