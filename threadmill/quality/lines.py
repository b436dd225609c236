"""Line-level data quality reports and dry-run load metrics for the dumps."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import json_values as json
from threadmill.functions.evaluation import with_columns_once
from threadmill.layouts import TABLE_SPEC_BY_KIND, LINEAGE_COLUMNS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import (
    by_kind,
    field,
    record_text,
    with_record_kind,
    violations_as,
)
from threadmill.operators.keys import union_all, union_by_kind
from threadmill.operators.normalize import DEFAULTS
from threadmill.operators.screen import loadable_records, screen
from threadmill.operators.skew import lookup
from threadmill.records import COMMENT, SUBMISSION, TIME_FIELDS
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize_with_metrics

log = logging.getLogger(__name__)

LINE_COUNTS = (
    "processed",
    "rejected",
    "filtered_out",
    "already_stored",
    "repeated",
    "inserted",
)


def count_line_outcomes(
    lines: DataFrame, allow_list: AllowList, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count the lines per file that an insert-only load would reject, filter out, skip or insert.

    ``tables`` maps each kind to its stored table; none is modified. Logs the totals and the elapsed time.
    """
    start_time = time.monotonic()
    key_cols = ["kind", "id"]
    stored_ids = union_by_kind(
        {
            kind: table.selectExpr("id", "true AS is_stored")
            for kind, table in tables.items()
        }
    )
    screened = screen(lines, allow_list).selectExpr(
        *LINEAGE_COLUMNS, "kind", "rejected", "IF(loadable, id, NULL) AS id"
    )
    with ScratchSpace(lines.sparkSession) as scratch:
        screened = scratch.save(screened)
        loadable = lookup(
            screened.filter("id IS NOT NULL"),
            stored_ids,
            key_cols,
            spread_by=LINEAGE_COLUMNS,
        )
        inserts = (
            loadable.filter("is_stored IS NULL")
            .groupBy(*key_cols)
            .agg(F.min("path").alias("path"))
        )
        outcome_dfs = [
            screened.filter("id IS NULL"),
            loadable,
            inserts.selectExpr("kind", "path", "true AS is_first"),
        ]
        file_counts = (
            union_all(outcome_dfs)
            .groupBy("path", "kind")
            .agg(
                F.count("rejected").alias("processed"),
                F.count_if("rejected").alias("rejected"),
                F.expr("count_if(id IS NULL AND NOT rejected) AS filtered_out"),
                F.count("is_stored").alias("already_stored"),
                F.expr("count(id) - count(is_stored) - count(is_first) AS repeated"),
                F.count("is_first").alias("inserted"),
            )
        )
        report, totals = materialize_with_metrics(
            file_counts, **{name: F.sum(name) for name in LINE_COUNTS}
        )
    log.info("accounted for %s in %.1f s", totals, time.monotonic() - start_time)
    return report


def count_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files per kind, top-level field and JSON type, and flag whether the schema declares the field."""
    text = record_text()
    fields = with_record_kind(lines).select(
        "kind",
        "path",
        "line",
        F.explode(json.parse_strict_object(text)).alias("field", "value"),
    )
    json_type = json.json_type(F.col("value"), F.col("field"), text).alias("json_type")
    file_counts = fields.groupBy("kind", "field", json_type, "path").count()
    is_declared = by_kind(
        F.col("kind"),
        lambda record_format: F.col("field").isin(list(record_format.fields)),
    )
    return file_counts.groupBy(
        "kind", "field", "json_type", is_declared.alias("declared")
    ).agg(
        F.sum("count").alias("n_lines"),
        F.count("*").alias("n_files"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
    )


def count_fallbacks(records: DataFrame) -> DataFrame:
    """Count the values replaced during normalization, per file, field and ``fallback`` reason."""

    def flag_defaulted(name: str) -> Column:
        kinds = [
            kind for kind, spec in TABLE_SPEC_BY_KIND.items() if name in spec.types
        ]
        return F.when(
            F.col("kind").isin(kinds) & field(name).try_cast("string").isNull(),
            "defaulted",
        )

    fallbacks = {name: json.time_fallback_reason(field(name)) for name in TIME_FIELDS}
    fallbacks |= {name: flag_defaulted(name) for name in DEFAULTS}
    has_numeric_parent = json.type_tag(field("parent_id")) == json.INT64
    fallbacks["parent_id"] = flag_defaulted("parent_id").when(
        has_numeric_parent, "numeric_parent"
    )
    reasons_df = records.select(
        *LINEAGE_COLUMNS,
        *(fallback.alias(name) for name, fallback in fallbacks.items()),
    )
    return (
        reasons_df.unpivot(list(LINEAGE_COLUMNS), list(fallbacks), "field", "fallback")
        .filter("fallback IS NOT NULL")
        .groupBy("path", "field", "fallback")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def check_routing(lines: DataFrame) -> DataFrame:
    """Count the lines per file that are valid as each kind, and flag files where more match the other kind."""
    is_submission = F.col("kind") == SUBMISSION
    routed = with_record_kind(lines).withColumn(
        "other_kind", F.when(is_submission, COMMENT).otherwise(SUBMISSION)
    )
    # Each kind requires a field that the other forbids, so a line matches at most one schema.
    valid_as = F.coalesce(
        *(
            F.when(F.size(violations_as(name)) == 0, F.col(name))
            for name in ("kind", "other_kind")
        )
    )
    return (
        with_columns_once(routed, valid_as=valid_as)
        .groupBy("path", "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("valid_as") == SUBMISSION).alias("valid_as_submission"),
            F.count_if(F.col("valid_as") == COMMENT).alias("valid_as_comment"),
            F.expr(
                "count_if(valid_as != kind) > count_if(valid_as = kind) AS misrouted"
            ),
        )
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines a load would reject; return one row per violation with its location, field and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_workspace(spark)
    warehouse.quarantine_lines(screen(dataset.lines, dataset.allow_list))
    return warehouse.quarantine.read().drop("raw_bytes")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of a load by outcome: rejected, filtered out, already stored, repeated or inserted."""
    dataset = Dataset(spark, data_dir)
    return count_line_outcomes(dataset.lines, dataset.allow_list, dataset.by_kind)


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in well-formed lines to detect schema drift."""
    return count_fields(Dataset(spark, data_dir).lines)


def normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the values that loading would silently replace with defaults or fallbacks."""
    dataset = Dataset(spark, data_dir)
    return count_fallbacks(loadable_records(dataset.lines, dataset.allow_list))


def misrouted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dump files whose path routes them to the wrong record kind."""
    return check_routing(Dataset(spark, data_dir).lines)
