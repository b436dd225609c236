"""Standalone jobs that each run one load step over the dumps, for inspection or downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.evaluation import let
from threadmill.functions.json_values import unsigned_seconds
from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import LINEAGE_COLUMNS, SUMMARY
from threadmill.operators.decode import decode, field, record_text
from threadmill.operators.keys import first_per_key, union_by_kind
from threadmill.operators.normalize import (
    normalize,
    storable_records,
    to_table_rows,
    typed_fields,
    valid_records,
)
from threadmill.operators.progress import pending_lines
from threadmill.operators.screen import belongs_in_summary, evidence, loadable_records
from threadmill.operators.skew import lookup
from threadmill.records import COMMENT, FORMATS, SUBMISSION, TIME_FIELDS
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, run_concurrently, materialize


def convert_full_records(
    lines: DataFrame, kind: str, warehouse: Warehouse
) -> DataFrame:
    """Write the valid records of one kind to a typed table with all fields, and quarantine invalid lines."""
    record_format = FORMATS[kind]
    decoded = decode(lines, kind, all_fields=True)
    with ScratchSpace(warehouse.spark, "staged") as scratch:
        staged = scratch.save(
            decoded.select(
                *LINEAGE_COLUMNS, "valid", *typed_fields(record_format), *evidence()
            )
        )
        typed_records = staged.filter("valid").select(
            *LINEAGE_COLUMNS, *record_format.fields
        )
        writes = {
            "table": lambda: warehouse.publish(f"whole_{kind}s", typed_records),
            "quarantine": lambda: warehouse.quarantine_lines(staged),
        }
        return run_concurrently(warehouse.spark, writes)["table"]


def extract_unsigned_timestamps(lines: DataFrame) -> DataFrame:
    """Return the lineage columns, id and three timestamps (unsigned 64-bit seconds) of every valid line."""
    # Without let, the three conversions would compile to a method too long for the JVM to optimise.
    timestamp_cols = (
        let(field(name), unsigned_seconds).alias(name) for name in TIME_FIELDS
    )
    return (
        decode(lines)
        .filter("valid")
        .select(*LINEAGE_COLUMNS, field("id"), *timestamp_cols)
    )


def decode_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the submissions of all subreddits into a typed table that keeps all 46 fields."""
    lines = Dataset(spark, data_dir).lines
    return timestamps_to_seconds(
        convert_full_records(lines, SUBMISSION, Warehouse.in_workspace(spark))
    )


def decode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the comments of all subreddits into a typed table that keeps all 80 fields."""
    lines = Dataset(spark, data_dir).lines
    return timestamps_to_seconds(
        convert_full_records(lines, COMMENT, Warehouse.in_workspace(spark))
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the mixed-type timestamps of every valid line to unsigned 64-bit epoch seconds."""
    return extract_unsigned_timestamps(Dataset(spark, data_dir).lines)


def strip_leading_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading NUL bytes from each line and report how many were removed."""
    nul_count = (F.octet_length("line") - F.octet_length(record_text())).alias(
        "leading_nuls"
    )
    return Dataset(spark, data_dir).dump_lines.select(
        *LINEAGE_COLUMNS, nul_count, record_text().alias("line")
    )


def resume_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines not yet covered by a checkpoint."""
    dataset = Dataset(spark, data_dir)
    return pending_lines(dataset.dump_lines, dataset.ledger)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three normalised timestamps of every valid line, with null for values the tables cannot store."""
    records = valid_records(Dataset(spark, data_dir).lines)
    return timestamps_to_seconds(
        records.select(*LINEAGE_COLUMNS, "kind", "id", *TIME_FIELDS)
    )


def normalize_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent_id of every valid comment as a string, whether the input was a string, numeric or missing."""
    return valid_records(Dataset(spark, data_dir).lines, COMMENT).select(
        *LINEAGE_COLUMNS, "id", "parent_id"
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's optional stored fields with defaults applied, or null if its kind lacks the field."""
    submission_cols = (
        F.when(F.col("kind") == SUBMISSION, F.col(name)).alias(name)
        for name in ("domain", "stickied")
    )
    return valid_records(Dataset(spark, data_dir).lines).select(
        *LINEAGE_COLUMNS, "kind", "id", *submission_cols, "permalink"
    )


def subreddit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines from allow-listed subreddits, preserving each subreddit's original spelling."""
    dataset = Dataset(spark, data_dir)
    return dataset.allow_list.keep(valid_records(dataset.lines)).select(
        *LINEAGE_COLUMNS, "kind", "id", "subreddit"
    )


def project_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every storable submission to the table schema, ignoring the allow-list."""
    return timestamps_to_seconds(
        to_table_rows(
            storable_records(Dataset(spark, data_dir).lines, SUBMISSION), SUBMISSION
        )
    )


def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every storable comment to the table schema, ignoring the allow-list."""
    return timestamps_to_seconds(
        to_table_rows(
            storable_records(Dataset(spark, data_dir).lines, COMMENT), COMMENT
        )
    )


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every eligible submission to the summary table schema."""
    records = normalize(decode(Dataset(spark, data_dir).lines, SUBMISSION))
    return timestamps_to_seconds(
        records.filter(belongs_in_summary()).select(*SUMMARY.columns)
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the records of all subreddits by kind and id, keeping the first occurrence."""
    records = storable_records(Dataset(spark, data_dir).lines)
    projected = records.select(
        "kind", "id", *LINEAGE_COLUMNS, "author", "subreddit", "score", "retrieved_on"
    )
    return timestamps_to_seconds(
        first_per_key(projected, ["kind", "id"], LINEAGE_COLUMNS)
    )


def skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable lines, including duplicates, whose id is not already in the target table."""
    dataset = Dataset(spark, data_dir)
    incoming = materialize(
        loadable_records(dataset.lines, dataset.allow_list).select(
            "kind", "id", *LINEAGE_COLUMNS
        )
    )
    existing_ids = union_by_kind(
        {kind: table.select("id") for kind, table in dataset.by_kind.items()}
    )
    return lookup(
        incoming, existing_ids, ["kind", "id"], "left_anti", spread_by=LINEAGE_COLUMNS
    )
