"""Tests for schema audits, table sizes, and table contents after maintenance jobs."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_rows, read_table_rows
from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY
from threadmill.operators.audit import audit_schema, gibibytes
from threadmill.plans.repairs import fill_subreddit_ids, repair_dates
from threadmill.plans.upkeep import (
    sync_with_allow_list,
    compact_summary,
    migrate_legacy_table,
)
from threadmill.quality.tables import schema_audit, table_stats
from threadmill.sources.dataset import Dataset


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def content(table, *excluded_columns: str) -> list[tuple]:
    return collect_sorted_rows(
        timestamps_to_seconds(table.read().drop(*excluded_columns))
    )


def test_table_stats(spark, data_dir):
    sizes = {
        name: os.path.getsize(f"{data_dir}/{name}.parquet")
        for name in ("stored_comments", "stored_submissions", "stored_summary")
    }
    expected = [
        (name, len(read_table_rows(data_dir, name)), size, round(size / 2**30, 3))
        for name, size in sizes.items()
    ]
    assert collect_sorted_rows(table_stats(spark, data_dir)) == expected


def test_sizes_are_rounded_half_up(spark):
    assert tuple(
        spark.range(1)
        .select(gibibytes(F.lit(2**27), 2), gibibytes(F.lit(2**26), 3))
        .first()
    ) == (0.13, 0.063)


def test_schema_audit(spark, data_dir):
    legacy = read_table_rows(data_dir, "legacy_comments")
    scores = [row["score"] for row in legacy if row["score"] is not None]
    n_invalid = sum(
        not (re.fullmatch("[+-]?[0-9]+", score) and -(2**31) <= int(score) < 2**31)
        for score in scores
    )
    assert collect_sorted_rows(schema_audit(spark, data_dir)) == [
        (
            "legacy_comments",
            "note",
            "extra_column",
            None,
            "string",
            sum(row["note"] is not None for row in legacy),
        ),
        ("legacy_comments", "permalink", "missing_column", "string", None, len(legacy)),
        ("legacy_comments", "score", "wrong_type", "int", "string", n_invalid),
    ]


def test_schema_audit_is_case_sensitive_and_ignores_column_order(spark):
    df = make_df(
        spark, COMMENTS, [{"id": "a", "score": 1, "body": "x"}, {"id": "b", "score": 2}]
    )
    assert audit_schema(df.select(*reversed(df.columns)), COMMENTS).count() == 0
    drifted_df = df.withColumnsRenamed({"body": "Body"}).withColumns(
        {"score": F.col("score") / 2, "a.b": F.lit(None).cast("int")}
    )
    assert collect_sorted_rows(
        audit_schema(drifted_df, COMMENTS), "column_name", "issue", "affected_rows"
    ) == [
        ("Body", "extra_column", 1),
        ("a.b", "extra_column", 0),
        ("body", "missing_column", 2),
        ("score", "wrong_type", 1),
    ]


def test_migration_is_idempotent(spark, warehouse):
    legacy_df = make_df(
        spark,
        "score string, id string, note string",
        [("+1", "a", "n"), (None, "b", None), (" 3", "c", "why")],
    )
    assert [
        migrate_legacy_table(legacy_df, "comment", warehouse) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(
        warehouse.comments.read(), "id", "score", "permalink"
    ) == [("a", 1, ""), ("b", None, "")]
    (quarantined,) = warehouse.quarantined_rows(COMMENTS).read().collect()
    assert (quarantined.field, json.loads(quarantined.row_json)) == (
        "score",
        {"score": " 3", "id": "c", "note": "why"},
    )


def test_repairs_leave_other_data_unchanged(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    warehouse = data.working_copy(SUBMISSIONS)
    table = warehouse.submissions

    before = content(table, "subreddit_id")
    filled = collect_sorted_rows(
        fill_subreddit_ids(data.lines, warehouse), "id", "subreddit_id"
    )
    assert (
        content(table, "subreddit_id"),
        collect_sorted_rows(table.read(), "id", "subreddit_id"),
    ) == (before, filled)

    before = content(table)
    repaired = collect_sorted_rows(
        repair_dates(data.lines, warehouse).filter("repaired"), "id"
    )
    assert (
        repaired
        == [
            old[:1]
            for old, new in zip(before, content(table), strict=True)
            if old != new
        ]
        != []
    )


def test_maintenance_reports_match_table_contents(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS, SUMMARY)
    assert collect_sorted_rows(
        timestamps_to_seconds(compact_summary(warehouse)), *SUMMARY.columns
    ) == content(warehouse.summary)

    report_df = sync_with_allow_list(data.lines, data.allow_list_entries, warehouse)
    for kind, table in warehouse.by_kind.items():
        unreported = (None, data.by_kind[kind].filter("subreddit IS NULL").count())
        reported = collect_sorted_rows(
            report_df.filter(f"kind = '{kind}' AND rows_after > 0"),
            "community",
            "rows_after",
        )
        assert collect_sorted_rows(
            table.read().groupBy(F.lower("subreddit")).count()
        ) == [unreported, *reported]
