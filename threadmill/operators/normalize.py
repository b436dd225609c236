"""Normalize decoded lines into typed columns and table rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import json_values as json
from threadmill.functions.evaluation import with_columns_once
from threadmill.functions.forum import community
from threadmill.functions.times import is_storable, to_storable_timestamp
from threadmill.layouts import TABLE_SPEC_BY_KIND, LINEAGE_COLUMNS
from threadmill.operators.decode import (
    OUT_OF_RANGE,
    decode,
    field,
    record_text,
    violations_where,
)
from threadmill.records import COMMENT, INTEGER_RANGES, TIME_FIELDS, RecordFormat

# Default values for missing or null fields.
DEFAULTS = {"domain": "", "parent_id": "", "permalink": "", "stickied": False}


def normalize(decoded: DataFrame, keep_subreddit_id: bool = False) -> DataFrame:
    """Add the target table's columns to each decoded line, converting timestamps and filling defaults.

    Also adds ``community``, ``overflows`` (violations for values outside the table's supported range) and
    ``sound``, which is true for valid lines without overflows. ``subreddit_id`` is null unless
    ``keep_subreddit_id`` is set, because other writers own that column.
    """
    decoded_fields = tuple(decoded.schema["record"].dataType.fieldNames())
    return with_columns_once(decoded, **_epoch_seconds()).withColumns(
        _normalized_columns(decoded_fields, keep_subreddit_id)
    )


def _field_if_valid(name: str) -> Column:
    # A malformed line can produce a corrupt variant on which even a type check is unsafe.
    return F.when(F.col("valid"), field(name))


@cache
def _epoch_seconds() -> dict[str, Column]:
    return {name: json.seconds(_field_if_valid(name)) for name in TIME_FIELDS}


@cache
def _normalized_columns(
    decoded_fields: tuple[str, ...], keep_subreddit_id: bool
) -> dict[str, Column]:
    columns = {name: field(name) for name in decoded_fields}
    columns |= {name: to_storable_timestamp(F.col(name)) for name in TIME_FIELDS}
    if "parent_id" in columns:
        columns["parent_id"] = json.normalize_parent_id(_field_if_valid("parent_id"))
    columns |= {
        name: F.coalesce(columns[name], F.lit(default))
        for name, default in DEFAULTS.items()
        if name in columns
    }
    if not keep_subreddit_id:
        columns["subreddit_id"] = F.lit(None).cast("string")

    overflows = {name: ~is_storable(F.col(name)) for name in TIME_FIELDS}
    overflows["score"] = (F.col("kind") == COMMENT) & ~field("score").between(
        *INTEGER_RANGES["int32"]
    )
    return columns | {
        "community": community("record.subreddit"),
        "overflows": violations_where(overflows, OUT_OF_RANGE),
        "sound": F.col("valid") & ~reduce(operator.or_, overflows.values()),
    }


def valid_records(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Return normalized records that pass schema validation. Out-of-range timestamps become null."""
    return normalize(decode(lines, kind).filter("valid"))


def storable_records(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Return valid, normalized records with no overflows, regardless of subreddit."""
    return valid_records(lines, kind).filter("sound")


def to_table_rows(
    records: DataFrame, kind: str, extra: Iterable[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Project storable records of one kind onto their table schema, followed by the ``extra`` columns."""
    columns = [
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in TABLE_SPEC_BY_KIND[kind].types.items()
    ]
    return records.filter(F.col("kind") == kind).selectExpr(*columns, *extra)


@cache
def typed_fields(record_format: RecordFormat) -> tuple[Column, ...]:
    """Return a typed column per field of a fully decoded line, without defaults. Nested values become JSON strings."""

    def convert_field(name: str, field_type: str) -> Column:
        if field_type == "time":
            return to_storable_timestamp(json.seconds(field(name)))
        if field_type == "string_or_int64":
            return json.normalize_parent_id(field(name))
        if field_type in ("anything", "array"):
            return json.json_text(field(name), F.lit(name), record_text())
        return field(name)

    return tuple(
        convert_field(name, field_type).alias(name)
        for name, field_type in record_format.fields.items()
    )
