"""Parse dump lines and validate them against the strict schema for their record kind."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions import json_values as json
from threadmill.functions.evaluation import with_columns_once, let
from threadmill.functions.forum import kind_from_path, path_matches_kind
from threadmill.functions.record_pattern import build_record_pattern
from threadmill.functions.text import strip_leading_nul
from threadmill.layouts import TABLE_SPEC_BY_KIND
from threadmill.records import (
    COMMENT,
    FORMATS,
    INTEGER_RANGES,
    SUBMISSION,
    RecordFormat,
)

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"

# The JSON types that each field type accepts regardless of value.
_JSON_TYPES = {
    "string": (json.STRING,),
    "boolean": (json.BOOLEAN,),
    "array": (json.ARRAY,),
    "int64": (json.INT64,),
    "time": (*json.NUMERIC_TAGS, json.STRING, json.BOOLEAN),
    "string_or_int64": (json.STRING, json.INT64),
    "anything": (
        *json.NUMERIC_TAGS,
        json.STRING,
        json.BOOLEAN,
        json.ARRAY,
        json.OBJECT,
        json.NULL,
    ),
}

# Field types that map to a single SQL type. All others are decoded as variants.
_SQL_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int32": "int",
    "int64": "bigint",
    "uint64": json.UINT64_SQL_TYPE,
}


def make_violation(field_name: Column | str, reason: Column | str) -> Column:
    """Build one element of a ``violations`` array. String arguments are treated as literals."""
    return F.struct(F.lit(field_name).alias("field"), F.lit(reason).alias("reason"))


def violations_where(conditions: dict[str, Column], reason: str) -> Column:
    """Build an array with one violation for each field whose condition is true."""
    arrays = (
        F.when(condition, F.array(make_violation(name, reason))).otherwise(F.array())
        for name, condition in conditions.items()
    )
    return F.concat(
        F.array().cast("array<struct<field: string, reason: string>>"), *arrays
    )


def record_text() -> Column:
    """Return the record text of ``line``, without leading NUL characters."""
    return strip_leading_nul("line")


def field(name: str) -> Column:
    """Return a field of the decoded ``record``. Only meaningful for valid lines."""
    return F.col(f"record.{name}")


def with_record_kind(df: DataFrame) -> DataFrame:
    """Add the record ``kind`` inferred from each ``path``."""
    return df.withColumn("kind", kind_from_path())


def filter_by_kind(df: DataFrame, kind: str | None) -> DataFrame:
    """Filter to rows whose ``path`` matches the record kind, or return all rows if ``kind`` is None."""
    return df.filter(path_matches_kind(kind)) if kind else df


def by_kind(kind: Column, build_expr: Callable[[RecordFormat], Column]) -> Column:
    """Build an expression per record format and select the one matching each row's kind."""
    return F.when(kind == SUBMISSION, build_expr(FORMATS[SUBMISSION])).otherwise(
        build_expr(FORMATS[COMMENT])
    )


def decode(
    lines: DataFrame,
    kind: str | None = None,
    ignore_unknown_fields: bool = False,
    all_fields: bool = False,
) -> DataFrame:
    """Validate and decode lines (``path``, ``line_no``, ``line``), optionally filtered to one kind.

    Adds ``kind``, ``violations`` (an array of field and reason), ``valid``, and ``record``: a
    struct of the fields stored in the tables, or of every field if ``all_fields`` is set. ``record`` is
    only meaningful for valid lines. Runs as one narrow stage and supports streaming. Downstream filters
    on the record, such as the allow-list, are pushed down so that excluded lines skip validation.
    """
    decoded = with_columns_once(
        with_record_kind(filter_by_kind(lines, kind)),
        record=_parse_record(kind, all_fields),
    )
    validated = with_columns_once(
        decoded, violations=violations_as("kind", ignore_unknown_fields)
    )
    return validated.withColumn("valid", F.size("violations") == 0)


@cache
def _parse_record(kind: str | None, all_fields: bool) -> Column:
    column_types = {
        name: _SQL_TYPES.get(field_type, "variant")
        for record_kind in ([kind] if kind else FORMATS)
        for name, field_type in FORMATS[record_kind].fields.items()
        if all_fields or name in TABLE_SPEC_BY_KIND[record_kind].types
    }
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return F.from_json(record_text(), schema, json.JSON_LENGTH_OPTIONS)


@cache
def violations_as(kind_column: str, ignore_unknown_fields: bool = False) -> Column:
    """Validate ``line`` as the record kind in ``kind_column`` and return all violations."""
    kind = F.col(kind_column)
    text = record_text()
    is_utf8 = F.is_valid_utf8("line")
    matches_pattern = by_kind(kind, lambda fmt: text.rlike(build_record_pattern(fmt)))
    violations = let(
        json.parse_strict_object(text),
        lambda fields: _field_violations(kind, fields, ignore_unknown_fields),
    )
    return (
        F.when(~is_utf8, F.array(make_violation("", INVALID_UTF8)))
        .when(matches_pattern, F.array())
        .otherwise(F.coalesce(violations, F.array(make_violation("", MALFORMED_JSON))))
    )


def _field_violations(
    kind: Column, fields: Column, ignore_unknown_fields: bool
) -> Column:
    required = by_kind(kind, lambda fmt: F.split(F.lit(",".join(fmt.required)), ","))
    declared_types = by_kind(
        kind,
        lambda fmt: F.str_to_map(F.lit(",".join(map(":".join, fmt.fields.items())))),
    )

    def validate_entry(entry: Column) -> Column:
        name = entry["key"]

        def get_reason(field_type: Column) -> Column:
            reason = _violation_reason(
                name, entry["value"], field_type, F.array_contains(required, name)
            )
            return F.when(
                field_type.isNull(), None if ignore_unknown_fields else UNKNOWN_FIELD
            ).otherwise(reason)

        return make_violation(
            name, let(F.try_element_at(declared_types, name), get_reason)
        )

    return F.concat(
        F.filter(
            F.transform(F.map_entries(fields), validate_entry),
            lambda violation: violation["reason"].isNotNull(),
        ),
        F.transform(
            F.array_except(required, F.map_keys(fields)),
            lambda name: make_violation(name, MISSING_FIELD),
        ),
    )


def _violation_reason(
    name: Column, value: Column, field_type: Column, is_required: Column
) -> Column:
    """Return the reason a value is invalid for its declared field, or null if it is valid."""
    tag = json.type_tag(value)
    accepted_pairs = [
        declared_type + json_tag
        for declared_type, tags in _JSON_TYPES.items()
        for json_tag in tags
    ]
    reason = (
        F.when(F.concat(field_type, tag).isin(accepted_pairs), None)
        .when((tag == json.NULL) & ~is_required, None)
        .when(
            ~(
                field_type.isin(list(INTEGER_RANGES))
                & json.is_integer(value, name, record_text())
            ),
            WRONG_TYPE,
        )
    )
    for integer_type, (min_value, max_value) in INTEGER_RANGES.items():
        in_range = value.try_cast("decimal(38,0)").between(
            F.lit(Decimal(min_value)), F.lit(Decimal(max_value))
        )
        reason = reason.when((field_type == integer_type) & in_range, None)
    return reason.otherwise(OUT_OF_RANGE)
