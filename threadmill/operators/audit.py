"""Detect schema drift, conform tables to their declared schemas, and compute table statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import parse_strict_integer
from threadmill.layouts import TableSpec
from threadmill.operators.decode import WRONG_TYPE, violations_where
from threadmill.operators.normalize import DEFAULTS

MISSING_COLUMN = "missing_column"
EXTRA_COLUMN = "extra_column"

GIB = 2**30


class SchemaDifference(NamedTuple):
    """A mismatch between the actual and expected schemas. The type is None on the side that lacks the column."""

    column_name: str
    issue: str
    expected: str | None
    actual: str | None


def differences(
    actual: dict[str, str], expected: dict[str, str]
) -> list[SchemaDifference]:
    """Compare column types by exact name, ignoring column order and nullability."""

    def classify_issue(name: str) -> str:
        return (
            MISSING_COLUMN
            if name not in actual
            else EXTRA_COLUMN if name not in expected else WRONG_TYPE
        )

    return [
        SchemaDifference(
            name, classify_issue(name), expected.get(name), actual.get(name)
        )
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]


def audit_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per schema difference, with its affected row count. A matching table is not scanned.

    A missing column affects all rows, an extra column affects rows where it is non-null, and a type
    mismatch affects rows whose value cannot be cast.
    """

    def build_finding(diff: SchemaDifference) -> Column:
        if diff.issue == MISSING_COLUMN:
            is_affected = F.lit(True)
        elif diff.issue == EXTRA_COLUMN:
            is_affected = _quoted_column(diff.column_name).isNotNull()
        else:
            is_affected = _cast_fails(diff)
        diff_columns = (
            F.lit(value).cast("string").alias(name)
            for name, value in diff._asdict().items()
        )
        return F.struct(*diff_columns, F.count_if(is_affected).alias("affected_rows"))

    findings = [
        build_finding(diff) for diff in differences(dict(df.dtypes), spec.types)
    ]
    if not findings:
        return empty_frame(
            df.sparkSession,
            dict.fromkeys(SchemaDifference._fields, "string")
            | {"affected_rows": "bigint"},
        )
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Resolve schema drift by column name: drop extra columns, fill missing ones with defaults, and cast the rest.

    Adds ``violations`` for failed casts and ``row_json`` containing the original row.
    """
    columns = {name: F.col(name) for name in spec.types}
    cast_failures = {}
    for diff in differences(dict(df.dtypes), spec.types):
        if diff.issue == MISSING_COLUMN:
            columns[diff.column_name] = F.lit(DEFAULTS.get(diff.column_name)).cast(
                diff.expected
            )
        elif diff.issue == WRONG_TYPE:
            columns[diff.column_name] = _safe_cast(diff)
            cast_failures[diff.column_name] = _cast_fails(diff)
    return df.select(
        *(column.alias(name) for name, column in columns.items()),
        violations_where(cast_failures, WRONG_TYPE).alias("violations"),
        row_json(df.columns),
    )


def row_json(columns: Sequence[str]) -> Column:
    """Serialize the columns to JSON so that rows of any schema can be quarantined."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*map(_quoted_column, columns)), timestamp_options).alias(
        "row_json"
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _safe_cast(diff: SchemaDifference) -> Column:
    """Cast to the expected type, returning null if the cast is invalid or would truncate a fractional part."""
    value = _quoted_column(diff.column_name)
    if diff.actual.startswith("timestamp") and diff.expected == "timestamp":
        return value.cast("timestamp")
    # Not every pair of types supports a direct cast, but every type can be cast to string.
    text = value.cast("string")
    if diff.expected not in ("int", "bigint"):
        return text.try_cast(diff.expected)
    if diff.actual.startswith(("float", "double", "decimal")):
        return F.when(
            value.try_cast(diff.expected) == value, value.try_cast(diff.expected)
        )
    return parse_strict_integer(text, diff.expected)


def _cast_fails(diff: SchemaDifference) -> Column:
    return _quoted_column(diff.column_name).isNotNull() & _safe_cast(diff).isNull()


def empty_frame(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given column types that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items())
        )
        .limit(0)
    )


def gibibytes(n_bytes: Column | str, decimals: int) -> Column:
    return F.round(F.try_divide(n_bytes, F.lit(GIB)), decimals).alias("gib")


def parquet_stats(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row with the exact ``row_count``, ``n_bytes`` and ``gib``, using file listings and Parquet footers."""
    sizes = empty_frame(spark, {"row_count": "bigint", "n_bytes": "bigint"})
    if paths:
        row_counts = (
            spark.read.schema("unread int")
            .parquet(*paths, recursiveFileLookup=True)
            .selectExpr("1L", "0L")
        )
        file_sizes = spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        ).selectExpr("0L", "length")
        sizes = sizes.union(row_counts).union(file_sizes)
    totals = sizes.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sizes.columns)
    )
    return totals.select("*", gibibytes("n_bytes", 3))
