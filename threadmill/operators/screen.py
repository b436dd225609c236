"""Validate and classify input lines, and build quarantine rows for the rejected ones."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.layouts import LINEAGE_COLUMNS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import decode
from threadmill.operators.normalize import normalize, storable_records
from threadmill.records import SUBMISSION


def screen(
    lines: DataFrame,
    allow_list: AllowList,
    kind: str | None = None,
    ignore_unknown_fields: bool = False,
    keep_subreddit_id: bool = False,
) -> DataFrame:
    """Decode and normalise lines, and add the flags ``listed``, ``loadable`` and ``rejected``.

    Every line is validated regardless of its subreddit. Values that overflow their target column are
    only reported in ``violations`` for allow-listed lines. A line that is neither loadable nor
    rejected is valid but not on the allow-list.
    """
    records = normalize(decode(lines, kind, ignore_unknown_fields), keep_subreddit_id)
    return allow_list.mark(records).withColumns(_validation_columns())


@cache
def _validation_columns() -> dict[str, Column]:
    is_valid = F.col("valid")
    is_listed = F.col("listed")
    is_storable = F.col("sound")
    return {
        "loadable": is_storable & is_listed,
        "rejected": ~is_valid | (is_listed & ~is_storable),
        "violations": F.when(is_valid & is_listed, F.col("overflows")).otherwise(
            F.col("violations")
        ),
    }


def loadable_records(
    lines: DataFrame, allow_list: AllowList, kind: str | None = None
) -> DataFrame:
    """Return the normalised, storable records from allow-listed subreddits."""
    return allow_list.keep(storable_records(lines, kind))


def belongs_in_summary() -> Column:
    """Return the summary filter for normalised lines: valid submissions with a storable creation time."""
    return (
        (F.col("kind") == SUBMISSION)
        & F.col("valid")
        & F.col("created_utc").isNotNull()
    )


def evidence() -> list[Column]:
    """Return the non-lineage columns that ``quarantine_rows`` needs. ``line`` is null if it has no violations."""
    return [
        F.col("violations"),
        F.when(F.size("violations") > 0, F.col("line").cast("binary")).alias("line"),
    ]


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return one row per violation, including the original line, in the quarantine table schema."""
    text = F.col("line").cast("string")
    return validated.select(
        *LINEAGE_COLUMNS,
        F.inline("violations"),
        F.try_validate_utf8(text).alias("line"),
        F.when(~F.is_valid_utf8(text), text.cast("binary")).alias("raw_bytes"),
    )


def quarantined_lines(quarantine: DataFrame) -> DataFrame:
    """Return the original lines from a quarantine table, deduplicated on the lineage columns."""
    original_line = F.coalesce("line", F.col("raw_bytes").cast("string"))
    return quarantine.groupBy(*LINEAGE_COLUMNS).agg(F.min(original_line).alias("line"))
