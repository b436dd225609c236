"""Build an SCD Type 2 history of submissions, with a validity interval for each crawled state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.layouts import LINEAGE_COLUMNS
from threadmill.operators.keys import last_per_key
from threadmill.operators.screen import loadable_records
from threadmill.records import SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace

TRACKED_COLUMNS = ("author", "title", "selftext", "score", "num_comments")

# Each id's snapshots are bucketed into periods of 2^16 seconds (about 18 hours). With at most one
# snapshot per second, this bounds window partition size even if the dumps are heavily skewed to one id.
_PERIOD_BITS = 16


def versions(submissions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collapse consecutive snapshots with equal tracked columns into versions with ``valid_from`` and ``valid_to``.

    Lines with the same id and ``retrieved_on`` are deduplicated, keeping the last in file order.
    """
    changes = scratch.save(_find_changes_within_periods(submissions))
    period_window = Window.partitionBy("id", "period").orderBy("valid_from")
    return (
        changes.join(_compute_period_boundaries(changes), ["id", "period"])
        .filter("NOT (opens_period AND continues)")
        .select(
            "id",
            (F.col("versions_before") + F.row_number().over(period_window)).alias(
                "version_no"
            ),
            "state.*",
            "valid_from",
            F.coalesce(F.lead("valid_from").over(period_window), "next_start").alias(
                "valid_to"
            ),
        )
    )


def _find_changes_within_periods(submissions: DataFrame) -> DataFrame:
    """Return the first snapshot per id and period, plus each snapshot that differs from the previous one."""
    state = F.struct(*TRACKED_COLUMNS).alias("state")
    snapshots = submissions.select(
        "id",
        F.unix_seconds("retrieved_on").alias("valid_from"),
        state,
        *LINEAGE_COLUMNS,
    )
    deduplicated = last_per_key(snapshots, ["id", "valid_from"], LINEAGE_COLUMNS)
    return (
        deduplicated.withColumn("period", F.shiftright("valid_from", _PERIOD_BITS))
        .withColumn(
            "before",
            F.lag("state").over(
                Window.partitionBy("id", "period").orderBy("valid_from")
            ),
        )
        .filter("NOT state <=> before")
        .selectExpr(
            "id", "period", "valid_from", "state", "before IS NULL AS opens_period"
        )
    )


def _compute_period_boundaries(changes: DataFrame) -> DataFrame:
    """Compute, per id and period, the columns that link versions across periods.

    ``continues`` is true if the period starts in the previous period's final state, ``versions_before``
    counts the versions in earlier periods, and ``next_start`` is the earliest version start in later periods.
    """
    periods = changes.groupBy("id", "period").agg(
        F.count("*").alias("n_changes"),
        F.min_by("state", "valid_from").alias("first_state"),
        F.max_by("state", "valid_from").alias("last_state"),
        F.min("valid_from").alias("first_time"),
        F.min(F.when(~F.col("opens_period"), F.col("valid_from"))).alias("second_time"),
    )
    asc_window, desc_window = (
        Window.partitionBy("id").orderBy(order("period")) for order in (F.asc, F.desc)
    )
    n_versions = F.col("n_changes") - F.col("continues").cast("int")
    first_version_start = F.expr("IF(continues, second_time, first_time)")
    return periods.withColumn(
        "continues",
        F.lag("last_state").over(asc_window).eqNullSafe(F.col("first_state")),
    ).select(
        "id",
        "period",
        "continues",
        (F.sum(n_versions).over(asc_window) - n_versions).alias("versions_before"),
        F.min(first_version_start)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_start"),
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every allow-listed submission in the dumps."""
    data = Dataset(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        history = versions(
            loadable_records(data.lines, data.allow_list, SUBMISSION), scratch
        )
        return Warehouse.in_workspace(spark).publish("submission_history", history)
