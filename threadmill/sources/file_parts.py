"""Split a large dump across tasks, producing the same line numbers and checkpoints as a single task.

A file is divided at zstd frame boundaries into *segments*, whose line feeds are counted in parallel. A running
sum of these counts turns each segment into a *split*: the span of lines that start in it. Counting writes
nothing, so it is cheap compared with decompressing and staging the splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.sources.file_tasks import PARTS_LEFT, LineSpan


def filter_splittable_files(files: DataFrame, part_bytes: int) -> DataFrame:
    """Return the files that will be read to the end and have enough bytes remaining for two splits."""
    is_large = F.col("n_bytes") - F.zeroifnull("frame_offset") >= 2 * part_bytes
    return (
        _with_spans(files)
        .filter("error IS NULL AND last_line_no IS NULL")
        .filter(is_large)
    )


def plan_file_splits(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Expand the listing to one row per split, each with its own ``LineSpan``, ``n_bytes`` and ``PARTS_LEFT``.

    The file size moves to ``file_bytes``. A file with no segments stays a single split, as does one with a corrupt
    segment, so that its reader detects and reports the error. Segments in which no unread line starts are dropped.
    """
    offset_window = Window.partitionBy("path").orderBy("start")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumnsRenamed(
        {"frame_offset": "start", "n_bytes": "own_bytes"}
    )
    segment_positions = segments.select(
        *("path", "start", "own_bytes"),
        F.sum("n_line_feeds").over(preceding_window).alias("feeds_before"),
        F.last("ends_inside_line", ignorenulls=True)
        .over(preceding_window)
        .cast("int")
        .alias("starts_inside_line"),
        F.bool_and("is_intact").over(Window.partitionBy("path")).alias("is_intact"),
    )
    n_line_feeds = F.zeroifnull("frame_line_no") + F.zeroifnull("feeds_before")
    spans = _with_spans(files)
    splits = (
        spans.join(segment_positions.filter("is_intact"), "path", "left")
        .withColumn(
            "begun",
            F.greatest(
                "after_line_no", n_line_feeds + F.zeroifnull("starts_inside_line")
            ),
        )
        .withColumn("until", F.lead("begun").over(offset_window))
        .filter("until IS NULL OR until > begun")
    )
    split_columns = {
        "after_line_no": F.col("begun"),
        "last_line_no": F.coalesce("until", "last_line_no"),
        "total_lines": F.zeroifnull("total_lines")
        + (F.col("begun") - F.zeroifnull("after_line_no")),
        "total_read": F.when(
            F.row_number().over(offset_window) == 1, F.col("total_read")
        ),
        "frame_offset": F.coalesce("start", "frame_offset"),
        "frame_line_no": n_line_feeds,
        "n_bytes": F.coalesce("own_bytes", "n_bytes"),
        "file_bytes": F.col("n_bytes"),
        PARTS_LEFT: F.count("*").over(Window.partitionBy("path"))
        - F.row_number().over(offset_window),
    }
    return splits.withColumns(split_columns).select(
        *spans.columns, "file_bytes", PARTS_LEFT
    )


def merge_split_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Merge per-split checkpoints so that byte counts are cumulative and each file has one final checkpoint.

    The final checkpoint is an error row if any split failed, and otherwise the last split's final checkpoint.
    """
    if PARTS_LEFT not in checkpoints.columns:
        return checkpoints
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(F.desc(PARTS_LEFT))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.sum(F.when(F.col("is_last"), F.col("total_read"))).over(
        preceding_window
    )
    priority_window = Window.partitionBy("path").orderBy(
        F.desc("is_last"), F.asc_nulls_last("error"), PARTS_LEFT
    )
    merged = checkpoints.withColumns(
        {
            "total_read": F.col("total_read")
            + F.zeroifnull(F.when(F.col("error").isNull(), preceding_bytes)),
            "ends_file": F.row_number().over(priority_window) == 1,
        }
    )
    return merged.filter("ends_file OR NOT is_last").drop("ends_file", PARTS_LEFT)


def _with_spans(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            name: F.lit(None).cast("long")
            for name in LineSpan._fields
            if name not in files.columns
        }
    )
