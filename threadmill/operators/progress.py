"""Find pending input from the checkpoint ledger and advance its checkpoints.

Files are identified by path only, so a completed file is skipped even if it has since changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup


def _saved_positions(ledger: DataFrame) -> DataFrame:
    # External ledgers only have a line count, which equals the position when line numbers are contiguous.
    return ledger.selectExpr(
        "path",
        "coalesce(last_line_no, total_lines) AS after_line_no",
        "is_done AS was_done",
    )


_INITIAL_PROGRESS = {"after_line_no": 0, "was_done": False}
_FRAME_POSITION_COLUMNS = ("frame_offset", "frame_line_no")


def with_progress(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the file's checkpoint position (``after_line_no``) and completion flag (``was_done``) to each line."""
    return lookup(
        lines, _saved_positions(ledger), ["path"], spread_by=["line_no"]
    ).fillna(_INITIAL_PROGRESS)


def is_pending() -> Column:
    """Return a predicate for unread lines. Requires the columns added by ``with_progress``."""
    return ~F.col("was_done") & (F.col("line_no") > F.col("after_line_no"))


def pending_lines(
    lines: DataFrame, ledger: DataFrame, max_lines_per_file: int | None = None
) -> DataFrame:
    """Return the lines of unfinished files strictly after their checkpoint.

    If set, ``max_lines_per_file`` limits the result to that many line numbers past the checkpoint.
    """
    pending = with_progress(lines, ledger).filter(is_pending())
    if max_lines_per_file:
        pending = pending.filter(
            F.col("line_no") - F.col("after_line_no") <= max_lines_per_file
        )
    return pending.drop(*_INITIAL_PROGRESS)


def unfinished_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that are not marked done in the ledger."""
    return files.join(ledger.filter("is_done"), "path", "left_anti")


def file_stamp() -> Column:
    """Hash a file's size and modification time for change detection."""
    return F.xxhash64("n_bytes", "modified_at").alias("file_stamp")


def unread_spans(
    files: DataFrame, positions: DataFrame, max_lines_per_file: int | None = None
) -> DataFrame:
    """Return the unfinished files in a listing, with the columns of the ``LineSpan`` to read from each.

    A saved frame position is only used if the file has not changed since it was recorded.
    """
    after_line_no = F.coalesce("last_line_no", "total_lines", F.lit(0))
    frame_cols = (
        F.when(F.col("file_stamp") == file_stamp(), F.col(name)).alias(name)
        for name in _FRAME_POSITION_COLUMNS
    )
    unfinished = files.join(positions, "path", "left").filter("is_done IS NOT TRUE")
    last_line_no = F.try_add(after_line_no, F.lit(max_lines_per_file).cast("bigint"))
    return unfinished.select(
        *files.columns,
        after_line_no.alias("after_line_no"),
        last_line_no.alias("last_line_no"),
        "total_lines",
        "total_read",
        *frame_cols,
    )


def last_line_numbers(lines: DataFrame) -> DataFrame:
    """Return the highest line number for each ``path`` as ``end_line_no``."""
    return lines.groupBy("path").agg(F.max("line_no").alias("end_line_no"))


def next_spans(
    files: DataFrame, ledger: DataFrame, max_lines_per_file: int | None = None
) -> DataFrame:
    """Compute the next line range to read from each unfinished file, given its ``end_line_no``.

    The range runs from ``after_line_no`` (exclusive) to ``last_line_no`` (inclusive). ``is_done`` is
    true if it reaches the end of the file.
    """
    n_remaining = F.greatest(F.col("end_line_no") - F.col("after_line_no"), F.lit(0))
    n_to_read = F.least(n_remaining, F.lit(max_lines_per_file))
    unfinished = (
        files.join(_saved_positions(ledger), "path", "left")
        .fillna(_INITIAL_PROGRESS)
        .filter("NOT was_done")
    )
    return unfinished.withColumns(
        {
            "last_line_no": F.col("after_line_no") + n_to_read,
            "is_done": n_to_read == n_remaining,
        }
    )


def advance_checkpoints(
    ledger: DataFrame, spans: DataFrame, lines_read: DataFrame
) -> DataFrame:
    """Build each span's end checkpoint by adding ``lines_read`` (``path``, ``n_bytes``) to the ledger totals."""
    entries = [
        ledger.filter("NOT is_done").select("path", "total_lines", "total_read"),
        spans.selectExpr(
            "path", "0L AS total_lines", "0L AS total_read", "is_done", "last_line_no"
        ),
        lines_read.selectExpr("path", "1L AS total_lines", "n_bytes AS total_read"),
    ]
    total_aggs = (F.sum(name).alias(name) for name in ("total_lines", "total_read"))
    position_aggs = (F.max(name).alias(name) for name in ("is_done", "last_line_no"))
    checkpoints = (
        union_all(entries)
        .groupBy("path")
        .agg(*total_aggs, *position_aggs)
        .filter("is_done IS NOT NULL")
    )
    return checkpoints.withColumns(
        dict.fromkeys([*_FRAME_POSITION_COLUMNS, "file_stamp"], F.lit(None))
    )
