"""Loads that checkpoint their progress within each file, and reports on those checkpoints."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.layouts import COMMENTS, LINEAGE_COLUMNS, SUBMISSIONS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.keys import union_all
from threadmill.plans.archive_load import load_files, load_in_stages
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import Archive, MaterializedListing
from threadmill.sources.dataset import Dataset
from threadmill.sources.file_tasks import ReadOptions
from threadmill.workspace import ScratchSpace, materialize

# Approximate compressed size of three dump lines.
_THREE_LINES_COMPRESSED_BYTES = 600


def count_written_per_checkpoint(
    warehouse: Warehouse, lines_per_mark: int
) -> DataFrame:
    """Return each checkpoint with its file's cumulative counts of ``inserted`` rows and ``quarantined`` lines.

    Rows are pre-aggregated per checkpoint interval, so a window task handles a file's checkpoints, not its rows.
    """
    lineage_dfs = [
        *(
            table.read(with_origin=True).selectExpr(*LINEAGE_COLUMNS, "1 AS inserted")
            for table in warehouse.by_kind.values()
        ),
        warehouse.quarantine.read()
        .selectExpr(*LINEAGE_COLUMNS, "1 AS quarantined")
        .distinct(),
        warehouse.ledger.marks().selectExpr(
            "path",
            "total_lines AS line_no",
            "struct(total_lines, is_done, total_read) AS mark",
        ),
    ]
    interval = F.expr(
        f"(line_no + {lines_per_mark - 1}) div {lines_per_mark} AS stretch"
    )
    count_cols = ("inserted", "quarantined")
    by_interval = (
        union_all(lineage_dfs).filter("path IS NOT NULL").groupBy("path", interval)
    )
    interval_counts = by_interval.agg(
        F.collect_set("mark").alias("marks"),
        *(F.count(name).alias(name) for name in count_cols),
    )
    running_window = Window.partitionBy("path").orderBy("stretch")
    cumulative_counts = interval_counts.withColumns(
        {name: F.sum(name).over(running_window) for name in count_cols}
    )
    return cumulative_counts.select("path", F.inline("marks"), *count_cols)


def simulate_mid_file_restart(
    archive: Archive, allow_list: AllowList, warehouse: Warehouse, options: LoadOptions
) -> None:
    """Exercise recovery by stopping a load at its first mid-file commit and resuming in a second run."""
    initial_loader = Loader(warehouse, allow_list, replace(options, marks_per_commit=1))
    with closing(load_in_stages(archive, archive.listing(), initial_loader)) as commits:
        next((commit for commit in commits if commit.open_file), None)
    load_files(archive, archive.listing(), Loader(warehouse, allow_list, options))


def find_resume_offsets(archive: Archive, lines_per_mark: int) -> DataFrame:
    """Find the frame where decompression resumes for each mid-file checkpoint of an intact file.

    The frame starts at compressed byte offset ``frame_offset``, after ``frame_line_no`` complete lines.
    """
    with ScratchSpace(archive.spark) as scratch:
        read_options = ReadOptions(lines_per_mark, keep_lines=False)
        checkpoints = archive.unpack(
            MaterializedListing.of(archive.listing(), scratch), scratch, read_options
        ).marks
        return materialize(
            checkpoints.filter("NOT is_done").select(
                "path", "total_lines", "frame_offset", "frame_line_no"
            )
        )


def ingest_checkpoints(
    spark: SparkSession, data_dir: str, lines_per_mark: int = 100
) -> DataFrame:
    """Load the compressed dumps with mid-file commits and one restart, and report row counts per checkpoint."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS)
    (n_bytes,) = dataset.archive_files.agg(
        F.zeroifnull(F.sum(F.length("content")))
    ).first()
    checkpoints_per_commit = (
        n_bytes // (_THREE_LINES_COMPRESSED_BYTES * lines_per_mark) + 1
    )  # About three commits.
    options = LoadOptions(
        lines_per_mark=lines_per_mark, marks_per_commit=checkpoints_per_commit
    )
    simulate_mid_file_restart(dataset.archive(), dataset.allow_list, warehouse, options)
    return count_written_per_checkpoint(warehouse, lines_per_mark)


def resume_points(
    spark: SparkSession, data_dir: str, lines_per_mark: int = 100
) -> DataFrame:
    """Show how much of each compressed dump can be skipped when resuming from each checkpoint."""
    return find_resume_offsets(Dataset(spark, data_dir).archive(), lines_per_mark)
