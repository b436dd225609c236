"""Inspect a directory of compressed dumps without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import strip_leading_nul
from threadmill.layouts import LINEAGE_COLUMNS
from threadmill.operators.audit import gibibytes
from threadmill.operators.decode import with_record_kind
from threadmill.operators.progress import unfinished_files
from threadmill.operators.skew import running_total_by_range
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import Archive, MaterializedListing
from threadmill.sources.dataset import Dataset
from threadmill.sources.file_tasks import ReadOptions
from threadmill.workspace import ScratchSpace


def build_file_inventory(archive: Archive, ledger: DataFrame) -> DataFrame:
    """List each file with its sequence number within its folder, compressed size, record kind and ledger state."""
    files = archive.files().withColumn("folder", F.substring_index("path", "/", 1))
    numbered = running_total_by_range(files, ["folder"], ["path"], F.lit(1))
    state = (
        F.when(F.col("is_done").isNull(), "new")
        .when(F.col("is_done"), "done")
        .otherwise("begun")
    )
    return with_record_kind(numbered.join(ledger, "path", "left")).select(
        "path",
        "folder",
        F.col("running_total").alias("file_no"),
        "n_bytes",
        "kind",
        state.alias("state"),
        F.coalesce("total_lines", F.lit(0)).alias("lines_read"),
    )


def unpack_archive(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Write the numbered lines of all intact files to the ``lines`` table, which unlike a dump is splittable.

    ``line`` has leading NULs stripped and is null if it is not valid UTF-8. ``n_bytes`` includes the NULs.
    """
    with ScratchSpace(archive.spark) as scratch:
        decompressed = archive.unpack(
            MaterializedListing.of(archive.listing(), scratch), scratch
        )
        warehouse.record_failures(decompressed.damaged, decompressed.n_damaged)
        lines = decompressed.lines.select(
            *LINEAGE_COLUMNS,
            F.octet_length("line").cast("bigint").alias("n_bytes"),
            F.try_validate_utf8(strip_leading_nul("line")).alias("line"),
        )
        return warehouse.publish("lines", lines)


def rebuild_ledger(archive: Archive, warehouse: Warehouse) -> DataFrame:
    """Rebuild the ledger from a full scan, marking every file as done unless it is corrupt."""
    with ScratchSpace(archive.spark) as scratch:
        scan = archive.unpack(
            MaterializedListing.of(archive.listing(), scratch),
            scratch,
            ReadOptions(keep_lines=False),
        )
        warehouse.record_failures(scan.damaged, scan.n_damaged)
        warehouse.ledger.replace(scan.files.filter(~F.col("path").endswith("/")))
    return warehouse.ledger.read().select(
        "path", "total_lines", "total_read", gibibytes("total_read", 2), "is_done"
    )


def archive_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the compressed dumps with their record kind and load progress, without opening them."""
    dataset = Dataset(spark, data_dir)
    return build_file_inventory(dataset.archive(), dataset.ledger)


def archive_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each compressed dump as submissions or comments based on its path."""
    return with_record_kind(Dataset(spark, data_dir).archive().files()).select(
        "path", "kind"
    )


def skip_done_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the compressed dumps that the next load would open."""
    dataset = Dataset(spark, data_dir)
    return unfinished_files(dataset.archive().files(), dataset.ledger).select(
        "path", "n_bytes"
    )


def unpack_plan(spark: SparkSession, data_dir: str, cores: int = 8) -> DataFrame:
    """Show which task would decompress each dump for the given number of cores, without opening any files."""
    listing = MaterializedListing.of(
        Dataset(spark, data_dir).archive().files(), ScratchSpace.for_result(spark)
    )
    return listing.placed(cores).select("path", "n_bytes", "task")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the dumps into a table of numbered lines."""
    return unpack_archive(
        Dataset(spark, data_dir).archive(), Warehouse.in_workspace(spark)
    )


def file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the line count, uncompressed size and completion status of each compressed dump."""
    return rebuild_ledger(
        Dataset(spark, data_dir).archive(), Warehouse.in_workspace(spark)
    )
