"""Handle dumps too large for one task: load them in splits and recompress non-splittable files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.layouts import COMMENTS, LEDGER, SUBMISSIONS
from threadmill.plans.archive_load import load_files
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.results import Additions
from threadmill.sources.archive import FRAME_BYTES, Archive, MaterializedListing
from threadmill.sources.dataset import Dataset
from threadmill.sources.file_tasks import SPLIT_BYTES, ReadOptions
from threadmill.workspace import ScratchSpace, materialize, new_folder


def choose_split_bytes(archive: Archive) -> int:
    """Return a split size in bytes that gives each core several splits, even for a small archive."""
    (total_bytes,) = archive.listing().agg(F.zeroifnull(F.sum("n_bytes"))).first()
    return min(
        total_bytes // (8 * archive.spark.sparkContext.defaultParallelism) + 1,
        SPLIT_BYTES,
    )


def reframe_and_verify(
    archive: Archive,
    target: Archive,
    frame_bytes: int = FRAME_BYTES,
    part_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Run ``Archive.reframe``, then verify each output file by reading it back in splits.

    Adds the ``total_lines`` and ``total_read`` counts of each output file. Read failures are reported
    in ``error``, so a source file is safe to delete if and only if its ``error`` is null.
    """
    reframed = archive.reframe(target, frame_bytes)
    with ScratchSpace(archive.spark) as scratch:
        output_listing = MaterializedListing.of(
            target.listing().join(reframed, "path", "left_semi"), scratch
        )
        stats = target.unpack(
            output_listing,
            scratch,
            ReadOptions(keep_lines=False, part_bytes=part_bytes),
        ).files
        joined = reframed.join(
            stats.selectExpr(
                "path", "total_lines", "total_read", "error AS read_error"
            ),
            "path",
            "left",
        )
        error = F.expr(
            "coalesce(error, read_error, IF(total_lines IS NULL, 'the copy is missing', NULL))"
        )
        count_columns = ("n_frames", "unpacked_bytes", "total_lines", "total_read")
        return materialize(joined.select("path", *count_columns, error.alias("error")))


def archive_reframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress the dumps into small frames so loads can split and resume them, and verify each output file."""
    archive = Dataset(spark, data_dir).archive()
    target = Archive(spark, new_folder(spark, "reframed").uri)
    part_bytes = choose_split_bytes(archive)
    return reframe_and_verify(archive, target, min(part_bytes, FRAME_BYTES), part_bytes)


def ingest_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loading the compressed dumps, splitting large files, and return one row per inserted record."""
    data = Dataset(spark, data_dir)
    archive = data.archive()
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS, LEDGER)
    additions = Additions(warehouse)
    options = LoadOptions(part_bytes=choose_split_bytes(archive))
    load_files(archive, archive.listing(), Loader(warehouse, data.allow_list, options))
    return additions.receipt()
