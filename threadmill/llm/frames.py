"""Shared DataFrame helpers for preparing input, mapping Arrow batches and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.llm.texts import split_batches_by_bytes
from threadmill.session import fallback_settings
from threadmill.workspace import ScratchSpace

BATCH_BYTES = 1 << 20
ROW_KEY = ["row_id", "row_hash"]

# Defaults for each step, unless the session overrides them. Clean up shuffle files, and send rows to Python in small
# batches, since each batch has several off-heap copies. Use the simple explain mode, since Spark regenerates the
# plan description after every shuffle and retains the last one for the session.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.ui.explainMode": "simple",
}

# A single row can be several megabytes, so the writer must check page sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(text_col).cast("string")), F.lit("")
    ).alias(text_col)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text())


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify and order documents even if ids are duplicated or null.

    Null ids sort last. Rows with the same id and the same text share a key.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [
        row_id.alias("row_id"),
        F.hash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("row_hash"),
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    *,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of bounded size, so that its memory use depends only on the longest value."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches_by_bytes(batches, sized_by, batch_bytes))

    return df.mapInArrow(map_partition, schema)


def write_table(df: DataFrame, uri: str) -> DataFrame:
    """Write a new Parquet table, have Spark clean up the upstream shuffle files, and return a DataFrame over it."""
    spark = df.sparkSession
    with fallback_settings(spark, _STEP_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)


class StepScratch(ScratchSpace):
    """A ``ScratchSpace`` for corpus-sized intermediate results. Only one step's shuffle files are on disk at a time."""

    def save(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.subfolder().uri)


def keep(df: DataFrame) -> DataFrame:
    """Materialize an operator's final result so that it stays readable after the intermediate steps are cleaned up."""
    return StepScratch.for_result(df.sparkSession).save(df)
