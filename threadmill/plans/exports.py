"""Export subsets of the data by subreddit, by month, or as a sample of threads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.folders import Folder
from threadmill.functions.forum import (
    COMMENT_FILE_MARKER,
    SUBMISSION_FILE_MARKER,
    SUBMISSION_PREFIX,
    community,
    kind_from_path,
    extract_linked_id,
)
from threadmill.functions.times import month_label
from threadmill.layouts import TABLE_SPEC_BY_KIND, LINEAGE_COLUMNS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import decode, record_text
from threadmill.operators.keys import union_by_kind
from threadmill.operators.skew import lookup, running_total
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import Archive
from threadmill.sources.dataset import Dataset
from threadmill.workspace import run_concurrently, new_folder

UNDATED = "undated"

# The prefix prevents empty or hidden community folder names.
_COMMUNITY_FOLDER_PREFIX = "r_"

# Each community's submissions are ranked in 2^10 buckets, split by hash range.
_SAMPLE_BLOCK_BITS = 10


def extract_communities(
    lines: DataFrame, allow_list: AllowList, target: Archive
) -> None:
    """Copy valid, allow-listed lines verbatim into a new archive with one folder per community.

    Files are named by record kind, so the output can be loaded like any other archive.
    """
    records = (
        decode(lines)
        .filter("valid")
        .select(*LINEAGE_COLUMNS, "kind", "line", community("record.subreddit"))
    )
    file_marker = F.when(F.col("kind") == SUBMISSION, SUBMISSION_FILE_MARKER).otherwise(
        COMMENT_FILE_MARKER
    )
    stem = F.concat(
        F.lit(_COMMUNITY_FOLDER_PREFIX),
        F.url_encode("community"),
        F.lit("/"),
        file_marker,
    )
    target.pack(
        allow_list.keep(records).select(
            *LINEAGE_COLUMNS, stem.alias("stem"), record_text().alias("line")
        )
    )


def read_extract(extract: Archive) -> DataFrame:
    """Read the output of ``extract_communities`` as ``community``, ``kind`` and ``line`` columns."""
    raw_lines = extract.spark.read.text(
        extract.root.uri, lineSep="\n", recursiveFileLookup=True
    )
    encoded_community = F.regexp_extract(
        "_metadata.file_path", f"/{_COMMUNITY_FOLDER_PREFIX}([^/]*)/[^/]*$", 1
    )
    # Decode twice: the folder name is percent-encoded, and the URI encodes it again.
    return raw_lines.select(
        F.url_decode(F.url_decode(encoded_community)).alias("community"),
        kind_from_path("_metadata.file_name").alias("kind"),
        F.col("value").alias("line"),
    )


def export_months(
    tables: dict[str, DataFrame], target: Folder, months: Sequence[str] | None = None
) -> None:
    """Export tables, keyed by kind, to ``kind=<kind>/created_month=<month>`` partitions.

    All months are exported unless ``months`` is given. An existing partition is replaced only after its
    new data is fully written, and other partitions are untouched. The previous data is kept under
    ``_replaced`` so that a bad export can be rolled back.
    """
    exports = {
        kind: partial(_export_kind, rows, kind, target, months)
        for kind, rows in tables.items()
    }
    run_concurrently(target.spark, exports)


def _export_kind(
    rows: DataFrame, kind: str, target: Folder, months: Sequence[str] | None
) -> None:
    export_id = f"{kind}-{uuid.uuid4().hex}"
    staging_dir = target / "_staging" / export_id
    output_dir = (target / f"kind={kind}").make()
    with_month = rows.withColumn(
        "created_month", F.coalesce(month_label(), F.lit(UNDATED))
    )
    filtered = (
        with_month
        if months is None
        else with_month.filter(F.col("created_month").isin(list(months)))
    )
    filtered.hint("rebalance", "created_month").write.partitionBy(
        "created_month"
    ).parquet(staging_dir.uri)
    existing_partitions = output_dir.names()
    for name in staging_dir.names():
        if name.startswith("created_month="):
            if name in existing_partitions:
                (output_dir / name).move_to(target / "_replaced" / export_id / name)
            (staging_dir / name).move_to(output_dir / name)


def read_months(target: Folder, kind: str) -> DataFrame:
    """Read the output of ``export_months`` for one kind. Filters on ``created_month`` prune partitions."""
    schema = f"{TABLE_SPEC_BY_KIND[kind].ddl}, created_month string"
    return target.spark.read.schema(schema).parquet((target / f"kind={kind}").uri)


def sample_submissions(
    submissions: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of exactly ``1 / one_in`` of each ``community``, rounded up.

    The sample is deterministic: it depends only on the ids and the seed.
    """
    hashed = submissions.filter("subreddit IS NOT NULL").select(
        "id", community(), F.xxhash64("id", F.lit(seed)).alias("lot")
    )
    ranked = running_total(
        hashed,
        ["community"],
        ["lot", "id"],
        F.lit(1),
        F.shiftright("lot", 64 - _SAMPLE_BLOCK_BITS),
    )
    sampled = ranked.filter(
        (F.col("running_total") - 1) * one_in < F.col("group_total")
    )
    return submissions.join(sampled.select("id", "community"), "id")


def sample_threads(
    submissions: DataFrame,
    comments: DataFrame,
    warehouse: Warehouse,
    one_in: int = 10,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write sampled submissions and all their comments, with ``thread_id`` and ``community``; return both by kind."""
    sampled = sample_submissions(submissions, one_in, seed).withColumn(
        "thread_id", F.col("id")
    )
    threads = warehouse.publish("sampled_submissions", sampled)
    keyed_comments = comments.withColumn(
        "thread_id", extract_linked_id("link_id", SUBMISSION_PREFIX)
    )
    replies = lookup(
        keyed_comments,
        threads.select("thread_id", "community"),
        ["thread_id"],
        "inner",
        spread_by=["id"],
    )
    return {
        SUBMISSION: threads,
        COMMENT: warehouse.publish("sampled_comments", replies),
    }


def subreddit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the allow-listed subreddits from the dumps into small archives and return the extracted lines."""
    data = Dataset(spark, data_dir)
    target = Archive(spark, new_folder(spark, "extract").uri)
    extract_communities(data.lines, data.allow_list, target)
    return read_extract(target)


def export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables partitioned by kind and month, and return statistics for each partition."""
    target = new_folder(spark, "export")
    export_months(Dataset(spark, data_dir).by_kind, target)
    exported = union_by_kind(
        {kind: read_months(target, kind) for kind in TABLE_SPEC_BY_KIND}
    )
    return exported.groupBy("kind", "created_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(community()).alias("communities"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def thread_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of each subreddit's threads and list all their submissions and comments."""
    data = Dataset(spark, data_dir)
    sample = sample_threads(
        data.submissions, data.comments, Warehouse.in_workspace(spark)
    )
    return union_by_kind(sample).select("kind", "id", "thread_id", "community")
