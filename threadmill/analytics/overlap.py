"""Audience overlap between communities, measured by shared submitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community, is_named
from threadmill.operators.skew import lookup, get_shuffle_partitions
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize

# Each author's communities are hashed into slices of approximately this size.
SLICE_SIZE = 128


def compute_audience_overlap(
    summary: DataFrame, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return audience sizes, shared author count and Jaccard index for each pair of overlapping communities.

    Computes the exact product of the sparse author-by-community matrix with its transpose, in tiles.
    An author with many communities is split into bounded tiles across tasks to limit skew. Identical tiles
    from different authors are expanded only once, and their cells are pre-aggregated before being shuffled.
    """
    valid_submissions = summary.filter(is_named() & F.col("subreddit").isNotNull())
    memberships = materialize(
        valid_submissions.select("author", community()).distinct()
    )
    tiles = _build_tiles(materialize(_build_slices(memberships, slice_size)))
    # Tiles are small but expensive to expand, so their partitions must not be coalesced by size.
    repartitioned = tiles.repartition(get_shuffle_partitions(summary.sparkSession))
    cells = repartitioned.selectExpr(
        "*", "posexplode(rows) AS (place, row)"
    ).selectExpr(
        "count", "row", "explode(coalesce(columns, slice(rows, 1, place))) AS column"
    )
    pairs = cells.groupBy(
        *(
            selector("row", "column")[field].alias(f"{field}_{suffix}")
            for field in ("community", "authors")
            for suffix, selector in (("a", F.least), ("b", F.greatest))
        )
    ).agg(F.sum("count").alias("shared_authors"))
    return pairs.selectExpr(
        "*", "shared_authors / (authors_a + authors_b - shared_authors) AS jaccard"
    )


def _build_slices(memberships: DataFrame, slice_size: int) -> DataFrame:
    """Hash each multi-community author's communities, with their audience sizes, into ``n_slices`` slices."""
    audience_sizes = memberships.groupBy("community").agg(F.count("*").alias("authors"))
    n_slices = F.ceil(F.col("count") / slice_size).alias("n_slices")
    slice_counts = (
        memberships.groupBy("author")
        .count()
        .filter("count > 1")
        .select("author", n_slices)
    )
    with_sizes = lookup(
        memberships, audience_sizes, ["community"], spread_by=["author"]
    )
    with_slice_counts = lookup(
        with_sizes,
        slice_counts,
        ["author"],
        "inner",
        spread_by=["community"],
        probe=memberships,
    )
    return with_slice_counts.groupBy(
        "author", "n_slices", F.pmod(F.xxhash64("community"), "n_slices").alias("slice")
    ).agg(F.sort_array(F.collect_list(F.struct("community", "authors"))).alias("items"))


def _build_tiles(slices: DataFrame) -> DataFrame:
    """Count distinct ``rows`` by ``columns`` tiles. Null ``columns`` marks a diagonal tile (``rows`` by ``rows``)."""
    pairs = slices.filter("n_slices > 1").selectExpr(
        "*", "explode(sequence(0, n_slices - 1)) AS partner"
    )
    upper = pairs.filter("slice < partner").selectExpr(
        "author", "slice AS low", "partner AS high", "items AS rows"
    )
    lower = pairs.filter("slice > partner").selectExpr(
        "author", "partner AS low", "slice AS high", "items AS columns"
    )
    off_diagonal = upper.join(lower.hint("merge"), ["author", "low", "high"]).select(
        "rows", "columns"
    )
    diagonal = slices.selectExpr("items AS rows")
    return (
        diagonal.unionByName(off_diagonal, allowMissingColumns=True)
        .groupBy("rows", "columns")
        .count()
    )


def subreddit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many submitters each pair of subreddits shares, across the whole forum."""
    return compute_audience_overlap(Dataset(spark, data_dir).summary)
