"""Single-pass approximate aggregations. Each task emits a bounded-size sketch per group, regardless of group size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.analytics.posts import posts
from threadmill.functions.forum import is_named
from threadmill.functions.times import is_plausible_time, month_label
from threadmill.operators.decode import decode, field
from threadmill.operators.digest import IdBloomFilter
from threadmill.operators.keys import union_by_kind
from threadmill.operators.normalize import storable_records
from threadmill.operators.screen import loadable_records
from threadmill.sources.dataset import Dataset
from threadmill.workspace import run_concurrently, new_folder

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error of about 0.04% and stores 64-bit values exactly.
_KLL_SIZE = 8192
# A frequent-items sketch of this size overcounts by at most 0.022% of the rows.
_MAX_TRACKED_AUTHORS = 12_000


def estimate_distinct_authors(records: DataFrame) -> DataFrame:
    """Estimate distinct named authors per community and month, merging the monthly sketches into an ``all`` rollup."""
    by_month = records.filter(is_plausible_time() & is_named()).groupBy(
        "community", month_label().alias("month")
    )
    sketches = by_month.agg(
        F.hll_sketch_agg("author", _HLL_LG_CONFIG_K).alias("sketch")
    )
    period_sketches = sketches.withColumn(
        "created_month", F.explode(F.array("month", F.lit("all")))
    )
    return period_sketches.groupBy("community", "created_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")
    )


def estimate_score_quantiles(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 scores per kind and community. Each is an observed score, never interpolated."""
    scored_posts = posts(submissions, comments).dropna(subset=["subreddit", "score"])
    sketches = scored_posts.groupBy("kind", "community").agg(
        F.count("*").alias("n_rows"),
        F.kll_sketch_agg_bigint("score", _KLL_SIZE).alias("sketch"),
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100)).alias(f"p{pct}")
        for pct in (50, 90, 99)
    )
    return sketches.select("kind", "community", "n_rows", *quantiles)


def estimate_retrieval_lags(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in seconds between record creation and retrieval, per file."""
    lags = records.filter(is_plausible_time()).selectExpr(
        "path", "unix_seconds(retrieved_on) - unix_seconds(created_utc) AS lag"
    )
    lag_stats = (
        lags.filter("lag >= 0")
        .groupBy("path")
        .agg(
            F.count("*").alias("n_lines"),
            F.percentile_approx("lag", [0.1, 0.5, 0.9], accuracy=1000).alias("lags"),
        )
    )
    return lag_stats.selectExpr(
        "path", "n_lines", "lags[0] AS p10", "lags[1] AS p50", "lags[2] AS p90"
    )


def estimate_frequent_authors(df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the named authors whose estimated share of rows per ``kind`` is at least ``min_share``.

    Estimated counts are accurate to within 0.022% of the rows.
    """
    top_k = min(int(2 / min_share), _MAX_TRACKED_AUTHORS)
    top_authors = (
        df.filter(is_named())
        .groupBy("kind")
        .agg(
            F.count("*").alias("kind_lines"),
            F.expr(f"approx_top_k(author, {top_k}, {_MAX_TRACKED_AUTHORS}) AS top"),
        )
    )
    author_counts = top_authors.selectExpr(
        "kind", "inline(top) AS (author, n_lines)", "kind_lines"
    )
    return author_counts.filter(F.col("n_lines") >= min_share * F.col("kind_lines"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count of every subreddit in the dumps, per month and overall."""
    return estimate_distinct_authors(storable_records(Dataset(spark, data_dir).lines))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per subreddit, so that scores can be compared across subreddits."""
    dataset = Dataset(spark, data_dir)
    return estimate_score_quantiles(dataset.submissions, dataset.comments)


def approx_retrieval_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retrieval lag per dump file, which indicates how stable its scores were when crawled."""
    return estimate_retrieval_lags(storable_records(Dataset(spark, data_dir).lines))


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts, such as bots, that write a significant share of the dump records."""
    valid_df = decode(Dataset(spark, data_dir).lines).filter("valid")
    return estimate_frequent_authors(valid_df.select("kind", field("author")))


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which incoming ids are definitely new, using a persisted Bloom filter in place of each stored table."""
    dataset = Dataset(spark, data_dir)
    folder = new_folder(spark, "digests")
    bloom_filters = {kind: IdBloomFilter(folder / kind) for kind in dataset.by_kind}
    run_concurrently(
        spark,
        {
            kind: partial(bloom_filters[kind].write, table)
            for kind, table in dataset.by_kind.items()
        },
    )
    incoming_ids = {
        kind: loadable_records(dataset.lines, dataset.allow_list, kind)
        .select("id")
        .distinct()
        for kind in bloom_filters
    }
    return union_by_kind(
        {kind: bloom_filters[kind].screen(ids) for kind, ids in incoming_ids.items()}
    )
