"""Tests for skew handling: hot key distribution, correctness across partitions and physical query plans."""

import random
import re
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    SUBMISSION_FILE,
    assert_same_rows,
    make_df,
    make_lines_df,
    collect_sorted_rows,
    submission,
)
from threadmill import AllowList
from threadmill.analytics.activity import top_submissions
from threadmill.analytics.threads import thread_summary
from threadmill.analytics.words import keyword_search
from threadmill.operators import skew
from threadmill.operators.keys import (
    first_per_key,
    merge,
    split_by_incoming_keys,
    exclude_existing_keys,
)
from threadmill.operators.normalize import storable_records
from threadmill.operators.screen import loadable_records
from threadmill.operators.skew import lookup, running_total_by_range, spread
from threadmill.plans.history import versions
from threadmill.quality.coverage import find_gaps
from threadmill.quality.tables import broken_dates
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(300_000).selectExpr(
        "id", f"IF(id < 100000, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(250_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(skewed_df, lookup_df, ["key"], spread_by=["id"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .collect()
    )
    assert sum(row.n for row in partition_stats) == 300_000
    assert (
        sum(row.total for row in partition_stats)
        == skewed_df.join(lookup_df, "key").agg(F.sum("value")).first()[0]
    )
    assert max(row.n for row in partition_stats) < 20_000


def test_lookup_broadcasts_only_inputs_verified_as_small(spark):
    small_df = spark.range(100)
    large_df = spark.range(10**7)

    def get_broadcast_sources(df, lookup_df) -> list[str]:
        plan = get_executed_plan(lookup(df, lookup_df, ["id"], spread_by=["id"]))
        return re.findall(
            r"BroadcastExchange.*?(Range \(0, \d+|LocalTableScan \[_key)",
            plan,
            re.DOTALL,
        )

    assert get_broadcast_sources(large_df, small_df) == ["Range (0, 100"]
    assert get_broadcast_sources(small_df, large_df) == ["LocalTableScan [_key"]
    assert get_broadcast_sources(large_df, large_df) == []
    underestimated_df = small_df.selectExpr(
        "explode(sequence(id * 10000, id * 10000 + 9999)) AS id"
    )
    assert get_broadcast_sources(underestimated_df, large_df) == []
    assert spread(large_df, "id") is large_df


@pytest.mark.parametrize(("most_values", "n_near"), [(100, 3 * 36**2), (2, 100_000)])
def test_existing_rows_are_pruned_by_incoming_id_prefixes(
    spark, as_if_large, monkeypatch, most_values, n_near
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_VALUES", most_values)
    existing_df = spark.range(100_000).selectExpr(
        "conv(id, 10, 36) AS id", "0 AS version"
    )
    incoming_df = spark.range(50_000, 53_000).selectExpr(
        "conv(id, 10, 36) AS id", "1 AS version"
    )
    incoming_df = incoming_df.union(spark.sql("SELECT 'brand new', 1"))

    assert [
        df.count() for df in split_by_incoming_keys(existing_df, incoming_df, ["id"])
    ] == [n_near, 100_000 - n_near]
    assert collect_sorted_rows(
        exclude_existing_keys(incoming_df, existing_df, ["id"]), "id"
    ) == [("brand new",)]
    assert collect_sorted_rows(
        merge(existing_df, incoming_df, ["id"]).groupBy("version").count()
    ) == [(0, 97_000), (1, 3001)]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    duplicates_df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert re.search(
        r"Exchange.*partial_min_by",
        get_executed_plan(first_per_key(duplicates_df, ["key"], ["id"])),
        re.DOTALL,
    )


def test_running_totals_carry_over_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {"hot": range(500), "one": range(1), "some": range(40)}
    df = make_df(
        spark,
        "name string, step int",
        [(name, step) for name, steps in groups.items() for step in steps],
    )
    totals_df = running_total_by_range(df, ["name"], ["step"], F.col("step"))
    expected = [
        (name, *pair, sum(steps))
        for name, steps in groups.items()
        for pair in zip(steps, accumulate(steps))
    ]
    assert (
        collect_sorted_rows(totals_df, "name", "step", "running_total", "group_total")
        == expected
    )


def test_finds_id_gaps_across_block_boundaries(spark):
    ids = sorted(
        {0, 36**12 - 1}
        | {
            2**bits + offset
            for bits in (16, 17, 21, 32, 42, 48, 60)
            for offset in (-3, -1, 0, 2)
        }
    )
    ids_df = make_df(
        spark, "number bigint", [(value,) for value in ids * 2]
    ).selectExpr("'k' AS kind", "lower(conv(number, 10, 36)) AS id")
    expected = [
        ("k", low + 1, high - 1, high - low - 1)
        for low, high in zip(ids, ids[1:])
        if high > low + 1
    ]
    assert collect_sorted_rows(find_gaps(ids_df)) == expected


def test_version_history_is_merged_across_time_buckets(spark):
    rng = random.Random(5)
    crawls = [
        (ts, int(rng.random() < 0.15))
        for ts in sorted(rng.sample(range(-(2**22), 2**22), 400))
    ]
    lines_df = make_lines_df(
        spark,
        {
            SUBMISSION_FILE: [
                submission(retrieved_on=ts, score=score) for ts, score in crawls
            ]
        },
    )
    starts = [next(run) for _, run in groupby(crawls, key=lambda crawl: crawl[1])]
    ends = [ts for ts, _ in starts[1:]] + [None]
    with ScratchSpace(spark) as scratch:
        history = (
            versions(storable_records(lines_df), scratch)
            .select("version_no", "valid_from", "score", "valid_to")
            .collect()
        )
    assert_same_rows(
        history,
        [
            (version_no, *start, end)
            for version_no, (start, end) in enumerate(zip(starts, ends), 1)
        ],
    )


def test_decoding_runs_in_one_jvm_stage_and_validates_once_after_filtering(
    spark, sample_dir
):
    plan = get_executed_plan(
        loadable_records(
            Dataset(spark, sample_dir).dump_lines, AllowList(["a"]), "submission"
        ).filter("score > 1")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "StringContains(path,RS_)" in plan
    validation_node, parsing_node = (
        node for node in plan.splitlines() if "from_json" in node
    )
    assert "Project" in validation_node and "Project" in parsing_node
    assert re.search(
        r"Filter .*lower\(record",
        plan[plan.index(validation_node) : plan.index(parsing_node)],
    )


def test_filters_columns_and_limits_are_pushed_down(spark, sample_dir):
    assert "LessThan(created_utc" in get_executed_plan(broken_dates(spark, sample_dir))
    assert "body" not in get_executed_plan(thread_summary(spark, sample_dir))
    assert "Exchange" not in get_executed_plan(keyword_search(spark, sample_dir))
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_executed_plan(top_submissions(spark, sample_dir)),
        re.DOTALL,
    )
