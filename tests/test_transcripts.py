"""Tests that transcripts list comments in depth-first reading order for any thread structure."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from tests import awkward
from tests.helpers import make_df, collect_sorted_rows
from threadmill.analytics.transcripts import compute_reading_order, thread_transcripts

COMMENTS_SCHEMA = "id string, link_id string, parent_id string, score int"


def test_transcripts_are_written_in_reading_order(spark, tmp_path):
    comments = [
        ("low", "t3_s", "t3_s", -(2**31)),
        ("unscored", "t3_s", None, None),
        ("b", "t3_s", "t3_s", 5),
        ("B", "t3_s", "t1_missing", 5),
        ("b1", "t3_s", "t1_b", 1),
        ("b2", "t3_s", "t1_b", 99),
        ("b21", "t3_s", "t1_b2", 0),
        ("stray", "t3_t", "t1_b", 0),
        ("loop", "t3_s", "t1_loop", 9),
        ("below loop", "t3_s", "t1_loop", 9),
        ("threadless", None, "t1_b", 9),
    ]
    tables = {
        "stored_submissions": [{"id": "s"}, {"id": "quiet"}],
        "stored_comments": [
            dict(zip(("id", "link_id", "parent_id", "score"), row)) for row in comments
        ],
    }
    files = sorted(
        thread_transcripts(spark, awkward.write_tables(tmp_path, tables)).inputFiles()
    )
    written_rows = [
        row
        for file in files
        for row in pq.read_table(Path(urlsplit(file).path)).to_pylist()
    ]
    assert [
        (row["link_id"], row["position"], row["depth"], row["id"])
        for row in written_rows
    ] == [
        ("t3_quiet", 0, 0, "quiet"),
        ("t3_s", 0, 0, "s"),
        ("t3_s", 1, 1, "B"),
        ("t3_s", 2, 1, "b"),
        ("t3_s", 3, 2, "b2"),
        ("t3_s", 4, 3, "b21"),
        ("t3_s", 5, 2, "b1"),
        ("t3_s", 6, 1, "low"),
        ("t3_s", 7, 1, "unscored"),
        ("t3_t", 1, 1, "stray"),
    ]


def test_orders_deep_reply_chain_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = [f"{i * 37 % 61}" for i in range(61)]
    chain = [
        (comment_id, "t3_s", f"t1_{parent_id}", 1)
        for comment_id, parent_id in zip(ids, ["none", *ids])
    ]
    leaves = [
        (f"aside {comment_id}", "t3_s", f"t1_{comment_id}", 0) for comment_id in ids
    ]
    assert collect_sorted_rows(
        compute_reading_order(make_df(spark, COMMENTS_SCHEMA, chain + leaves)),
        "position",
        "depth",
        "id",
    ) == [
        *((i + 1, i + 1, comment_id) for i, comment_id in enumerate(ids)),
        *(
            (62 + i, 62 - i, f"aside {comment_id}")
            for i, comment_id in enumerate(reversed(ids))
        ),
    ]
