"""Tests for incrementally written tables: row group pruning, small-file compaction and version expiry."""

import itertools
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import comment, make_df, packed, collect_sorted_rows, write_files
from tests.test_table import comments
from threadmill import AllowList, Archive, ArchiveWatch, Loader, Warehouse
from threadmill.folders import Folder
from threadmill.layouts import COMMENTS
from threadmill.operators import key_ranges
from threadmill.operators.key_ranges import MOST_RANGES, PruningBounds, coalesce_ranges
from threadmill.sinks import table as table_module


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scan, before the plan's filter is applied."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def list_data_files(table) -> set[Path]:
    return set(Path(table.folder.uri).rglob("*.parquet"))


def list_active_files(table) -> set[Path]:
    return {Path(urlsplit(uri).path) for uri in table.read().inputFiles()}


@settings(database=None, deadline=None)
@given(st.lists(st.text(max_size=3), max_size=300))
def test_coalesced_ranges_respect_limit_and_cover_all_keys(keys):
    ranges = coalesce_ranges((key, key + "x") for key in keys)
    assert len(ranges) <= MOST_RANGES and all(
        high < low for (_, high), (low, _) in itertools.pairwise(ranges)
    )
    assert all(
        any(low <= key and key + "x" <= high for low, high in ranges) for key in keys
    )


def test_coalesce_ranges_preserves_largest_gaps(monkeypatch):
    monkeypatch.setattr(key_ranges, "MOST_RANGES", 3)
    ranges = [(900, 901), (0, 50), (10, 20), (51, 55), (60, 61), (300, 310)]
    assert coalesce_ranges(ranges) == [(0, 61), (300, 310), (900, 901)]


def test_sparse_or_oversized_keys_widen_pruning_ranges(spark, monkeypatch):
    def get_ranges(*ids: str) -> list[tuple] | None:
        return PruningBounds.of(comments(spark, *ids), "id").ranges

    monkeypatch.setattr(key_ranges, "MOST_BLOCKS", 2)
    assert get_ranges("a0100", "a0200", "k0300") == [
        ("a0100", "a0200"),
        ("k0300", "k0300"),
    ]
    assert get_ranges("a0100", "e0200", "k0300") == [("a0100", "k0300")]
    assert get_ranges("a", "b" * 999) is None


def test_small_batch_lookup_prunes_most_row_groups_in_partition(
    spark, warehouse, configure, as_if_large
):
    configure("parquet.block.size", "100000")
    ids = [f"k{np.base_repr(i, 36).lower():0>5}" for i in range(0, 200_000, 2)]
    table = warehouse.comments
    table.append(comments(spark, *np.random.default_rng(0).permutation(ids).tolist()))
    for file in list_data_files(table):
        stored_ids = pq.read_table(file)["id"].to_pylist()
        assert (
            stored_ids == sorted(stored_ids)
            and pq.read_metadata(file).num_row_groups >= 8
        )

    batch_ids = [ids[7], *ids[-100:], "k04abz", "z00000"]
    candidates_df = table.read_near(comments(spark, *batch_ids), ["id"])
    assert {*batch_ids[:101]} <= {
        comment_id for (comment_id,) in candidates_df.collect()
    }
    assert (
        count_scanned_rows(table.read_near(comments(spark, *batch_ids), ["id"]))
        < len(ids) / 4
    )
    assert table.insert_new(comments(spark, *batch_ids)) == 2


def test_sorting_cloned_table_is_idempotent_and_enables_pruning(
    spark, tmp_path, warehouse, as_if_large
):
    ids = [f"{i % 10}{i:05d}" for i in range(2_000)]
    comments(spark, *ids).withColumn("note", F.col("id")).write.parquet(
        str(tmp_path / "source")
    )
    table = warehouse.comments
    batch_df = comments(spark, ids[7], ids[17])
    table.clone([str(tmp_path / "source")])
    assert count_scanned_rows(table.read_near(batch_df, ["id"])) == len(ids)
    assert [table.sort_by_key(), table.sort_by_key()] == [len(ids), 0]
    assert count_scanned_rows(table.read_near(batch_df, ["id"])) == len(ids) / 10
    assert collect_sorted_rows(
        table.read_for_rewrite(), "id", "_extras.note"
    ) == sorted(zip(ids, ids))


def test_compaction_merges_small_writes_and_skips_large_ones(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_SMALL_WRITES", 2)
    monkeypatch.setattr(table_module, "SMALL_WRITE_BYTES", 20_000)
    table = warehouse.comments
    large_batch_ids = [f"x{i:05d}" for i in range(20_000)]
    table.append(comments(spark, *large_batch_ids))
    n_rewritten = []
    for i in range(5):
        table.append(comments(spark, f"{i % 2}0000{i}"))
        n_rewritten.append(table.merge_small_writes())
    assert n_rewritten == [0, 0, 3, 0, 5]
    assert [Path(uri).name for uri in table.locations()] == [
        "00000001-append",
        "00000008-merge-2",
    ]
    assert collect_sorted_rows(table.written_since(6), "id") == [("000004",)]

    table.upsert(make_df(spark, COMMENTS, [{"id": "000002", "score": 1}]))
    reopened_df = (
        Warehouse(spark, warehouse.root.uri).comments.read().filter("id < 'x'")
    )
    assert collect_sorted_rows(reopened_df, "id", "score") == [
        ("000000", None),
        ("000002", 1),
        ("000004", None),
        ("100001", None),
        ("100003", None),
    ]


def test_watch_io_per_batch_does_not_grow_over_time(
    spark, tmp_path, warehouse, monkeypatch
):
    def spy_on_jvm(folder: Folder):
        jvm_calls[-1] += 1
        return original_on_jvm(folder)

    def spy_scan(session, locations: list[str], types: dict):
        folders_read[-1] += len(locations)
        return original_scan(session, locations, types)

    original_on_jvm = Folder.on_jvm
    original_scan = table_module._scan
    jvm_calls = []
    folders_read = []
    root = write_files(tmp_path / "archive", {})
    watch = ArchiveWatch(
        Archive(spark, root), Loader(warehouse, AllowList(["science"]))
    )
    monkeypatch.setattr(table_module, "MOST_SMALL_WRITES", 2)
    monkeypatch.setattr(table_module, "_scan", spy_scan)
    monkeypatch.setattr(Folder, "on_jvm", spy_on_jvm)
    for batch in range(9):
        jvm_calls.append(0)
        folders_read.append(0)
        write_files(
            tmp_path / "archive",
            {f"c/{batch}": packed([comment(id=str(batch)), comment(id="0"), "{"])},
        )
        watch.start().awaitTermination()
    assert sum(jvm_calls[7:9]) <= sum(jvm_calls[3:5]) and sum(folders_read[7:9]) <= sum(
        folders_read[3:5]
    )
    assert [
        table.read().count()
        for table in (warehouse.comments, warehouse.quarantine, warehouse.ledger)
    ] == [9] * 3


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record the folder URI of each directory listing made during the test."""
    original_names, uris = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: uris.append(folder.uri) or original_names(folder),
    )
    return uris


def test_single_writer_mode_caches_listing_until_exit(spark, tmp_path, listed):
    table = Warehouse(spark, str(tmp_path), keep_versions=0).comments
    with table.as_only_writer():
        table.append(comments(spark, "a00001"))
        with table.as_only_writer():
            table.upsert(make_df(spark, COMMENTS, [{"id": "a00001", "score": 1}]))
        with pytest.raises(Exception, match="stopped"):
            table.append(
                comments(spark, "a00002").withColumn("body", F.raise_error("stopped"))
            )
        assert table.insert_new(comments(spark, "a00001", "a00003")) == 1
    assert listed.count(table.folder.uri) == 1

    Warehouse(spark, str(tmp_path)).comments.append(comments(spark, "a00004"))
    assert collect_sorted_rows(table.read(), "id", "score") == [
        ("a00001", 1),
        ("a00003", None),
        ("a00004", None),
    ]


@pytest.mark.parametrize("keep_versions", [None, 1])
def test_new_reader_lists_few_folders_after_many_upserts(
    spark, tmp_path, monkeypatch, listed, keep_versions
):
    monkeypatch.setattr(table_module, "MOST_SMALL_WRITES", 2)
    source = str(tmp_path / "source")
    root = str(tmp_path / "warehouse")
    comments(spark, "a00001", "b00001", "c00001", "d00001").withColumn(
        "note", F.col("id")
    ).write.parquet(source)
    table = Warehouse(spark, root, keep_versions=keep_versions).comments
    table.clone([source])
    for score in range(8):
        table.upsert(
            make_df(
                spark, COMMENTS, [{"id": "abc"[score % 3] + "00001", "score": score}]
            )
        )
        table.merge_small_writes()

    listed.clear()
    locations = Warehouse(spark, root).comments.locations()
    assert len(listed) == 3 and table.last_label() is None
    assert collect_sorted_rows(
        spark.read.parquet(*locations, recursiveFileLookup=True), "note", "score"
    ) == [("a00001", 6), ("b00001", 7), ("c00001", 5), ("d00001", None)]


def test_large_updates_are_compacted_only_when_mostly_superseded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_SMALL_WRITES", 2)
    monkeypatch.setattr(table_module, "SMALL_WRITE_BYTES", 0)
    monkeypatch.setattr(Folder, "n_bytes", lambda folder: 1 << 30)
    table, n_rewritten = warehouse.comments, []
    for prefix in "abccc":
        table.upsert(comments(spark, f"{prefix}00001"))
        n_rewritten.append(table.merge_small_writes())
    assert n_rewritten == [0, 0, 0, 0, 1]
    assert [Path(uri).name for uri in table.locations()] == [
        "00000001-update",
        "00000002-update",
        "00000006-update-3",
    ]


@pytest.mark.parametrize("keep_versions", [0, 1])
def test_repeated_upserts_use_bounded_disk(spark, tmp_path, keep_versions):
    table = Warehouse(spark, str(tmp_path), keep_versions=keep_versions).comments
    n_files = []
    table.append(comments(spark, "a00001", "b00001"))
    for score in range(4):
        snapshot_df = table.read()
        table.upsert(make_df(spark, COMMENTS, [{"id": "a00001", "score": score}]))
        n_files.append(len(list_data_files(table)))
    assert n_files == [2 + keep_versions] * 4
    assert collect_sorted_rows(table.read(), "id", "score") == [
        ("a00001", 3),
        ("b00001", None),
    ]
    assert not keep_versions or collect_sorted_rows(snapshot_df, "score") == [
        (None,),
        (2,),
    ]


def test_expiry_preserves_other_writers_files_without_reactivating_them(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    root = str(tmp_path / "warehouse")
    comments(spark, "gone").write.parquet(source)
    other_writer = Warehouse(spark, root).comments
    other_writer.append(comments(spark, "old"))
    other_writer_files = list_data_files(other_writer)

    table = Warehouse(spark, root, keep_versions=0).comments
    table.clone([source])
    table.replace(comments(spark, "a00001"))
    table.upsert(make_df(spark, COMMENTS, [{"id": "a00001", "score": 1}]))
    assert list_data_files(table) == other_writer_files | list_active_files(table)
    assert collect_sorted_rows(
        Warehouse(spark, root).comments.read(), "id", "score"
    ) == [("a00001", 1)]
    assert spark.read.parquet(source).count() == 1
    assert [Path(uri).name for uri in table.superseded()] == ["00000001-append"]
