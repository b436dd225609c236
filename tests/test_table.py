"""Tests for Parquet tables and the shared workspace."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_rows
from threadmill import workspace
from threadmill.layouts import COMMENTS, TableSpec
from threadmill.operators.audit import SchemaDifference
from threadmill.session import fallback_settings


def comments(spark, *ids: str):
    return make_df(spark, COMMENTS, [{"id": comment_id} for comment_id in ids])


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.comments
    table.create()
    assert table.folder.exists()
    assert dict(table.read().dtypes) == COMMENTS.types
    assert (tuple(table.stats()), table.differences()) == ((0, 0, 0.0), [])


@pytest.mark.parametrize("write", ["append", "replace"])
def test_interrupted_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.comments
    table.append(comments(spark, "a"))
    failing_df = (
        comments(spark, *"bcdefg")
        .repartition(3)
        .withColumn("body", F.when(F.col("id") == "g", F.raise_error("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    no_marker_writer = comments(spark, "x").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.folder.uri}/00000007-{write}")

    assert collect_sorted_rows(table.read(), "id") == [("a",)]
    table.append(comments(spark, "z"))
    assert collect_sorted_rows(table.read(), "id") == [("a",), ("z",)]


def test_writes_to_clone_do_not_modify_source(spark, warehouse, tmp_path):
    source = str(tmp_path / "source")
    comments(spark, "a", "b").write.parquet(source)
    table = warehouse.comments
    table.clone([source])
    assert table.insert_new(comments(spark, "b", "c")) == 1
    table.upsert(make_df(spark, COMMENTS, [{"id": "a", "score": 1}]))
    assert collect_sorted_rows(table.read(), "id", "score") == [
        ("a", 1),
        ("b", None),
        ("c", None),
    ]
    assert collect_sorted_rows(spark.read.parquet(source), "id", "score") == [
        ("a", None),
        ("b", None),
    ]


def test_upsert_rewrites_one_partition_and_preserves_undeclared_columns(
    spark, warehouse, tmp_path
):
    source = str(tmp_path / "source")
    table = warehouse.comments
    comments(spark, "a00001", "a00002", "b00001", "c00001").withColumn(
        "my note", F.col("id")
    ).write.parquet(source)
    table.clone([source])
    assert table.upsert(make_df(spark, COMMENTS, [{"id": "c00001", "score": 1}])) == 4
    table.insert_new(comments(spark, "a00003", "d00001"))

    update_df = make_df(spark, COMMENTS, [{"id": "a00001", "score": 2}])
    assert collect_sorted_rows(table.read_near(update_df), "id") == [
        ("a00001",),
        ("a00002",),
        ("a00003",),
    ]
    with pytest.raises(Exception, match="lost"):
        table.upsert(update_df.withColumn("body", F.raise_error("lost").cast("string")))
    assert table.read().filter("score IS NULL").count() == 5
    assert table.upsert(update_df) == 3

    expected = [
        ("a00001", 2, "a00001"),
        ("a00002", None, "a00002"),
        ("a00003", None, None),
    ]
    expected += [
        ("b00001", None, "b00001"),
        ("c00001", 1, "c00001"),
        ("d00001", None, None),
    ]
    for _ in range(2):
        raw_df = spark.read.parquet(
            *table.locations(), mergeSchema=True, recursiveFileLookup=True
        )
        assert collect_sorted_rows(raw_df, "id", "score", "my note") == expected
        table.compact()


def test_small_write_to_many_partitions_uses_multiple_tasks(spark, warehouse):
    table = warehouse.table(
        TableSpec("days", "day bigint, note string", partition="day")
    )
    assert (
        table.append(
            spark.range(4_000).selectExpr("id % 40 AS day", "sha1(string(id)) AS note")
        )
        == 4_000
    )
    task_ids = [Path(file).name.split("-")[1] for file in table.read().inputFiles()]
    assert len(task_ids) == 40 and len(set(task_ids)) > 2


def test_fallback_settings_preserve_session_config_and_reset_on_exit(spark, configure):
    configure("example.chosen", "own")
    with pytest.raises(KeyError), fallback_settings(
        spark, {"example.chosen": "filled", "example.open": "filled"}
    ):
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "own",
            "filled",
        )
        raise KeyError
    assert (spark.conf.get("example.chosen"), spark.conf.get("example.open", None)) == (
        "own",
        None,
    )


def test_compaction_preserves_rows_and_lineage_columns(spark, warehouse):
    table = warehouse.comments
    for line_no, comment_id in enumerate("ab"):
        table.append(
            comments(spark, comment_id).withColumns(
                {"path": F.lit("p"), "line_no": F.lit(line_no)}
            )
        )
    table.compact()
    assert len(table.locations()) == 1
    assert collect_sorted_rows(
        table.read(with_origin=True), "id", "path", "line_no"
    ) == [("a", "p", 0), ("b", "p", 1)]
    assert table.differences() == []


def test_schema_drift_is_logged_and_does_not_block_inserts(
    spark, warehouse, sample_dir, caplog
):
    warehouse.comments.clone([f"{sample_dir}/legacy_comments.parquet"])
    warehouse.prepare()
    assert str(SchemaDifference("score", "wrong_type", "int", "string")) in caplog.text
    assert warehouse.comments.insert_new(comments(spark, "not stored")) == 1


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with workspace.ScratchSpace(spark) as scratch:
        _, metrics = scratch.save_measured(spark.range(5), total=F.sum("id"))
        assert (metrics, len(set(shared_dir.iterdir()) - paths_before)) == (
            {"total": 10},
            1,
        )
    assert (set(shared_dir.iterdir()), existing_df.count()) == (paths_before, 3)


def test_temporary_results_cleans_up_only_new_results(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with workspace.temporary_results():
        assert workspace.materialize(spark.range(5)).count() == 5
    assert (set(shared_dir.iterdir()), existing_df.count()) == (paths_before, 3)


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        workspace.get_shared_folder(spark)
