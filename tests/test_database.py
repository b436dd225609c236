"""Tests for JDBC tables, run against the embedded Derby database that ships with Spark."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tests.helpers import JULY, make_df, make_lines_df, collect_sorted_rows, submission
from threadmill import (
    AllowList,
    Database,
    DatabaseSettings,
    Loader,
    LoadOptions,
    Warehouse,
)
from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY, TableSpec
from threadmill.sinks import database as database_module
from threadmill.sinks.dialects import get_dialect


@pytest.fixture
def database(spark):
    with database_module.session_database(spark) as temp_db:
        yield temp_db


def created(database: Database, spec: TableSpec):
    table = database.table(spec)
    table.create()
    return table


def test_id_is_primary_key(database):
    created(database, COMMENTS).create()
    insert = """INSERT INTO "comments" ("id") VALUES ('a')"""
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(insert, insert)
    assert database.table(COMMENTS).stats().row_count == 0


def test_extreme_values_round_trip(spark, database):
    rows = [
        {
            "id": "a",
            "body": "é😀\n" * 50_000,
            "created_utc": -8334601228800,
            "edited": 8210266876799,
        },
        *({"id": row_id} for row_id in ("A", "a ", "a  ", "", " ", "o'k")),
    ]
    table = created(database, COMMENTS)
    input_df = make_df(spark, COMMENTS, rows)
    assert (
        table.insert_new(input_df),
        table.insert_new(input_df),
        table.upsert(input_df),
    ) == (7, 0, 7)
    assert collect_sorted_rows(
        timestamps_to_seconds(table.read())
    ) == collect_sorted_rows(timestamps_to_seconds(input_df))


def test_table_name_override_uses_existing_table(spark, database, tmp_path):
    columns = '"id" VARCHAR(10), "author" CLOB, "created_utc" BIGINT NOT NULL, "subreddit" CLOB'
    database.execute(f'CREATE TABLE "older_summary" ({columns})')
    mapped_db = Database(
        spark,
        DatabaseSettings(
            database.settings.url, table_names={"summary": "older_summary"}
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path), mapped_db)
    assert warehouse.summary.differences() == [
        ("id", "wrong_type", "CLOB", "VARCHAR(10)")
    ]
    Loader(warehouse, AllowList([]), LoadOptions(summary=True)).resume(
        make_lines_df(spark, {"s/RS_": [submission()]})
    )
    assert (
        database.fetch('SELECT "id" FROM "older_summary"'),
        database.has_table("summary"),
    ) == ([["s1"]], False)
    with pytest.raises(ValueError, match="sumary"):
        DatabaseSettings(database.settings.url, table_names={"sumary": "x"})


@pytest.mark.parametrize("layout", [COMMENTS, SUMMARY], ids=["keyed", "keyless"])
def test_large_tables_use_parallel_connections(spark, database, monkeypatch, layout):
    monkeypatch.setattr(database_module, "_ROWS_PER_CONNECTION", 10)
    rows = [
        {"id": f"it's {number} ", "created_utc": [None, JULY, number][number % 3]}
        for number in range(100)
    ]
    table = created(database, layout)
    table.append(make_df(spark, layout, rows))
    assert table.read().selectExpr("spark_partition_id()").distinct().count() > 3
    assert collect_sorted_rows(table.read(), "id") == sorted(
        (row["id"],) for row in rows
    )


def test_lookup_reads_only_rows_matching_incoming_keys(spark, database, monkeypatch):
    """A concurrent transaction holds a row lock that would block a full table scan."""
    monkeypatch.setattr(database_module, "_ROWS_PER_CONNECTION", 10)
    database.execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1')"
    )
    table = created(database, COMMENTS)
    table.append(
        make_df(
            spark,
            COMMENTS,
            [{"id": f"{number} ", "retrieved_on": number} for number in range(2_000)],
        )
    )
    incoming_df = make_df(
        spark,
        COMMENTS,
        [{"id": f"{number} "} for number in [*range(1_975, 2_025), 7, 7]]
        + [{"id": "8"}],
    )
    with database._transaction() as locking_conn:
        locking_conn.createStatement().executeUpdate(
            """DELETE FROM "comments" WHERE "id" > '500' AND "id" < '501'"""
        )
        matched_df = table.read_near(incoming_df, ["id", "retrieved_on"])
    assert collect_sorted_rows(timestamps_to_seconds(matched_df)) == sorted(
        (f"{number} ", number) for number in [7, *range(1_975, 2_000)]
    )


def test_rows_staged_twice_by_task_retry_are_inserted_once(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [original_jdbc(*args) for _ in range(2)]
    )
    assert (
        created(database, SUMMARY).append(make_df(spark, SUMMARY, [{"id": "same"}] * 3))
        == 3
    )


def test_staging_succeeds_while_sequence_catalog_is_locked(
    spark, database, monkeypatch
):
    """Derby fails a writer that needs the next sequence value instead of waiting for the catalog lock."""

    def write_while_locked(*args):
        with database._transaction() as locking_conn:
            sequences = locking_conn.createStatement().executeQuery(
                "SELECT currentvalue FROM sys.syssequences WITH RR"
            )
            list(iter(sequences.next, False))
            original_jdbc(*args)

    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_while_locked)
    monkeypatch.setattr(database_module, "_ROWS_PER_CONNECTION", 10)
    table = created(database, COMMENTS)
    ids = sorted(map(str, range(300)))
    assert table.insert_new(
        make_df(spark, COMMENTS, [{"id": row_id} for row_id in ids])
    ) == len(ids)
    assert collect_sorted_rows(table.read(), "id") == [(row_id,) for row_id in ids]


def test_schema_drift_is_reported(database):
    assert created(database, COMMENTS).differences() == []
    database.execute(
        'CREATE TABLE "summary" ("id" INTEGER, "author" CLOB, "created_utc" BIGINT, "note" CLOB)'
    )
    issues = {
        diff.column_name: diff.issue for diff in database.table(SUMMARY).differences()
    }
    assert issues == {
        "id": "wrong_type",
        "subreddit": "missing_column",
        "note": "extra_column",
    }


def test_settings_repr_hides_password():
    # Dummy credentials.
    assert "sesame" not in repr(
        DatabaseSettings(
            "jdbc:postgresql://db.example/forum?password=sesame", "ann", "sesame"
        )
    )


def test_postgresql_statements_and_limits(spark):
    spec = TableSpec(
        "t", "id string, seen timestamp, note string", key=("id",), preserved=("note",)
    )
    database = Database(spark, DatabaseSettings("jdbc:postgresql://db.example/forum"))
    insert = 'INSERT INTO "t" ("id", "seen", "note") SELECT "id", "seen", "note" FROM "new" s ON CONFLICT ("id")'
    assert database.dialect.insert_new(spec, "new") == f"{insert} DO NOTHING"
    assert (
        database.dialect.upsert(spec, "new")
        == f'{insert} DO UPDATE SET "seen" = EXCLUDED."seen"'
    )
    df = make_df(
        spark, spec, [("a", -8334601228800, None), ("b" * 3000, 8210266876799, "")]
    )
    violations_df = df.select(database.unfit_values(spec).alias("found")).selectExpr(
        "inline(found)"
    )
    assert collect_sorted_rows(violations_df) == [
        ("id", "key_too_long"),
        ("seen", "out_of_range"),
    ]
    with pytest.raises(ValueError):
        get_dialect("jdbc:unknown:forum")
