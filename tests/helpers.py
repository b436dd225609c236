"""Build small inputs and compare results. All posts and names in the tests are made up."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard

from threadmill.layouts import TableSpec
from threadmill.operators import skew

SUBMISSION_FILE = "submissions/RS_a.zst"
COMMENT_FILE = "comments/RC_a.zst"
JULY = int(datetime(2023, 7, 1, tzinfo=UTC).timestamp())

ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class RawJson(str):
    """JSON text that goes into a record as it is."""


def _to_json_record(fields: dict) -> str:
    members = (
        f"{json.dumps(name)}:{value if isinstance(value, RawJson) else json.dumps(value, ensure_ascii=False)}"
        for name, value in fields.items()
        if value is not ABSENT
    )
    return "{" + ",".join(members) + "}"


def submission(**changes) -> str:
    """The line of a smallest valid submission, with these fields changed."""
    times = {"created_utc": JULY, "edited": False, "retrieved_on": JULY + 60}
    texts = {
        "title": "First",
        "selftext": "hello",
        "url": "https://example.org/1",
        "permalink": "/r/Science/s1",
    }
    rest = {
        "is_self": True,
        "over_18": False,
        "media": None,
        "media_embed": {},
        "num_comments": 2,
        "score": 7,
    }
    return _to_json_record(
        {"id": "s1", "author": "ann", "subreddit": "Science"}
        | times
        | texts
        | rest
        | changes
    )


def comment(**changes) -> str:
    """The line of a smallest valid comment, with these fields changed."""
    times = {"created_utc": JULY + 100, "edited": False, "retrieved_on": JULY + 300}
    rest = {
        "body": "hi",
        "gilded": 0,
        "link_id": "t3_s1",
        "score": -3,
        "subreddit_id": "t5_1",
    }
    return _to_json_record(
        {"id": "c1", "author": "bo", "subreddit": "science"} | times | rest | changes
    )


def make_arrow_table(schema: TableSpec | str, rows: list) -> pa.Table:
    """Rows as tuples, or as dicts with null for what they lack. Times are given in epoch seconds."""
    types = (schema if isinstance(schema, TableSpec) else TableSpec("", schema)).types
    dicts = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]

    def column(name: str, sql_type: str) -> pa.Array:
        values = [row.get(name) for row in dicts]
        if sql_type == "timestamp":
            values = [None if value is None else int(value * 10**6) for value in values]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table({name: column(name, sql_type) for name, sql_type in types.items()})


def make_df(spark, schema: TableSpec | str, rows: list):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def enumerate_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_lines_df(spark, files: dict[str, list[str]]):
    return make_df(
        spark, "path string, line_no bigint, line string", enumerate_lines(files)
    )


def packed(content: bytes | list[str], window_log: int = 20) -> bytes:
    """One zstd frame that declares a window of this size."""
    data = (
        content
        if isinstance(content, bytes)
        else "".join(f"{line}\n" for line in content).encode()
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=window_log, write_checksum=True
    )
    packer = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return packer.compress(data) + packer.flush()


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """A table of a data folder, with times as epoch seconds."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    times = [field.name for field in table.schema if pa.types.is_timestamp(field.type)]
    rows = table.cast(
        pa.schema(
            (f.name, pa.int64() if f.name in times else f.type) for f in table.schema
        )
    ).to_pylist()
    return [
        row | {name: row[name] // 10**6 for name in times if row[name] is not None}
        for row in rows
    ]


@contextmanager
def session_setting(spark, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def large_input_paths(spark):
    """Take the code paths of huge, skewed inputs: nothing is broadcast, and three rows make a key hot."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with patch.multiple(skew, HOT_KEY_ROWS=3, _PROBE_SHARE=1.0):
            yield


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def _sort_for_comparison(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(result, *columns: str) -> list[tuple]:
    """The rows, or these columns of them, sorted with nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets; floats may differ in their last digits."""

    def same(left, right) -> bool:
        return (
            math.isclose(left, right, rel_tol=1e-12)
            if float is type(left) is type(right)
            else left == right
        )

    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(same, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches(result, expected: list[dict]) -> None:
    """The result's rows are these dicts, which may have further keys, and count as null in those that they lack."""
    assert_same_rows(
        result.collect(),
        ([row.get(name) for name in result.columns] for row in expected),
    )
