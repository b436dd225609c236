"""SQL dialects for the supported databases: column types, conflict handling and size queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import NUL
from threadmill.layouts import TableSpec


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def format_column_list(names: Iterable[str], alias: str = "") -> str:
    return ", ".join(
        f"{alias}.{quote_identifier(name)}" if alias else quote_identifier(name)
        for name in names
    )


class Dialect(ABC):
    """Database-specific SQL generation. Statements operate on whole staging tables, never row by row."""

    jdbc_class: str
    column_types: dict[str, str]
    key_text_type: str
    longest_key_bytes: int
    earliest_seconds: int | None = None

    def column_type(self, layout: TableSpec, name: str) -> str:
        sql_type = layout.types[name]
        return (
            self.key_text_type
            if name in layout.key and sql_type == "string"
            else self.column_types[sql_type]
        )

    def key_bytes(self, name: str) -> Column:
        """Return a string's byte size in the primary key index, to be checked against ``longest_key_bytes``."""
        return F.octet_length(name)

    def comparable(self, column: str) -> str:
        """Return a SQL expression for exact comparison of a non-key string column."""
        return column

    def type_name(self, raw_type: str) -> str:
        """Normalize a type returned by ``columns_query`` to its DDL form."""
        return raw_type

    def to_database(self, df: DataFrame, layout: TableSpec) -> DataFrame:
        """Convert rows of this layout to their database representation."""
        return df

    def from_database(self, df: DataFrame, layout: TableSpec) -> DataFrame:
        """Reverse the conversion applied by ``to_database``."""
        return df

    @abstractmethod
    def insert_new(self, layout: TableSpec, staging: str) -> str:
        """Build a statement that inserts the staged rows whose key is not in the target table."""

    @abstractmethod
    def upsert(self, layout: TableSpec, staging: str) -> str:
        """Build a statement that upserts the staged rows."""

    @abstractmethod
    def look_up(self, layout: TableSpec, staging: str) -> str:
        """Build a query for the target row matching each staged key, along with that key's ``row_no``."""

    @abstractmethod
    def sample_query(self, table: str, column: str, fraction: float) -> str:
        """Build a query that samples approximately ``fraction`` of a column's non-null values."""

    @abstractmethod
    def size_query(self, table: str) -> str:
        """Build a single-row query for the table's row count and size in bytes."""

    @abstractmethod
    def columns_query(self, table: str) -> str:
        """Build a query for each column's name and native database type."""


class PostgreSQL(Dialect):
    jdbc_class = "org.postgresql.Driver"
    column_types = {
        "string": "text",
        "boolean": "boolean",
        "int": "integer",
        "bigint": "bigint",
        "timestamp": "timestamp with time zone",
    }
    key_text_type = "text"
    # One third of an 8 KB index page, minus headers.
    longest_key_bytes = 2_692
    # 4713 BC, the earliest timestamp PostgreSQL supports.
    earliest_seconds = -210863520000

    def insert_new(self, layout: TableSpec, staging: str) -> str:
        return f"{build_insert_sql(layout, staging)} ON CONFLICT ({format_column_list(layout.key)}) DO NOTHING"

    def upsert(self, layout: TableSpec, staging: str) -> str:
        set_clause = ", ".join(
            f"{quote_identifier(name)} = EXCLUDED.{quote_identifier(name)}"
            for name in layout.updatable
        )
        return f"{build_insert_sql(layout, staging)} ON CONFLICT ({format_column_list(layout.key)}) DO UPDATE SET {set_clause}"

    def look_up(self, layout: TableSpec, staging: str) -> str:
        from_clause = f"{quote_identifier(staging)} s JOIN {quote_identifier(layout.name)} t ON {_build_key_condition(layout)}"
        return f"""SELECT {format_column_list(layout.columns, "t")}, s."row_no" FROM {from_clause}"""

    def sample_query(self, table: str, column: str, fraction: float) -> str:
        from_clause = (
            f"{quote_identifier(table)} TABLESAMPLE SYSTEM ({100 * fraction:.12f})"
        )
        return f"SELECT {quote_identifier(column)} FROM {from_clause} WHERE {quote_identifier(column)} IS NOT NULL"

    def size_query(self, table: str) -> str:
        relation = f"{quote_literal(quote_identifier(table))}::regclass"
        return f"SELECT pg_stat_get_live_tuples({relation}), pg_total_relation_size({relation})"

    def columns_query(self, table: str) -> str:
        return (
            "SELECT attname, format_type(atttypid, atttypmod) FROM pg_attribute"
            f" WHERE attrelid = {quote_literal(quote_identifier(table))}::regclass AND attnum > 0 AND NOT attisdropped"
        )


class Derby(Dialect):
    """Dialect for Apache Derby, the database bundled with Spark.

    Derby timestamps end at the year 9999, so they are stored as epoch microseconds instead. Derby
    also ignores trailing spaces when comparing strings, so keys that end in a space are suffixed
    with U+0000, which never occurs in the strings written to this sink.
    """

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    column_types = {
        "string": "CLOB",
        "boolean": "BOOLEAN",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "timestamp": "BIGINT",
    }
    key_text_type = "VARCHAR(32672)"
    # Half of a 32 KB index page, minus headers.
    longest_key_bytes = 16_000

    def key_bytes(self, name: str) -> Column:
        """Return the key size in bytes. Derby uses six bytes for each character above U+FFFF."""
        return F.octet_length(name) + 2 * F.regexp_count(
            name, F.lit(r"[\x{10000}-\x{10FFFF}]")
        )

    def comparable(self, column: str) -> str:
        return f"CAST({column} || '.' AS {self.key_text_type})"

    def type_name(self, raw_type: str) -> str:
        return raw_type.removesuffix(" NOT NULL").replace("CLOB(2147483647)", "CLOB")

    def columns_query(self, table: str) -> str:
        return (
            "SELECT c.columnname, c.columndatatype FROM sys.syscolumns c, sys.systables t, sys.sysschemas s"
            " WHERE c.referenceid = t.tableid AND t.schemaid = s.schemaid"
            f" AND s.schemaname = CURRENT SCHEMA AND t.tablename = {quote_literal(table)}"
        )

    def to_database(self, df: DataFrame, layout: TableSpec) -> DataFrame:
        encoded_keys = {
            name: F.regexp_replace(name, r" \z", f" {NUL}")
            for name in self._text_keys(layout)
        }
        return df.withColumns(
            encoded_keys
            | {name: F.unix_micros(name) for name in layout.of_type("timestamp")}
        )

    def from_database(self, df: DataFrame, layout: TableSpec) -> DataFrame:
        decoded_keys = {
            name: F.replace(name, F.lit(NUL)) for name in self._text_keys(layout)
        }
        return df.withColumns(
            decoded_keys
            | {name: F.timestamp_micros(name) for name in layout.of_type("timestamp")}
        )

    def insert_new(self, layout: TableSpec, staging: str) -> str:
        key_exists_sql = f"SELECT 1 FROM {quote_identifier(layout.name)} t WHERE {_build_key_condition(layout)}"
        return (
            f"{build_insert_sql(layout, staging)} WHERE NOT EXISTS ({key_exists_sql})"
        )

    def upsert(self, layout: TableSpec, staging: str) -> str:
        set_clause = ", ".join(
            f"{quote_identifier(name)} = s.{quote_identifier(name)}"
            for name in layout.updatable
        )
        return (
            f"MERGE INTO {quote_identifier(layout.name)} t USING {quote_identifier(staging)} s ON {_build_key_condition(layout)}"
            f" WHEN MATCHED THEN UPDATE SET {set_clause}"
            f" WHEN NOT MATCHED THEN INSERT ({format_column_list(layout.columns)})"
            f" VALUES ({format_column_list(layout.columns, 's')})"
        )

    def look_up(self, layout: TableSpec, staging: str) -> str:
        """Build the query with optimizer hints that force index lookups, as Derby has no statistics for a new table."""
        return (
            f"""SELECT {format_column_list(layout.columns, "t")}, s."row_no" FROM --DERBY-PROPERTIES joinOrder=FIXED\n"""
            f"{quote_identifier(staging)} s, {quote_identifier(layout.name)} t --DERBY-PROPERTIES joinStrategy=NESTEDLOOP\n"
            f"WHERE {_build_key_condition(layout)}"
        )

    def sample_query(self, table: str, column: str, fraction: float) -> str:
        non_null_sql = f"SELECT {quote_identifier(column)} FROM {quote_identifier(table)} WHERE {quote_identifier(column)} IS NOT NULL"
        return f"{non_null_sql} AND RANDOM() < {fraction:.12f}"

    def size_query(self, table: str) -> str:
        size_sql = f"SELECT SUM(numallocatedpages * pagesize) FROM TABLE (SYSCS_DIAG.SPACE_TABLE({quote_literal(table)})) p"
        return (
            f"VALUES ((SELECT COUNT(*) FROM {quote_identifier(table)}), ({size_sql}))"
        )

    @staticmethod
    def _text_keys(layout: TableSpec) -> list[str]:
        return [name for name in layout.key if layout.types[name] == "string"]


def _build_key_condition(layout: TableSpec) -> str:
    return " AND ".join(
        f"t.{quote_identifier(name)} = s.{quote_identifier(name)}"
        for name in layout.key
    )


def build_insert_sql(layout: TableSpec, staging: str) -> str:
    """Build a statement that inserts all staged rows. The staging table is aliased as ``s``."""
    columns = format_column_list(layout.columns)
    return f"INSERT INTO {quote_identifier(layout.name)} ({columns}) SELECT {columns} FROM {quote_identifier(staging)} s"


def get_dialect(url: str) -> Dialect:
    for prefix, dialect_cls in (
        ("jdbc:postgresql:", PostgreSQL),
        ("jdbc:derby:", Derby),
    ):
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError("the database URL must start with jdbc:postgresql: or jdbc:derby:")
