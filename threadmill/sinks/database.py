"""JDBC sink for target tables in a relational database.

Executors write each batch to a staging table in parallel. A single set-based statement then applies
it in a transaction, so a retried task or an interrupted job never leaves a partially applied batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import NUL
from threadmill.layouts import (
    COMMENTS,
    LINE_CHECKPOINTS,
    LINEAGE_COLUMNS,
    SUBMISSIONS,
    SUMMARY,
    TableSpec,
)
from threadmill.operators.audit import GIB, SchemaDifference, differences
from threadmill.operators.decode import OUT_OF_RANGE, violations_where
from threadmill.sinks.dialects import (
    format_column_list,
    get_dialect,
    build_insert_sql,
    quote_literal,
    quote_identifier,
)
from threadmill.workspace import ScratchSpace

NUL_CHARACTER = "nul_character"
KEY_TOO_LONG = "key_too_long"

SETTINGS_PREFIX = "spark.threadmill.database."

_ROWS_PER_CONNECTION = 5000
_SAMPLES_PER_CONNECTION = 32


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings, including the connection limit for each table read or write.

    ``table_names`` optionally maps ``submissions``, ``comments`` or ``summary`` to custom table names.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8
    table_names: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := self.table_names.keys() - {
            SUBMISSIONS.name,
            COMMENTS.name,
            SUMMARY.name,
        }:
            raise ValueError(f"there is no table {min(unknown_tables)!r} to rename")

    @classmethod
    def from_session(cls, spark: SparkSession) -> DatabaseSettings | None:
        """Load settings from ``spark.threadmill.database.*``, or return None if ``url`` is not set."""
        url, user, password, max_connections = (
            spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password", "max_connections")
        )
        return (
            cls(url, user, password, int(max_connections or cls.max_connections))
            if url
            else None
        )


class Database:
    """Executes SQL statements and provides tables with the same interface as Parquet tables."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self.dialect = get_dialect(settings.url)
        properties = {
            "user": settings.user,
            "password": settings.password,
            "driver": self.dialect.jdbc_class,
        }
        self.properties = {
            name: value for name, value in properties.items() if value is not None
        }

    def table(self, layout: TableSpec) -> DatabaseTable:
        return DatabaseTable(
            self,
            replace(
                layout, name=self.settings.table_names.get(layout.name, layout.name)
            ),
        )

    def unfit_values(self, layout: TableSpec) -> Column:
        """Return a column of violations for values in this layout that the database would reject."""
        has_nul = {name: F.col(name).contains(NUL) for name in layout.of_type("string")}
        max_bytes = self.dialect.longest_key_bytes
        min_seconds = self.dialect.earliest_seconds
        too_long = {
            name: ~has_nul[name] & (self.dialect.key_bytes(name) > max_bytes)
            for name in layout.key
        }
        too_early = {
            name: F.unix_seconds(name) < min_seconds
            for name in layout.of_type("timestamp")
            if min_seconds
        }
        return F.concat(
            violations_where(has_nul, NUL_CHARACTER),
            violations_where(too_long, KEY_TOO_LONG),
            violations_where(too_early, OUT_OF_RANGE),
        )

    def execute(self, *statements: str) -> int:
        """Execute statements in one transaction and return the number of rows affected by the last one."""
        with self._transaction() as connection:
            return [
                connection.createStatement().executeLargeUpdate(statement)
                for statement in statements
            ][-1]

    def fetch(self, query: str) -> list[list[str]]:
        """Run a query and return its rows as lists of strings. Intended for small result sets."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                [result_set.getString(index) for index in column_indexes]
                for _ in iter(result_set.next, False)
            ]

    def count(self, table: str) -> int:
        return int(self.fetch(f"SELECT COUNT(*) FROM {quote_identifier(table)}")[0][0])

    def has_table(self, name: str) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark.sparkContext._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self.settings.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the Spark session.

    If none is configured, a local session falls back to an in-memory database that is dropped when the
    ``with`` block exits. Executors in other processes cannot reach it, so a cluster must configure one.
    """
    if settings := DatabaseSettings.from_session(spark):
        yield Database(spark, settings)
        return
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    java = spark.sparkContext._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:threadmill_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, DatabaseSettings(url))
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


class DatabaseTable:
    """A table in a ``Database``, with ``layout.key`` as its primary key."""

    def __init__(self, database: Database, layout: TableSpec):
        self.layout = layout
        self._database = database
        self._dialect = database.dialect

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._database.has_table(self.layout.name):
            self._create(
                [f"PRIMARY KEY ({format_column_list(self.layout.key)})"]
                if self.layout.key
                else []
            )

    def read(self) -> DataFrame:
        """Read the table with its declared schema, using parallel connections for large tables."""
        return self._scan(
            quote_identifier(self.layout.name), self.layout, self._ranges()
        )

    def read_near(
        self,
        rows: DataFrame,
        columns: Sequence[str] = (),
        scratch: ScratchSpace | None = None,
    ) -> DataFrame:
        """Read the stored rows whose key appears in ``rows``. If given, ``columns`` must include the key.

        The keys are staged and looked up in the database index, so the cost scales with the batch size,
        not the table size. Unlike key-range filtering, this is correct under any collation. The result is
        materialized in ``scratch``, or with the job results by default. A table without a key is read in full.
        """
        if not self.layout.key:
            return self.read().select(*columns or "*")
        projection = self.layout.only(columns or self.layout.columns)
        key_table = DatabaseTable(self._database, self.layout.only(self.layout.key))
        with key_table._staged(rows.select(*self.layout.key).distinct()) as staging:
            n_partitions = self._connections(self._database.count(staging))
            predicates = [
                f'MOD("row_no", {n_partitions}) = {partition_id}'
                for partition_id in range(n_partitions)
            ]
            matched_df = self._scan(
                f"({self._dialect.look_up(projection, staging)}) looked_up",
                projection,
                predicates,
            )
            return (scratch or ScratchSpace.for_result(self._database.spark)).save(
                matched_df
            )

    def append(self, rows: DataFrame) -> int:
        """Append all rows. If they have lineage columns, update the line checkpoints in the same transaction."""
        with self._staged(rows) as staging:
            if not set(LINEAGE_COLUMNS) <= set(rows.columns):
                return self._database.execute(build_insert_sql(self.layout, staging))
            checkpoints = self._line_marks()
            with checkpoints._staged(
                rows.groupBy("path").agg(F.max("line_no").alias("last_line_no"))
            ) as checkpoint_staging:
                checkpoint_sql = self._dialect.upsert(
                    checkpoints.layout, checkpoint_staging
                )
                return self._database.execute(
                    checkpoint_sql, build_insert_sql(self.layout, staging)
                )

    def insert_new(self, rows: DataFrame) -> int:
        """Insert rows whose key does not exist yet and return the inserted count. Input keys must be unique."""
        with self._staged(rows) as staging:
            return self._database.execute(
                self._dialect.insert_new(self.layout, staging)
            )

    def upsert(self, rows: DataFrame) -> int:
        """Upsert rows by key and return the affected row count. Input keys must be unique."""
        with self._staged(rows) as staging:
            return self._database.execute(self._dialect.upsert(self.layout, staging))

    def overwrite(self, column: str, text: str, rows: DataFrame) -> int:
        """Set ``column`` to ``text`` for every ``id`` in ``rows``, leaving null and empty values unchanged."""
        id_table = DatabaseTable(self._database, self.layout.only(["id"]))
        target_id, source_id = (f'{alias}."id"' for alias in "ts")
        if not self.layout.key:
            target_id, source_id = map(self._dialect.comparable, (target_id, source_id))
        with id_table._staged(rows) as staging:
            return self._database.execute(
                f"UPDATE {quote_identifier(self.layout.name)} t SET {quote_identifier(column)} = {quote_literal(text)}"
                f" WHERE LENGTH({quote_identifier(column)}) > 0 AND {target_id} IN (SELECT {source_id} FROM {quote_identifier(staging)} s)"
            )

    def last_lines(self, _lines: DataFrame | None = None) -> DataFrame:
        """Return the ``last_line_no`` appended for each ``path``."""
        return self._line_marks().read()

    def differences(self) -> list[SchemaDifference]:
        """Return the differences between the actual and declared schemas, using native database type names."""
        columns = self._database.fetch(self._dialect.columns_query(self.layout.name))
        expected_types = {
            name: self._dialect.column_type(self.layout, name)
            for name in self.layout.columns
        }
        return differences(
            {name: self._dialect.type_name(raw_type) for name, raw_type in columns},
            expected_types,
        )

    def stats(self) -> Row:
        """Return ``row_count``, ``n_bytes`` and ``gib``, using the database's row estimate if it maintains one."""
        row_count, n_bytes = map(
            int, self._database.fetch(self._dialect.size_query(self.layout.name))[0]
        )
        return Row(row_count=row_count, n_bytes=n_bytes, gib=round(n_bytes / GIB, 3))

    def _create(self, extra_ddl: list[str]) -> None:
        column_ddl = [
            f"{quote_identifier(name)} {self._dialect.column_type(self.layout, name)}"
            for name in self.layout.columns
        ]
        self._database.execute(
            f"CREATE TABLE {quote_identifier(self.layout.name)} ({', '.join(column_ddl + extra_ddl)})"
        )

    def _line_marks(self) -> DatabaseTable:
        checkpoints = self._database.table(
            replace(
                LINE_CHECKPOINTS, name=f"{self.layout.name}_{LINE_CHECKPOINTS.name}"
            )
        )
        checkpoints.create()
        return checkpoints

    def _connections(self, n_rows: int) -> int:
        return min(
            self._database.settings.max_connections, n_rows // _ROWS_PER_CONNECTION + 1
        )

    def _scan(self, source: str, layout: TableSpec, predicates: list[str]) -> DataFrame:
        database = self._database
        # Disable predicate pushdown because the database may compare strings differently from Spark.
        options = database.properties | {
            "fetchsize": "1000",
            "pushDownPredicate": "false",
        }
        df = database.spark.read.jdbc(
            database.settings.url, source, predicates=predicates, properties=options
        )
        return self._dialect.from_database(df, layout).select(*layout.columns)

    def _ranges(self) -> list[str]:
        """Build predicates that split the table into roughly equal ranges by key, or by timestamp if it has no key.

        Partition boundaries come from a small sample, sorted by the database using its own collation.
        """
        name = (*self.layout.key, *self.layout.of_type("timestamp"))[0]
        column, n_rows, sample = quote_identifier(name), self.stats().row_count, []
        if (n_partitions := self._connections(n_rows)) > 1:
            sample_size = n_partitions * _SAMPLES_PER_CONNECTION
            sample_sql = self._dialect.sample_query(
                self.layout.name, name, min(sample_size / n_rows, 1)
            )
            limited_sql = f"{sample_sql} FETCH FIRST {16 * sample_size} ROWS ONLY"
            sample = self._database.fetch(
                f"SELECT {column} FROM ({limited_sql}) drawn ORDER BY {column}"
            )
        if not sample:
            return ["1 = 1"]
        split_points = [
            sample[len(sample) * i // n_partitions] for i in range(1, n_partitions)
        ]
        is_numeric = self._dialect.column_type(self.layout, name).upper() == "BIGINT"
        bounds = [
            value if is_numeric else quote_literal(value) for (value,) in split_points
        ]
        inner_predicates = [
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write the rows to a new staging table, yield its name, and drop it on exit.

        Each task attempt generates a new ``copy_id`` per row; Spark's ``uuid`` would repeat its values on retry.
        An identity column would make all writers share one sequence, which fails under lock contention in Derby.
        """
        database = self._database
        name = f"staging_{uuid.uuid4().hex}"
        staging_table = database.table(
            replace(self.layout, name=name, ddl=f"{self.layout.ddl}, row_no bigint")
        )
        staging_table._create(['"copy_id" VARCHAR(36) NOT NULL'])
        try:
            with ScratchSpace(database.spark) as scratch:
                encoded_df = self._dialect.to_database(
                    rows.select(*self.layout.columns), self.layout
                )
                numbered_df = encoded_df.withColumn(
                    "row_no", F.monotonically_increasing_id()
                )
                materialized_df, metrics = scratch.save_measured(
                    numbered_df, rows=F.count("*")
                )
                partitioned_df = materialized_df.repartition(
                    self._connections(metrics["rows"]), "row_no"
                )
                staging_df = partitioned_df.withColumn(
                    "copy_id", F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
                )
                staging_df.write.jdbc(
                    database.settings.url,
                    quote_identifier(name),
                    "append",
                    database.properties,
                )
            staging_table._drop_retried_copies(metrics["rows"])
            yield name
        finally:
            database.execute(f"DROP TABLE {quote_identifier(name)}")

    def _drop_retried_copies(self, expected_rows: int) -> None:
        """Deduplicate staged rows. A task lost after committing is retried and writes its rows again."""
        table = quote_identifier(self.layout.name)
        if self._database.count(self.layout.name) > expected_rows:
            retained_ids_sql = f'SELECT MIN("copy_id") FROM {table} GROUP BY "row_no"'
            self._database.execute(
                f'DELETE FROM {table} WHERE "copy_id" NOT IN ({retained_ids_sql})'
            )
