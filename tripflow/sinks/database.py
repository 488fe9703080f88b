"""Read and write relational database tables from the executors over JDBC.

Rows are always written to a staging table first. One short transaction then swaps or merges them into
the target, so a failed job leaves the target unchanged. The SQL targets PostgreSQL 15 and Apache Derby.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.keys import digest
from tripflow.session import is_local_session
from tripflow.workspace import new_scratch_path

URL_SETTING = "spark.tripflow.jdbc.url"
CHUNK_SIZE = 100_000

_STAGING_ATTEMPTS = 3


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _bound_sql(value: int | date | datetime) -> str:
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


def _create_keyed_table_sql(
    template_table: str, table: str, primary_key: Sequence[str]
) -> list[str]:
    """Return the DDL for an empty table with the schema of ``template_table`` and a primary key."""
    return [
        f"CREATE TABLE {table} AS SELECT * FROM {template_table} WITH NO DATA",
        *(
            f"ALTER TABLE {table} ALTER COLUMN {key} SET NOT NULL"
            for key in primary_key
        ),
        f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(primary_key)})",
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection ``properties`` such as the user, and a limit on parallel connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            result_set = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            )
            # getTables treats the name as a LIKE pattern, in which an underscore matches any character.
            return any(
                result_set.getString("TABLE_NAME") == stored_name
                for _ in iter(result_set.next, False)
            )

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        boundaries: Sequence[int | date] = (),
    ) -> DataFrame:
        """Read a table with one task per range of ``partition_column``, split at ``boundaries``."""
        predicates = None
        if partition_column and boundaries:
            column = _quote_identifier(partition_column)
            bounds = [_bound_sql(value) for value in sorted(set(boundaries))]
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *(
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ),
                f"{column} >= {bounds[-1]}",
            ]
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        chunk_size: int = CHUNK_SIZE,
        row_count: int | None = None,
        index_column: str | None = None,
    ) -> None:
        """Create or replace a table, inserting at most ``chunk_size`` rows per batch.

        Pass ``row_count``, if known, to avoid an extra scan. ``index_column`` is indexed to speed up range reads.
        """
        with self._staged(df, chunk_size, row_count=row_count) as staging:
            if index_column:
                self.execute(
                    f"CREATE INDEX index_{uuid.uuid4().hex[:16]} ON {staging} ({_quote_identifier(index_column)})"
                )
            if self.is_derby:
                rename_sql = f"RENAME TABLE {staging} TO {table}"
            else:
                rename_sql = f"ALTER TABLE {staging} RENAME TO {table}"
            self.execute(
                *([f"DROP TABLE {table}"] if self.has_table(table) else []), rename_sql
            )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        *,
        obsolete: DataFrame | None = None,
    ) -> None:
        """Upsert rows by their unique, non-null ``keys``, creating the table if it does not exist.

        Rows matching the keys in ``obsolete`` are deleted in the same transaction.
        Databases may ignore case or trailing spaces when comparing strings, so each string key is
        represented in the primary key by an added ``<key>_digest`` column.
        """
        column_types = dict(df.dtypes)
        digests = {
            f"{key}_digest": digest(key)
            for key in keys
            if column_types[key] == "string"
        }
        primary_key = [
            _quote_identifier(f"{key}_digest" if column_types[key] == "string" else key)
            for key in keys
        ]
        df = df.withColumns(digests)
        columns = [_quote_identifier(name) for name in df.columns]
        key_match = " AND ".join(f"{table}.{key} = batch.{key}" for key in primary_key)
        assignments = ", ".join(
            f"{name} = batch.{name}" for name in columns if name not in primary_key
        )
        digest_types = ", ".join(f"{name} VARCHAR(32)" for name in digests)
        with ExitStack() as stack:
            staging = stack.enter_context(self._staged(df, CHUNK_SIZE, digest_types))
            statements = (
                []
                if self.has_table(table)
                else _create_keyed_table_sql(staging, table, primary_key)
            )
            if obsolete is not None:
                obsolete_keys_df = obsolete.select(*keys).withColumns(digests)
                staged_deletes = stack.enter_context(
                    self._staged(obsolete_keys_df, CHUNK_SIZE, digest_types)
                )
                statements.append(
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staged_deletes} batch WHERE {key_match})"
                )
            statements.append(
                f"MERGE INTO {table} USING {staging} batch ON {key_match} "
                + (
                    f"WHEN MATCHED THEN UPDATE SET {assignments} "
                    if assignments
                    else ""
                )
                + f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
                + f"VALUES ({', '.join(f'batch.{name}' for name in columns)})"
            )
            self.execute(*statements)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def _staged(
        self,
        df: DataFrame,
        chunk_size: int,
        column_types: str = "",
        row_count: int | None = None,
    ) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit.

        If an executor is lost just after committing, the task retry writes duplicate rows. A row
        count check detects this, and the staging table is then reloaded.
        """
        staging = f"staging_{uuid.uuid4().hex[:16]}"
        writer = df.write.options(
            batchsize=chunk_size, numPartitions=self.max_connections
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        expected_count = df.count() if row_count is None else row_count
        try:
            for _ in range(_STAGING_ATTEMPTS):
                writer.jdbc(self.url, staging, "overwrite", dict(self.properties))
                if self._row_count(staging) == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"Could not stage exactly {expected_count} rows in {_STAGING_ATTEMPTS} attempts"
                )
            yield staging
        finally:
            if self.has_table(staging):
                self.execute(f"DROP TABLE {staging}")

    def _row_count(self, table: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT SUM(CAST(1 AS BIGINT)) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)


def range_boundaries(column: str, num_partitions: int) -> Column:
    """Return an aggregate of approximate quantiles to use as range boundaries in :meth:`Database.read`."""
    return F.percentile_approx(
        column,
        [index / num_partitions for index in range(1, num_partitions)] or [0.0],
        100,
    )


def default_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.tripflow.jdbc.url``, falling back to a new embedded one in local mode.

    An embedded database is visible only within its own JVM, so a cluster needs a URL that executors can reach.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if not is_local_session(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{scratch_uri.path}.log"
    )
    return Database(spark, f"jdbc:derby:{scratch_uri.path};create=true")
