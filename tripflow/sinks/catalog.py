"""Manage metadata-only catalog objects: namespaces, views and external tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow.functions.sql_text import sql_literal, schema_ddl
from tripflow.schemas import ColumnTypes
from tripflow.sources.filesystem import qualify_path


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default under the session's warehouse directory."""
    location_clause = (
        f" LOCATION {sql_literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{location_clause}")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the unqualified names of the tables and permanent views in a namespace."""
    rows = spark.sql(f"SHOW TABLES IN {namespace}").collect()
    return [row.tableName for row in rows if not row.isTemporary]


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for a table or view, such as its type, location and properties."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. It is not materialized, so it reflects changes to its source tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: ColumnTypes | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register existing Parquet files as an external table. Dropping the table does not delete the files.

    If ``columns`` is omitted, the schema and partitioning are inferred from the files.
    """
    if spark.catalog.tableExists(name):
        if describe_table(spark, name)["type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    schema_clause = f"({schema_ddl(columns)})" if columns else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    location_literal = sql_literal(qualify_path(spark, location))
    spark.sql(
        f"CREATE TABLE {name} {schema_clause} USING parquet {partition_clause} LOCATION {location_literal}"
    )
    if describe_table(spark, name).get("partition_columns"):
        spark.catalog.recoverPartitions(name)
