"""Store schemaless JSON documents as parent and child tables, with schema evolution across loads."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.sql_text import identifier, sql_literal
from tripflow.operators.frames import cached, create_literal_df, union_all
from tripflow.operators.json_profile import JsonPath, find_paths
from tripflow.operators.json_tables import (
    BUCKET,
    DOCUMENT,
    LIST_PATH,
    LOAD_ID,
    ROOT_ID,
    ROW_ID,
    DEFAULT_TYPE_PRECEDENCE,
    JsonSchema,
    JsonTable,
    normalize,
)
from tripflow.operators.lookups import broadcast_if_small, is_small, semi_join
from tripflow.session import run_concurrently
from tripflow.sinks.catalog import create_namespace, list_tables
from tripflow.sinks.layout import Layout, Partition
from tripflow.sinks.tables import Table
from tripflow.workspace import scratch_space

_LOAD_LAYOUT = Layout(partition_by=(LOAD_ID, BUCKET))

_VALUE_COLUMNS = dict.fromkeys(
    [ROOT_ID, "table_name", "list_path", "column_name", "value_text"], "string"
)


@dataclass(frozen=True)
class DocumentTables:
    """The table ``root`` and its child tables ``root__*`` in a namespace, partitioned by load.

    Documents come as for :func:`~tripflow.operators.json_tables.normalize`. The fields in
    ``declared`` always get a column of the declared type, whatever the documents hold. A load is
    divided into hash buckets of about ``bucket_documents``, and a merge rewrites only the buckets it touches.
    """

    spark: SparkSession
    namespace: str
    root: str
    declared: Mapping[JsonPath, Collection[str]] = field(default_factory=dict)
    type_order: tuple[str, ...] = DEFAULT_TYPE_PRECEDENCE
    bucket_documents: int = 250_000

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.namespace}.{name}", _LOAD_LAYOUT)

    @property
    def parent(self) -> Table:
        return self.table(self.root)

    def stored(self) -> list[JsonTable]:
        """Return the document tables in the catalog, ignoring unrelated tables with a matching name."""
        names = [
            name
            for name in list_tables(self.spark, self.namespace)
            if f"{name}__".startswith(f"{self.root}__")
        ]
        schemas = {name: self.table(name).read().schema for name in names}
        return [
            JsonTable.from_stored(name, schema)
            for name, schema in schemas.items()
            if ROW_ID in schema.names
        ]

    def replace(self, documents: DataFrame) -> None:
        """Run a full refresh, dropping child tables that are no longer needed."""
        create_namespace(self.spark, self.namespace)
        existing_names = {table.name for table in self.stored()}
        schema = JsonSchema(self.root)
        self._write(documents, schema, 0, Table.replace)
        for name in existing_names - {table.name for table in schema.tables.values()}:
            self.table(name).drop()

    def append(self, documents: DataFrame, load_id: int) -> None:
        """Append documents without modifying other loads. Reusing a ``load_id`` overwrites that load."""

        def write_load(table: Table, df: DataFrame, *, shuffle: bool) -> None:
            if table.exists():
                table.add_columns_of(df)
                load_partitions = [
                    partition
                    for partition in table.partitions()
                    if partition[0] == str(load_id)
                ]
                table.overwrite_partitions(
                    table.fit(df), load_partitions, shuffle=shuffle
                )
            else:
                table.replace(df, shuffle=shuffle)

        create_namespace(self.spark, self.namespace)
        self._write(
            documents, JsonSchema(self.root, self.stored()), load_id, write_load
        )

    def merge(self, documents: DataFrame, load_id: int) -> None:
        """Upsert documents by ``_root_id``, replacing matching documents and all their child rows.

        A parent row is written before its children and deleted after them, so even after an interrupted run
        the parent table alone identifies the loads that still contain a stale version.
        """
        self.append(documents, load_id)
        parent_df = self.parent.read().select(ROOT_ID, LOAD_ID, BUCKET)
        is_new = F.col(LOAD_ID) == load_id
        with scratch_space(self.spark) as scratch:
            stale_df = scratch.store(
                semi_join(
                    parent_df.filter(~is_new), parent_df.filter(is_new), [ROOT_ID]
                )
            )
            if buckets := _LOAD_LAYOUT.partitions_of(stale_df):
                children = [
                    self.table(table.name) for table in self.stored() if table.path
                ]
                run_concurrently(
                    self.spark,
                    [
                        partial(_delete_documents, child, stale_df, buckets)
                        for child in children
                    ],
                )
                _delete_documents(self.parent, stale_df, buckets)

    def child_values(self) -> DataFrame:
        """Unpivot the child tables' non-null scalars into strings, labeled with their original JSON names."""
        value_dfs = [create_literal_df(self.spark, [], _VALUE_COLUMNS)]
        for table in self.stored():
            if table.path and table.columns:
                name = "__".join(
                    [self.root, *(key for key in table.path if key is not None)]
                )
                stack_args = [
                    f"{sql_literal('__'.join(keys) if keys else 'value')}, cast({identifier(column)} AS string)"
                    for column, keys, _ in table.columns
                ]
                stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
                unpivoted_df = (
                    self.table(table.name)
                    .read()
                    .selectExpr(ROOT_ID, sql_literal(name), LIST_PATH, stack_expr)
                )
                value_dfs.append(unpivoted_df.toDF(*_VALUE_COLUMNS))
        return union_all(value_dfs).filter("value_text IS NOT NULL")

    def catalogue(self) -> DataFrame:
        """Return the JSON path, type, row count and non-null count of each stored column."""
        return union_all(self._describe(table) for table in self.stored())

    def _describe(self, table: JsonTable) -> DataFrame:
        entries = [
            f"""struct({sql_literal(table.name)} AS table_name, {sql_literal(name)} AS column_name,
                       {sql_literal(_json_path((*table.path, *keys)))} AS json_path, {sql_literal(type_name)} AS column_type,
                       count(*) AS row_count, count({identifier(name)}) AS filled_values)"""
            for name, keys, type_name in [(ROW_ID, (), "string"), *table.columns]
        ]
        stats_df = (
            self.table(table.name)
            .read()
            .selectExpr(f"array({', '.join(entries)}) AS entries")
        )
        return stats_df.select(F.inline("entries"))

    def _write(
        self,
        documents: DataFrame,
        schema: JsonSchema,
        load_id: int,
        write: Callable[..., object],
    ) -> None:
        with cached(documents):
            for paths in (self.declared, find_paths(documents, DOCUMENT)):
                schema.extend(paths, documents.columns, self.type_order)
            num_buckets = max(1, math.ceil(documents.count() / self.bucket_documents))
            partition_exprs = {
                LOAD_ID: F.lit(load_id).cast("bigint"),
                BUCKET: F.pmod(F.xxhash64(ROOT_ID), F.lit(num_buckets)),
            }
            write_actions = {
                path: partial(
                    write,
                    self.table(schema.tables[path].name),
                    df.withColumns(partition_exprs),
                    shuffle=num_buckets > 1,
                )
                for path, df in normalize(documents, schema).items()
            }
            write_actions.pop(())()
            run_concurrently(self.spark, write_actions.values())


def _delete_documents(
    table: Table, documents: DataFrame, buckets: Collection[Partition]
) -> None:
    """Delete documents by rewriting the affected buckets. A broadcast join avoids shuffling the remaining rows."""
    ids_df = documents.select(ROOT_ID)
    if affected := _LOAD_LAYOUT.partitions_of(
        table.read(buckets).join(broadcast_if_small(ids_df), ROOT_ID, "left_semi")
    ):
        remaining_df = table.read(affected).join(
            broadcast_if_small(ids_df), ROOT_ID, "left_anti"
        )
        table.rewrite_partitions(remaining_df, affected, shuffle=not is_small(ids_df))


def _json_path(path: JsonPath) -> str:
    return "$" + "".join(
        "[*]" if segment is None else f".{segment}" for segment in path
    )
