"""Normalize nested JSON documents into a parent table and linked child tables, without a shuffle.

Nested objects are flattened into columns with ``__``-separated names, and every array becomes a table.
A value that is incompatible with its column's type goes to an extra column such as ``pages__v_string``,
so schema evolution is purely additive and stored rows never need to be migrated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.json_values import (
    LARGE_INTEGER_TYPE,
    variant_to_array,
    get_nested_value,
    get_typed_value,
)
from tripflow.functions.names import snake_case
from tripflow.operators.json_profile import JsonPath

DOCUMENT = "_document"
ROOT_ID = "_root_id"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LOAD_ID = "_load_id"
LIST_INDEX = "_list_index"
LIST_PATH = "_list_path"
BUCKET = "_bucket"
LINK_COLUMNS = (ROOT_ID, ROW_ID, PARENT_ID, LOAD_ID, LIST_INDEX, LIST_PATH, BUCKET)

# The order in which columns are created for a new field's types. The default stores integers and
# fractional numbers in one column; the bigint order stores integers separately to keep them exact.
DEFAULT_TYPE_PRECEDENCE = (
    "string",
    "double",
    "bigint",
    "boolean",
    "timestamp_ntz",
    LARGE_INTEGER_TYPE,
)
BIGINT_TYPE_PRECEDENCE = (
    "string",
    "bigint",
    "double",
    "boolean",
    "timestamp_ntz",
    LARGE_INTEGER_TYPE,
)

_COMPATIBLE_TYPES = {"double": "bigint", "string": "timestamp_ntz"}


class JsonColumn(NamedTuple):
    name: str
    keys: tuple[str, ...]
    type_name: str


@dataclass
class JsonTable:
    """Definition of the root table (empty path) or of a child table holding the elements of one array."""

    name: str
    path: JsonPath
    columns: list[JsonColumn] = field(default_factory=list)

    @classmethod
    def from_stored(cls, name: str, schema: StructType) -> JsonTable:
        """Rebuild a table definition from the column comments attached by :func:`normalize`."""
        paths = {
            f.name: tuple(json.loads(f.metadata["comment"]))
            for f in schema
            if "comment" in f.metadata
        }
        path = paths.pop(ROW_ID)
        return cls(
            name,
            path,
            [
                JsonColumn(n, keys, schema[n].dataType.simpleString())
                for n, keys in paths.items()
            ],
        )

    def hold(
        self, keys: tuple[str, ...], type_name: str, reserved_names: Collection[str]
    ) -> None:
        """Add a column for ``type_name`` values at ``keys``, unless a compatible one already exists."""
        field_columns = [column for column in self.columns if column.keys == keys]
        if any(
            type_name in (column.type_name, _COMPATIBLE_TYPES.get(column.type_name))
            for column in field_columns
        ):
            return
        base_name = (
            f"{field_columns[0].name}__v_{type_name.partition('(')[0]}"
            if field_columns
            else _flatten_name(keys) or "value"
        )
        used_names = {
            *reserved_names,
            *LINK_COLUMNS,
            *(column.name for column in self.columns),
        }
        self.columns.append(
            JsonColumn(_make_unique_name(base_name, used_names), keys, type_name)
        )

    def values(self, node: Column) -> list[Column]:
        """Return the table's column expressions for a row's JSON value. Each scalar maps to exactly one column."""
        expressions: dict[tuple, Column] = {}
        large_integer_keys = {
            column.keys
            for column in self.columns
            if column.type_name == LARGE_INTEGER_TYPE
        }
        for name, keys, type_name in self.columns:
            value = get_typed_value(get_nested_value(node, keys), type_name)
            if (
                narrower_value := expressions.get(
                    (keys, _COMPATIBLE_TYPES.get(type_name))
                )
            ) is not None:
                value = F.when(narrower_value.isNull(), value)
            if type_name == "double" and keys in large_integer_keys:
                value = F.when(
                    get_typed_value(
                        get_nested_value(node, keys), LARGE_INTEGER_TYPE
                    ).isNull(),
                    value,
                )
            expressions[keys, type_name] = value.alias(
                name, metadata={"comment": json.dumps(keys)}
            )
        return list(expressions.values())


class JsonSchema:
    """The table definitions for one document type, keyed by JSON path."""

    def __init__(self, root: str, existing_tables: Iterable[JsonTable] = ()) -> None:
        self.root = root
        self.tables = {(): JsonTable(root, ())} | {
            table.path: table for table in existing_tables
        }

    def extend(
        self,
        types_by_path: Mapping[JsonPath, Collection[str]],
        reserved_names: Collection[str] = (),
        type_precedence: tuple[str, ...] = DEFAULT_TYPE_PRECEDENCE,
    ) -> JsonSchema:
        """Add the tables and columns needed for the given paths and types. Existing ones never change."""
        for path in sorted(types_by_path, key=json.dumps):
            if "array" in types_by_path[path]:
                self._table((*path, None))
            table_path, keys = _split_at_last_list(path)
            table = self._table(table_path)
            for type_name in type_precedence:
                if type_name in types_by_path[path]:
                    table.hold(keys, type_name, () if table_path else reserved_names)
        return self

    def _table(self, path: JsonPath) -> JsonTable:
        if path not in self.tables:
            self._table(_split_at_last_list(path[:-1])[0])
            base_name = f"{self.root}__{_flatten_name(key for key in path if key is not None) or 'items'}"
            self.tables[path] = JsonTable(
                _make_unique_name(
                    base_name, {table.name for table in self.tables.values()}
                ),
                path,
            )
        return self.tables[path]


def normalize(documents_df: DataFrame, schema: JsonSchema) -> dict[JsonPath, DataFrame]:
    """Return one DataFrame per table in the schema, keyed by JSON path.

    ``documents_df`` must have a variant ``_document`` and a unique ``_root_id``; its other columns stay in
    the parent table. Every row gets a deterministic ``_row_id``. Child rows also get ``_parent_id``,
    ``_list_index`` and ``_list_path``, which holds the indices in all enclosing arrays, such as ``1.0``.
    """
    dfs_by_path = {(): documents_df.withColumn(ROW_ID, F.col(ROOT_ID))}
    for path in sorted(filter(None, schema.tables), key=len):
        parent_path, keys = _split_at_last_list(path[:-1])
        parent_index_cols = [LIST_PATH] if parent_path else []
        elements = F.posexplode(
            variant_to_array(get_nested_value(F.col(DOCUMENT), keys))
        ).alias(LIST_INDEX, DOCUMENT)
        dfs_by_path[path] = (
            dfs_by_path[parent_path]
            .select(
                ROOT_ID, F.col(ROW_ID).alias(PARENT_ID), *parent_index_cols, elements
            )
            .withColumn(LIST_PATH, F.concat_ws(".", *parent_index_cols, LIST_INDEX))
            .withColumn(
                ROW_ID,
                F.md5(
                    F.concat_ws(
                        "/", ROOT_ID, F.lit(schema.tables[path].name), LIST_PATH
                    )
                ),
            )
        )
    return {
        path: df.select(
            F.col(ROW_ID).alias(ROW_ID, metadata={"comment": json.dumps(path)}),
            *(name for name in df.columns if name not in (ROW_ID, DOCUMENT)),
            *schema.tables[path].values(F.col(DOCUMENT)),
        )
        for path, df in dfs_by_path.items()
    }


def _split_at_last_list(path: JsonPath) -> tuple[JsonPath, tuple[str, ...]]:
    """Split a value's path into the path of its table and the keys that locate it within a row."""
    split_index = max(
        (index + 1 for index, segment in enumerate(path) if segment is None), default=0
    )
    return path[:split_index], path[split_index:]


def _flatten_name(keys: Iterable[str]) -> str:
    return "__".join(re.sub("[^a-z0-9_]", "_", snake_case(key)) or "_" for key in keys)


def _make_unique_name(base_name: str, used_names: Collection[str]) -> str:
    """Add a numeric suffix if the name is in use. Keys differing only in case or punctuation would collide."""
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)
