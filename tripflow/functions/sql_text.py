"""Quoting helpers for the SQL strings used in views, table definitions and schemas."""

from __future__ import annotations

from tripflow.schemas import ColumnTypes


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str | None) -> str:
    """Quote a string as a SQL literal; ``None`` becomes NULL."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def schema_ddl(columns: ColumnTypes) -> str:
    """Build a DDL schema string for Spark readers, such as ```id` bigint, `name` string``."""
    return ", ".join(
        f"{identifier(name)} {type_name}" for name, type_name in columns.items()
    )
