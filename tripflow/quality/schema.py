"""Validate a DataFrame against its declared schema before writing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.operators.conform import get_column_types
from tripflow.schemas import ColumnTypes


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types differ from the declared schema."""


class ColumnComparison(NamedTuple):
    column_name: str
    declared_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        if self.actual_type is None:
            return "missing"
        if self.declared_type is None:
            return "unexpected"
        return "ok" if self.declared_type == self.actual_type else "wrong_type"


def compare_schema(
    df: DataFrame, declared_schema: ColumnTypes
) -> list[ColumnComparison]:
    """Return one comparison per declared or actual column, ignoring case, column order and nullability."""
    expected = {name.lower(): type_name for name, type_name in declared_schema.items()}
    actual = get_column_types(df)
    return [
        ColumnComparison(name, expected.get(name), actual.get(name))
        for name in expected | actual
    ]


def enforce_schema(df: DataFrame, declared_schema: ColumnTypes) -> DataFrame:
    """Return ``df`` with its columns in declared order, or raise an error listing every mismatch."""
    mismatches = [
        f"{result.column_name} is {result.status} (declared {result.declared_type}, found {result.actual_type})"
        for result in compare_schema(df, declared_schema)
        if result.status != "ok"
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*declared_schema)
