"""Conform DataFrames to a declared schema. Columns are matched by name, regardless of case or position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.functions.casts import FLOATING_TYPES, cast_sql, common_type
from tripflow.functions.sql_text import identifier
from tripflow.operators.frames import union_all
from tripflow.schemas import ColumnTypes


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return a mapping from lowercase column name to data type."""
    return {name.lower(): type_name for name, type_name in df.dtypes}


def conform_column_sql(
    source_schema: ColumnTypes, name: str, target_type: str, *, strict: bool = False
) -> str:
    """Return SQL that casts column ``name`` to ``target_type``, or a typed null if it is not in ``source_schema``."""
    if name.lower() not in source_schema:
        return f"cast(NULL AS {target_type})"
    return cast_sql(
        identifier(name), source_schema[name.lower()], target_type, strict=strict
    )


def conform_to_schema(
    df: DataFrame, target_schema: ColumnTypes, *, strict: bool = False
) -> DataFrame:
    """Select and cast the columns of ``target_schema``, filling missing ones with null and dropping extra ones."""
    source_schema = get_column_types(df)
    return df.selectExpr(
        *(
            f"{conform_column_sql(source_schema, name, target_type, strict=strict)} AS {identifier(name)}"
            for name, target_type in target_schema.items()
        )
    )


def conform_types(df: DataFrame, target_schema: ColumnTypes) -> DataFrame:
    """Select and cast the input columns declared in ``target_schema``, in input order, replacing NaN with null.

    A value that does not fit its target type, such as 1.5 in an integer column, fails the job.
    """
    expressions = []
    for name, source_type in get_column_types(df).items():
        if name in target_schema:
            cast_expr = cast_sql(
                identifier(name), source_type, target_schema[name], strict=True
            )
            if target_schema[name] in FLOATING_TYPES:
                cast_expr = f"nanvl({cast_expr}, NULL)"
            expressions.append(f"{cast_expr} AS {identifier(name)}")
    if not expressions:
        raise ValueError(
            f"The input has none of the declared columns, only {df.columns}"
        )
    return df.selectExpr(*expressions)


def merge_schemas(schemas: Sequence[ColumnTypes]) -> dict[str, str]:
    """Return the union of all columns in order of first appearance, each widened to a common type."""
    names = dict.fromkeys(name for schema in schemas for name in schema)
    return {
        name: common_type(schema[name] for schema in schemas if name in schema)
        for name in names
    }


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with schema drift: missing columns or differences in column order, case or type."""
    merged_schema = merge_schemas([get_column_types(df) for df in dfs])
    return union_all(conform_to_schema(df, merged_schema) for df in dfs)
