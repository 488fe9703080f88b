"""JSON schema inference that scans every value rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.json_values import (
    LARGE_INTEGER_TYPE,
    variant_to_map,
    infer_json_type,
    get_typed_value,
)
from tripflow.functions.names import snake_case_column

# A path from the document root: a string selects an object field, and None selects every array element.
JsonPath = tuple[str | None, ...]

_INITIAL_DEPTH = 5


def infer_flat_schema(df: DataFrame, variant_col: str) -> DataFrame:
    """Return ``column_name``, ``inferred_type`` and the non-null count ``filled_values`` per top-level ``json_key``."""
    type_sql = """CASE WHEN types IN (array('bigint'), array('boolean')) THEN types[0]
                       WHEN types IN (array('double'), array('bigint', 'double')) THEN 'double'
                       WHEN types = array('timestamp_ntz') THEN 'timestamp' ELSE 'string' END"""
    return (
        df.select(
            F.explode(variant_to_map(F.col(variant_col))).alias("json_key", "node")
        )
        .groupBy("json_key", infer_json_type(F.col("node")).alias("type"))
        .count()
        .groupBy("json_key")
        .agg(
            F.expr("sort_array(collect_list(nullif(type, 'null'))) AS types"),
            F.expr("sum(if(type = 'null', 0, count)) AS filled_values"),
        )
        .select(
            "json_key",
            snake_case_column(F.col("json_key")).alias("column_name"),
            F.expr(type_sql).alias("inferred_type"),
            "filled_values",
        )
    )


def find_paths(df: DataFrame, variant_col: str) -> dict[JsonPath, set[str]]:
    """Return the types observed at every leaf path of a variant column, at any depth.

    Each pass explodes a fixed number of levels. If it finds deeper nesting, the next pass doubles the depth.
    """
    depth, node = _INITIAL_DEPTH, F.col("node")
    leaf_type = F.when(
        get_typed_value(node, LARGE_INTEGER_TYPE).isNotNull(), LARGE_INTEGER_TYPE
    ).otherwise(infer_json_type(node))
    while True:
        leaves = (
            _explode_levels(df, variant_col, depth)
            .select("path", leaf_type.alias("type"))
            .distinct()
            .collect()
        )
        if not any(
            len(leaf.path) == depth and leaf.type in ("object", "array")
            for leaf in leaves
        ):
            break
        depth *= 2
    types_by_path: dict[JsonPath, set[str]] = {}
    for leaf in leaves:
        types_by_path.setdefault(tuple(leaf.path), set()).add(leaf.type)
    return types_by_path


def _explode_levels(df: DataFrame, variant_col: str, depth: int) -> DataFrame:
    """Explode objects and arrays ``depth`` levels deep. Other nodes pass through unchanged."""
    nodes_df = df.select(
        F.array().cast("array<string>").alias("path"), F.col(variant_col).alias("node")
    )
    for _ in range(depth):
        children_df = df.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
        nodes_df = nodes_df.lateralJoin(children_df).selectExpr(
            "if(pos IS NULL, path, array_append(path, key)) AS path",
            "coalesce(value, node) AS node",
        )
    return nodes_df
