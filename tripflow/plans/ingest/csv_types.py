"""Infer the CSV archive's column types from all values, or validate values against declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.casts import DECIMAL_PATTERN, cast_sql, full_match_sql
from tripflow.functions.sql_text import identifier
from tripflow.operators.frames import create_literal_df
from tripflow.operators.lookups import broadcast_if_small
from tripflow.session import SPLIT_WIDE_PROJECTIONS, run_concurrently, session_settings
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import CsvArchive
from tripflow.sources.monthly_files import parse_service

TEXT_COLUMNS = {"store_and_fwd_flag", "dispatching_base_num", "affiliated_base_number"}
CODE_COLUMNS = {"passenger_count", "payment_type", "trip_type", "sr_flag"}

# Eighteen digits always fit into 64 bits.
_INTEGER = r"-?\d{1,18}"
_DECLARED_INTEGER = _INTEGER + r"(\.0+)?"

# Patterns that match only valid values of each declared type. Days after the 28th need a calendar check.
_VALID_VALUE_PATTERNS = {
    "bigint": _DECLARED_INTEGER,
    "double": DECIMAL_PATTERN,
    "string": "[^,]*",
    "timestamp_ntz": r"[1-9]\d{3}-(0[1-9]|1[0-2])-(0[1-9]|1\d|2[0-8]) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

# Bit flags for a value's detected type, so a column can be aggregated with bitwise OR within and across files.
_LOOKS_INTEGER = 1
_LOOKS_DECIMAL = 2
_LOOKS_TIME = 4
_LOOKS_TEXT = 8


class RejectedValuesError(ValueError):
    """Raised when a strict read finds a line or field that does not match the declared schema."""


def _infer_type_from_flags(flags_column: str) -> Column:
    return F.expr(
        f"""CASE WHEN {flags_column} = {_LOOKS_INTEGER} THEN 'bigint'
                 WHEN {flags_column} <= {_LOOKS_INTEGER | _LOOKS_DECIMAL} THEN 'double'
                 WHEN {flags_column} = {_LOOKS_TIME} THEN 'timestamp' ELSE 'string' END"""
    )


def infer_file_types(archive: CsvArchive) -> DataFrame:
    """Return ``filled_values`` and ``inferred_type`` (``empty`` if no values) per file and header column."""
    type_flag_sql = f"""CASE WHEN {full_match_sql("value", _INTEGER)} THEN {_LOOKS_INTEGER}
                     WHEN {full_match_sql("value", DECIMAL_PATTERN)} THEN {_LOOKS_DECIMAL}
                     WHEN {cast_sql("value", "string", "timestamp_ntz")} IS NOT NULL THEN {_LOOKS_TIME}
                     ELSE {_LOOKS_TEXT} END"""
    grouped_values = archive.filled_fields().groupBy("file_name", "column_position")
    profiles = grouped_values.agg(
        F.count("*").alias("filled_values"),
        F.bit_or(F.expr(type_flag_sql)).alias("looks"),
    )
    return (
        archive.header_columns()
        .join(profiles, ["file_name", "column_position"], "left")
        .fillna(0, ["filled_values"])
        .withColumn(
            "inferred_type",
            F.when(F.col("looks").isNull(), "empty").otherwise(
                _infer_type_from_flags("looks")
            ),
        )
    )


def detect_schema_drift(archive: CsvArchive) -> DataFrame:
    """Compare each file's inferred types with the merged type of every column of its service."""
    service = parse_service("file_name").alias("service")
    service_columns = archive.header_columns().select(service, "column_name").distinct()
    return (
        archive.files.select("file_name", service)
        .join(service_columns, "service")
        .join(infer_file_types(archive), ["file_name", "column_name"], "left")
        .fillna({"filled_values": 0, "inferred_type": "absent"})
        .withColumn(
            "all_looks",
            F.bit_or("looks").over(Window.partitionBy("service", "column_name")),
        )
        .withColumn("merged_type", _infer_type_from_flags("all_looks"))
        .select(
            "file_name",
            "column_name",
            "column_position",
            "filled_values",
            "inferred_type",
            "merged_type",
        )
    )


def declared_type(column: str) -> str:
    """Return the type for a lowercase trip column name. Defaults to double, as new columns have so far been fees."""
    if column.endswith("_datetime"):
        return "timestamp_ntz"
    if column in TEXT_COLUMNS:
        return "string"
    return "bigint" if column.endswith("id") or column in CODE_COLUMNS else "double"


def _parse_sql(value: str, type_name: str) -> str:
    if type_name == "bigint":
        integer_part = f"substring_index({value}, '.', 1)"
        return f"CASE WHEN {full_match_sql(value, _DECLARED_INTEGER)} THEN try_cast({integer_part} AS bigint) END"
    return cast_sql(value, "string", type_name)


def parse_typed_rows(archive: CsvArchive, columns: Sequence[str]) -> DataFrame:
    """Parse the accepted lines into their declared types. Invalid values become null."""
    cast_exprs = [
        f"{_parse_sql(identifier(name), declared_type(name))} AS {identifier(name)}"
        for name in columns
    ]
    return archive.text_rows(columns).selectExpr("line_id", "file_name", *cast_exprs)


def find_rejects(archive: CsvArchive) -> DataFrame:
    """Return every line with the wrong ``field_count`` and every ``bad_value`` in the remaining lines.

    One regex match per line filters out most valid lines. Only the rest are split and validated field by field.
    """
    spark = archive.files.sparkSession
    column_types = {name: declared_type(name) for name in archive.column_names()}
    reject_candidates = archive.without_lines_like(
        {
            name: _VALID_VALUE_PATTERNS[type_name]
            for name, type_name in column_types.items()
        }
    )
    column_types_df = create_literal_df(
        spark, column_types.items(), {"column_name": "string", "type": "string"}
    )
    reject_conditions = [
        f"(type = '{name}' AND {_parse_sql('value', name)} IS NULL)"
        for name in sorted(set(column_types.values()))
    ]
    bad_values = (
        reject_candidates.filled_fields()
        .join(
            broadcast_if_small(archive.header_columns()),
            ["file_name", "column_position"],
        )
        .join(broadcast_if_small(column_types_df), "column_name")
        .filter(" OR ".join(reject_conditions) or "false")
        .selectExpr(
            "line_id",
            "column_name",
            "file_name",
            "'bad_value' AS reason",
            "value AS raw_value",
        )
    )
    bad_lines = archive.rejected_lines().selectExpr(
        "line_id",
        "'*' AS column_name",
        "file_name",
        "'field_count' AS reason",
        "line_text AS raw_value",
    )
    return bad_values.unionByName(bad_lines)


def load_typed(
    archive: CsvArchive,
    target_table: Table,
    rejects_table: Table,
    *,
    strict: bool = False,
) -> None:
    """Write the typed rows and the rejects. If ``strict``, any reject fails the job before typed rows are written."""
    columns = archive.column_names()

    def write_rejects() -> None:
        rejects_table.replace(find_rejects(archive).hint("rebalance"))

    def write_typed_rows() -> None:
        with session_settings(target_table.spark, SPLIT_WIDE_PROJECTIONS):
            target_table.replace(parse_typed_rows(archive, columns))

    if not strict:
        run_concurrently(target_table.spark, [write_rejects, write_typed_rows])
        return
    write_rejects()
    if reject_count := rejects_table.read().count():
        raise RejectedValuesError(
            f"{reject_count} lines or fields do not fit their declared types; see {rejects_table.name}"
        )
    write_typed_rows()
