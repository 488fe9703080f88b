"""Reader for an archive of unquoted CSV files whose headers differ in case, column order and column count.

Spark's CSV reader applies one schema to all files, truncates or skips data that does not match, and
does not report which field was invalid. This reader loads all lines into one DataFrame and parses each
against its own file's header. Empty lines are ignored; lines with the wrong field count are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.sql_text import identifier, sql_literal
from tripflow.operators.frames import prevent_inlining, create_literal_df
from tripflow.operators.lookups import broadcast_if_small
from tripflow.sources.monthly_files import source_file_name
from tripflow.workspace import ScratchFolder

_FILE_COLUMNS = {"file_name": "string", "header_line": "string"}


def _header_names() -> Column:
    return F.split(F.lower("header_line"), ",")


def _field_count(line_column: str) -> Column:
    return (
        F.octet_length(line_column)
        - F.octet_length(F.replace(line_column, F.lit(",")))
        + 1
    )


@dataclass(frozen=True)
class CsvArchive:
    """``files`` has ``file_name`` and ``header_line``; ``lines`` has ``line_id``, ``file_name`` and ``line_text``."""

    files: DataFrame
    lines: DataFrame

    def only(self, file_names: Collection[str]) -> CsvArchive:
        file_filter = F.col("file_name").isin(sorted(file_names))
        return CsvArchive(
            self.files.filter(file_filter), self.lines.filter(file_filter)
        )

    def header_columns(self) -> DataFrame:
        """Return each file's header as rows of lowercase ``column_name`` and 1-based ``column_position``."""
        columns_df = self.files.select(
            "file_name", F.posexplode(_header_names()).alias("index", "column_name")
        )
        return columns_df.selectExpr(
            "file_name", "column_name", "index + 1 AS column_position"
        )

    @cached_property
    def files_by_header(self) -> dict[tuple[str, ...], list[str]]:
        """File names grouped by the lowercase column names in their header."""
        headers_df = self.files.filter("header_line IS NOT NULL").select(
            "file_name", _header_names()
        )
        grouped_files = defaultdict(list)
        for file_name, column_names in sorted(headers_df.collect()):
            grouped_files[tuple(column_names)].append(file_name)
        return grouped_files

    def column_names(self) -> list[str]:
        """Return the distinct lowercase column names across all headers, in order of first appearance."""
        return list(
            dict.fromkeys(name for header in self.files_by_header for name in header)
        )

    def without_lines_like(self, field_patterns: Mapping[str, str]) -> CsvArchive:
        """Filter out lines in which every field is empty or matches its column's regex."""
        match_conditions = []
        for header, file_names in self.files_by_header.items():
            pattern = ",".join(f"(?:{field_patterns[name]})?" for name in header)
            match_conditions.append(
                F.when(
                    F.col("file_name").isin(file_names),
                    F.col("line_text").rlike(rf"\A{pattern}\z"),
                )
            )
        return CsvArchive(
            self.files, self.lines.filter(~F.coalesce(*match_conditions, F.lit(False)))
        )

    def rejected_lines(self) -> DataFrame:
        """Return the non-empty lines whose field count differs from their header's."""
        return (
            self._with_header()
            .filter("line_text != '' AND NOT is_accepted")
            .select(*self.lines.columns)
        )

    def file_totals(self) -> DataFrame:
        """Return the accepted ``row_count``, ``rejected_lines`` and uncompressed ``csv_bytes`` per file."""
        lines_df = self._with_header().select("file_name", "line_text", "is_accepted")
        headers_df = self.files.selectExpr(
            "file_name", "header_line AS line_text", "NULL AS is_accepted"
        )
        return (
            lines_df.unionByName(headers_df)
            .groupBy("file_name")
            .agg(
                F.expr("count_if(is_accepted) AS row_count"),
                F.expr(
                    "count_if(line_text != '' AND NOT is_accepted) AS rejected_lines"
                ),
                F.expr("coalesce(sum(octet_length(line_text) + 1), 0) AS csv_bytes"),
            )
        )

    def filled_fields(self) -> DataFrame:
        """Explode accepted lines into one row per non-empty ``value``, with its ``line_id`` and ``column_position``."""
        fields = F.posexplode(F.split("line_text", ",")).alias("index", "value")
        return (
            self._with_header()
            .filter("is_accepted")
            .select("line_id", "file_name", fields)
            .filter("value != ''")
            .selectExpr("line_id", "file_name", "index + 1 AS column_position", "value")
        )

    def text_rows(self, columns: Sequence[str]) -> DataFrame:
        """Parse accepted lines into the given string columns. Empty fields and missing columns become null."""
        positions = {
            f"index_{i}": F.expr(
                f"cast(array_position(split(lower(header_line), ','), {sql_literal(name)}) AS int)"
            )
            for i, name in enumerate(columns)
        }
        exprs = [
            f"nullif(get(fields, {pos} - 1), '') AS {identifier(name)}"
            for pos, name in zip(positions, columns)
        ]
        return (
            self._with_header(**positions)
            .filter("is_accepted")
            .withColumn("fields", prevent_inlining(F.split("line_text", ",")))
            .selectExpr("line_id", "file_name", *exprs)
        )

    def _with_header(self, **header_exprs: Column) -> DataFrame:
        """Join lines to their headers, adding ``is_accepted`` and ``header_exprs`` (evaluated once per header)."""
        headers_df = self.files.withColumns(
            {"width": _field_count("header_line"), **header_exprs}
        ).drop("header_line")
        is_accepted = (F.col("line_text") != "") & (
            _field_count("line_text") == F.col("width")
        )
        return self.lines.join(broadcast_if_small(headers_df), "file_name").withColumn(
            "is_accepted", is_accepted
        )


def unpack_files(
    spark: SparkSession, folder: str, file_names: Sequence[str], scratch: ScratchFolder
) -> CsvArchive:
    """Decompress monthly CSV files into the scratch folder and return them as an archive.

    Gzip is not splittable, so each file is read by a single task. That task only copies lines to
    Parquet, which later stages can read in parallel. A month may also be a folder of part files with
    identical headers, in which case decompression is parallel too.
    """
    text_df = spark.read.text(
        [f"{folder}/{name}" for name in file_names], recursiveFileLookup=True
    )
    lines_df = scratch.store(
        text_df.select(
            # A task reads each file from the start, so the header gets the lowest ID in its part file.
            F.monotonically_increasing_id().alias("line_id"),
            source_file_name().alias("file_name"),
            F.col("value").alias("line_text"),
            F.expr(
                "CASE WHEN _metadata.file_block_start = 0 THEN _metadata.file_path END AS part"
            ),
        )
    )
    first_ids_df = (
        lines_df.filter("part IS NOT NULL")
        .groupBy("part")
        .agg(F.min("line_id").alias("line_id"))
    )
    header_ids_df = broadcast_if_small(scratch.store(first_ids_df.select("line_id")))
    header_rows = (
        lines_df.join(header_ids_df, "line_id", "left_semi")
        .groupBy("file_name")
        .agg(
            F.min("line_text").alias("header"), F.max("line_text").alias("other_header")
        )
        .collect()
    )
    for row in header_rows:
        if row.header != row.other_header:
            raise ValueError(
                f"The parts of {row.file_name} do not all begin with the same header"
            )
    headers_by_file = dict.fromkeys(file_names) | {
        row.file_name: row.header for row in header_rows
    }
    return CsvArchive(
        create_literal_df(spark, headers_by_file.items(), _FILE_COLUMNS),
        lines_df.join(header_ids_df, "line_id", "left_anti").drop("part"),
    )
