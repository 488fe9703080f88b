"""Managed Parquet tables in the Spark catalog, written so that an interrupted job can be rerun.

Parquet tables are not transactional. They support one writer at a time, and readers may see a
partially applied multi-partition write. Files are only ever replaced through the catalog.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripflow.functions.sql_text import identifier, sql_literal
from tripflow.functions.times import TimeWindow, time_literal
from tripflow.operators.conform import get_column_types, conform_to_schema
from tripflow.session import session_settings
from tripflow.sinks.catalog import describe_table
from tripflow.sinks.files import isolated_commit_settings
from tripflow.sinks.layout import Layout, Partition, parse_partition

_OVERWRITE_MODE = "partitionOverwriteMode"
_REWRITTEN_PARTITIONS = "tripflow.rewritten_partitions"


@dataclass(frozen=True)
class Table:
    """A catalog table, which may not exist yet, and its file layout."""

    spark: SparkSession
    name: str
    layout: Layout = Layout()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = self.layout.within(df, partitions)
        return self.layout.without_period(df)

    def read_between(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in an inclusive time range, pruning partitions where possible."""
        df = self.spark.table(self.name).filter(
            F.col(column).between(time_literal(start), time_literal(end))
        )
        period = self.layout.period
        if period and period.source == column:
            df = df.filter(
                F.col(period.name).between(
                    period.holding(start.date()).start.date(), end.date()
                )
            )
        return self.layout.without_period(df)

    def read_window(self, column: str, window: TimeWindow) -> DataFrame:
        """Read the rows in a half-open time range. See :meth:`read_between`."""
        return self.read_between(column, window.start, window.end - datetime.resolution)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not self.layout.partition_columns:
            return {()}
        return {
            parse_partition(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, str]) -> None:
        assignments = ", ".join(
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignments})")

    def remove_property(self, key: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ({sql_literal(key)})"
        )

    def fit(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema. Values that cannot be cast become null."""
        return conform_to_schema(df, dict(self.read().dtypes))

    def add_columns_of(self, df: DataFrame) -> list[str]:
        """Add any new columns in ``df`` to the table and return their names. No files are rewritten."""
        self.recover()
        existing_columns = get_column_types(self.spark.table(self.name))
        new_fields = [
            field for field in df.schema if field.name.lower() not in existing_columns
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_column_definitions(new_fields)})"
            )
        return [field.name for field in new_fields]

    def replace(self, df: DataFrame, *, shuffle: bool = True) -> Table:
        """Create or replace the table. An existing table is kept until its replacement is fully written."""
        if not self.exists():
            self._pending._drop_if_exists()
            self._create(df, shuffle=shuffle)
            return self
        staging_table = self._side_table("next")
        staging_table._drop_if_exists()
        staging_table._create(df, shuffle=shuffle)
        self.drop()
        self.spark.sql(f"ALTER TABLE {staging_table.name} RENAME TO {self.name}")
        if (
            self.layout.partition_columns
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            # The in-memory catalog moves a renamed table's files but leaves its partition locations stale.
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        return self

    def drop(self) -> None:
        self._pending._drop_if_exists()
        self._drop_if_exists()

    def append(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Append ``df`` as new files. It must have the table's columns."""
        self.recover()
        with session_settings(df.sparkSession, isolated_commit_settings()):
            self._insert(df, overwrite=False, shuffle=shuffle)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any of ``partitions`` that receive no rows.

        ``df`` must not be derived from this table, so that a rerun can always recompute it.
        It is evaluated once, and the table is left unchanged if that fails.
        """
        self.recover()
        if not self.layout.partition_columns:
            # Spark would truncate an unpartitioned table before evaluating the DataFrame.
            self.rewrite_partitions(df, [()], shuffle=shuffle)
            return
        to_replace = set(partitions) & self.partitions() if partitions else set()
        old_files = self._files(to_replace)
        self._insert(df, overwrite=True, shuffle=shuffle)
        overwritten = {
            partition
            for path, partition in self._files(to_replace).items()
            if path not in old_files
        }
        self._drop_partitions(to_replace - overwritten)

    def rewrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition], *, shuffle: bool = True
    ) -> None:
        """Replace the contents of ``partitions`` with ``df``, which may be derived from this table.

        The rows are written to a staging table first. If the job is interrupted while copying them to
        the target, staging may hold the only copy of existing rows; :meth:`recover` finishes the copy.
        """
        self._check_layout(describe_table(self.spark, self.name), overwrite=True)
        self._pending._create(df, shuffle=shuffle)
        self._pending.set_properties(
            {_REWRITTEN_PARTITIONS: json.dumps(list(partitions))}
        )
        self.recover()

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before computing changes from the table's contents."""
        staging_table = self._pending
        if not staging_table.exists():
            return
        # The property is set last, as a commit marker. Without it, staging is incomplete and the target untouched.
        partitions_json = staging_table.properties().get(_REWRITTEN_PARTITIONS)
        if partitions_json:
            self._insert(staging_table.read(), overwrite=True, shuffle=False)
            self._drop_partitions(
                set(map(tuple, json.loads(partitions_json)))
                - staging_table.partitions()
            )
        staging_table._drop_if_exists()

    def _files(self, partitions: Collection[Partition]) -> dict[str, Partition]:
        """Map each data file in the given partitions to its partition."""
        paths = self.read(partitions).inputFiles() if partitions else []
        depth = len(self.layout.partition_columns)
        return {
            path: parse_partition(unquote("/".join(path.split("/")[-depth - 1 : -1])))
            for path in paths
        }

    @property
    def _pending(self) -> Table:
        return self._side_table("pending")

    def _side_table(self, role: str) -> Table:
        namespace, dot, name = self.name.rpartition(".")
        return Table(self.spark, f"{namespace}{dot}tmp_{role}_{name}", self.layout)

    def _create(self, df: DataFrame, *, shuffle: bool = True) -> None:
        output_df = self.layout.arrange(df, shuffle=shuffle)
        partition_clause = ""
        if partition_columns := self.layout.partition_columns:
            output_df = output_df.selectExpr(
                f"* EXCEPT ({', '.join(partition_columns)})", *partition_columns
            )
            partition_clause = f"OPTIONS ({_OVERWRITE_MODE} 'dynamic') PARTITIONED BY ({', '.join(partition_columns)})"
        columns_ddl = _column_definitions(output_df.schema)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_clause}"
        )
        try:
            self._write(output_df, overwrite=True)
        except Exception:
            self._drop_if_exists()
            raise

    def _drop_if_exists(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP TABLE {self.name}")

    def _insert(self, df: DataFrame, *, overwrite: bool, shuffle: bool = True) -> None:
        metadata = describe_table(self.spark, self.name)
        self._check_layout(metadata, overwrite)
        columns = [identifier(column["name"]) for column in metadata["columns"]]
        self._write(
            self.layout.arrange(df, shuffle=shuffle).selectExpr(*columns), overwrite
        )

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        # A streaming micro-batch has its own session, and each session caches table metadata.
        df.sparkSession.catalog.refreshTable(self.name)
        df.write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _check_layout(self, metadata: dict, overwrite: bool) -> None:
        """Validate partitioning and overwrite mode so a write cannot replace more data than intended."""
        actual_partition_columns = tuple(
            name.lower() for name in metadata.get("partition_columns", ())
        )
        if actual_partition_columns != tuple(
            name.lower() for name in self.layout.partition_columns
        ):
            raise ValueError(
                f"{self.name} is partitioned by {actual_partition_columns}, not {self.layout.partition_columns}"
            )
        options = {
            key.lower(): value.lower()
            for key, value in metadata.get("storage_properties", {}).items()
        }
        can_overwrite_partitions = (
            metadata["type"] == "MANAGED"
            and options.get(_OVERWRITE_MODE.lower()) == "dynamic"
        )
        if overwrite and actual_partition_columns and not can_overwrite_partitions:
            raise ValueError(
                f"{self.name} must be a managed table with the option {_OVERWRITE_MODE} = 'dynamic'"
            )

    def _drop_partitions(self, partitions: Collection[Partition]) -> None:
        partition_specs = [
            ", ".join(
                f"{name} = {sql_literal(value)}"
                for name, value in zip(self.layout.partition_columns, values)
            )
            for values in partitions
        ]
        if partition_specs:
            clauses = ", ".join(f"PARTITION ({spec})" for spec in partition_specs)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")


def _column_definitions(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}"
        + (
            f" COMMENT {sql_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        for field in fields
    )
