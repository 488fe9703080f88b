"""Physical table layout: partitioning and sort order within files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.sql_text import identifier, sql_literal
from tripflow.functions.times import TimeWindow, date_of, month_start
from tripflow.operators.conform import get_column_types
from tripflow.schemas import ColumnTypes

# A table's partition column values, as strings. An unpartitioned table has the single partition ().
Partition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition(path: str) -> Partition:
    """Parse a Hive-style partition path, such as ``service_type=Green/pickup_month=2019-01-01``."""
    values = (
        unquote(segment.partition("=")[2]) for segment in path.split("/") if segment
    )
    return tuple(None if value == NULL_PARTITION else value for value in values)


@dataclass(frozen=True)
class Period:
    """A partition column ``name`` derived from the day or month of the timestamp column ``source``.

    Spark partitions only by stored columns and prunes only on filters that reference them. Tables add
    this column on write and derive a partition filter on it when reading a time range.
    """

    name: str
    source: str
    grain: Literal["day", "month"] = "month"

    def value(self) -> Column:
        return date_of(self.source) if self.grain == "day" else month_start(self.source)

    def holding(self, day: date) -> TimeWindow:
        """Return the time window of the partition that contains ``day``."""
        return (
            TimeWindow.of_day(day) if self.grain == "day" else TimeWindow.of_month(day)
        )

    def covers_sql(self, periods: Collection[str | None]) -> str:
        """Build a SQL filter for ``periods`` on the source column, using ranges to allow predicate pushdown."""
        ranges: list[TimeWindow] = []
        for period in sorted(filter(None, periods)):
            window = self.holding(date.fromisoformat(period))
            ranges.append(
                TimeWindow(ranges.pop().start, window.end)
                if ranges and ranges[-1].end == window.start
                else window
            )
        predicates = [window.contains_sql(identifier(self.source)) for window in ranges]
        return " OR ".join(
            [
                *predicates,
                f"{identifier(self.source)} IS NULL" if None in periods else "false",
            ]
        )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning by existing columns and by a time period, both optional.

    Set ``small_partitions`` only if every partition will always fit in a single file, as in an aggregate table.
    """

    partition_by: tuple[str, ...] = ()
    period: Period | None = None
    cluster_by: tuple[str, ...] = ()
    small_partitions: bool = False

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (
            (*self.partition_by, self.period.name) if self.period else self.partition_by
        )

    def with_period(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.period.name, self.period.value()) if self.period else df
        )

    def without_period(self, df: DataFrame) -> DataFrame:
        return df.drop(self.period.name) if self.period else df

    def arrange(self, df: DataFrame, *, shuffle: bool = True) -> DataFrame:
        """Repartition and sort ``df`` for writing. Pass ``shuffle=False`` if it is already grouped by partition."""
        df = self.with_period(df)
        if shuffle and self.partition_columns:
            df = self._grouped(df)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_columns, *self.cluster_by)
        return df

    def gather(self, df: DataFrame) -> DataFrame:
        """Apply the :meth:`arrange` shuffle early to avoid shuffling columns that are added later."""
        return self.without_period(self._grouped(self.with_period(df)))

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Repartition so that each small partition produces one file and large ones are split across tasks."""
        spark = df.sparkSession
        if self.small_partitions:
            # A rebalance would coalesce all the small partitions into a single write task.
            return df.repartition(
                spark.sparkContext.defaultParallelism, *self.partition_columns
            )
        if spark.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", *self.partition_columns)
        row_hash = F.xxhash64(*map(identifier, df.columns))
        return df.repartitionByRange(
            *self.partition_columns, *self.cluster_by, row_hash
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        if not self.partition_columns:
            return set() if df.isEmpty() else {()}
        partitions_df = self.with_period(df).select(*self.partition_columns).distinct()
        string_values_df = partitions_df.select(
            *(F.col(name).cast("string") for name in self.partition_columns)
        )
        return {
            tuple(value or None for value in row) for row in string_values_df.collect()
        }

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter ``df`` to the given partitions using only partition columns, to allow partition pruning."""
        if not self.partition_columns or not partitions:
            return df.filter(F.lit(bool(partitions)))
        types = get_column_types(df)
        *parent_columns, leaf_column = self.partition_columns
        leaf_values = defaultdict(list)
        for *parent_values, leaf_value in partitions:
            conditions = [
                _partition_filter_sql(name, types, [value])
                for name, value in zip(parent_columns, parent_values)
            ]
            leaf_values[" AND ".join(conditions) or "true"].append(leaf_value)
        predicates = [
            f"{prefix} AND {_partition_filter_sql(leaf_column, types, values)}"
            for prefix, values in leaf_values.items()
        ]
        return df.filter(" OR ".join(predicates))

    def restrict(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter incoming rows to those that would be written to the given partitions."""
        periods = {partition[-1] for partition in partitions} if self.period else set()
        # The end of the last calendar period would overflow Python's datetime range.
        if periods and all(
            period is None or "0001" < period < "9999-12" for period in periods
        ):
            df = df.filter(self.period.covers_sql(periods))
        return self.without_period(self.within(self.with_period(df), partitions))

    def splits_at(self, column: str, window: TimeWindow) -> bool:
        """Return whether a time window on ``column`` aligns with partition boundaries."""
        if self.period is None or self.period.source != column:
            return False
        return all(
            self.period.holding(bound.date()).start == bound
            for bound in (window.start, window.end)
        )


def _partition_filter_sql(
    name: str, types: ColumnTypes, values: Collection[str | None]
) -> str:
    """Build a SQL predicate matching the given partition values. Empty strings are stored in the null partition."""
    column = identifier(name)
    type_name = types[name.lower()]
    in_list = ", ".join(
        f"cast({sql_literal(value)} AS {type_name})" for value in values if value
    )
    predicates = [f"{column} IN ({in_list})"] if in_list else []
    if None in values:
        predicates.append(
            f"{column} IS NULL OR {column} = ''"
            if type_name == "string"
            else f"{column} IS NULL"
        )
    return f"({' OR '.join(predicates)})"
