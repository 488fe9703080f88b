"""Data quality checks. Each is a value object that can be listed in a suite and returns its violations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.lookups import broadcast_if_small, join_lookup

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about a column, reported under ``test_name``."""

    test_name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return one row per failure. ``models`` holds the other tables that a check may reference."""


class RowCheck(Check):
    """A check evaluated on each row independently, so multiple checks can share a single scan."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check. A null result counts as passing."""

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return df.filter(self.broken())

    def failures(self) -> Column:
        """Return an aggregate expression that counts the :meth:`violations`."""
        return F.count_if(self.broken())


class NotNull(RowCheck):
    test_name = "not_null"

    def broken(self) -> Column:
        return F.col(self.column).isNull()


class Positive(RowCheck):
    test_name = "positive"

    def broken(self) -> Column:
        return F.col(self.column) <= 0


class NonNegative(RowCheck):
    test_name = "non_negative"

    def broken(self) -> Column:
        return F.col(self.column) < 0


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Reports one failure per distinct non-null value not in ``values``."""

    test_name = "accepted_values"
    values: tuple[int | str, ...]

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return find_unaccepted_values(df, [self])

    def failures(self) -> Column:
        return F.count_distinct(F.when(self.broken(), F.col(self.column)))


class Unique(Check):
    """Reports one failure per duplicated non-null value."""

    test_name = "unique"

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return find_duplicate_keys(
            df.filter(F.col(self.column).isNotNull()), [self.column]
        )


class UniqueCombination(Check):
    """Reports one failure per duplicated composite key. ``column`` is a comma-separated list of column names."""

    test_name = "unique_combination"

    @classmethod
    def of(cls, *columns: str) -> UniqueCombination:
        return cls(",".join(columns))

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return find_duplicate_keys(df, self.column.split(","))


@dataclass(frozen=True)
class Relationship(Check):
    """Reports one failure per row whose non-null foreign key has no match in the ``parent`` model."""

    test_name = "relationships"
    parent: str
    parent_column: str

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return find_orphan_rows(
            df, self.column, models[self.parent], self.parent_column
        )

    def mark(self, df: DataFrame, models: Models, flag_column: str) -> DataFrame:
        """Flag the :meth:`violations` in ``flag_column``, so this check can share a scan with row-level checks."""
        joined = join_lookup(
            df,
            self.column,
            models[self.parent],
            self.parent_column,
            {flag_column: self.parent_column},
        )
        return joined.withColumn(
            flag_column, F.col(self.column).isNotNull() & F.col(flag_column).isNull()
        )


def find_row_violations(
    df: DataFrame, checks: Sequence[RowCheck], value_type: str = "string"
) -> DataFrame:
    """Return each row once per failed check, with ``column_name``, ``rule_name`` and ``bad_value``."""
    violation_structs = [
        F.when(
            check.broken(),
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.lit(check.test_name).alias("rule_name"),
                F.col(check.column).cast(value_type).alias("bad_value"),
            ),
        )
        for check in checks
    ]
    has_violation = F.greatest(F.lit(False), *(check.broken() for check in checks))
    exploded = df.filter(has_violation).withColumn(
        "_finding", F.explode(F.array(*violation_structs))
    )
    return exploded.filter("_finding IS NOT NULL").select("_finding.*", *df.columns)


def with_failed_tests(
    df: DataFrame, checks: Sequence[Check], models: Models
) -> DataFrame:
    """Add a ``failed_tests`` column, e.g. ``not_null:fare,relationships:zone``, in check order; null if none fail.

    Only row-level and relationship checks are evaluated. Uniqueness spans multiple rows and is left to the suite.
    """
    columns, failure_labels = df.columns, []
    for index, check in enumerate(checks):
        label = F.lit(f"{check.test_name}:{check.column}")
        if isinstance(check, RowCheck):
            failure_labels.append(F.when(check.broken(), label))
        elif isinstance(check, Relationship):
            flag_column = f"_orphan_{index}"
            df = check.mark(df, models, flag_column)
            failure_labels.append(F.when(F.col(flag_column), label))
    return df.select(
        *columns,
        F.nullif(F.concat_ws(",", *failure_labels), F.lit("")).alias("failed_tests"),
    )


def find_unaccepted_values(
    df: DataFrame, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Count the ``occurrences`` of each unaccepted value, grouped by ``column_name`` and ``bad_value``."""
    return (
        find_row_violations(df, checks)
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("occurrences"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``occurrences``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null ``column`` has no match in ``parent``."""
    parent_keys = broadcast_if_small(
        parent.select(F.col(parent_column).alias("_parent_key"))
    )
    return df.filter(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
