"""Run suites of data quality checks. Every check is reported, even if another fails."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import cast_column
from tripflow.operators.frames import union_all
from tripflow.quality.checks import Check, Models, Relationship, RowCheck

# The checks to run, keyed by model name.
Suite = Mapping[str, Sequence[Check]]


class FailedChecksError(RuntimeError):
    """Raised when at least one check in a suite fails."""


def run_suite(models: Models, suite: Suite) -> DataFrame:
    """Return one row per check with ``model``, ``test_name``, ``column_name``, ``failures`` and ``status``.

    All row-level and relationship checks for a model are evaluated in a single scan.
    """
    result_dfs = []
    for model, checks in suite.items():
        flagged_df, agg_exprs = models[model], []
        for index, check in enumerate(checks):
            if isinstance(check, RowCheck):
                agg_exprs.append(_check_result(model, check, check.failures()))
            elif isinstance(check, Relationship):
                flag_column = f"_orphan_{index}"
                flagged_df = check.mark(flagged_df, models, flag_column)
                agg_exprs.append(_check_result(model, check, F.count_if(flag_column)))
            else:
                violations_df = check.violations(models[model], models)
                result_dfs.append(
                    violations_df.agg(
                        F.array(_check_result(model, check, F.count("*"))).alias(
                            "results"
                        )
                    )
                )
        if agg_exprs:
            result_dfs.append(flagged_df.agg(F.array(*agg_exprs).alias("results")))
    report_df = union_all(result_dfs).select(F.inline("results"))
    return report_df.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def _check_result(model: str, check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(check.test_name).alias("test_name"),
        F.lit(check.column).alias("column_name"),
        failure_count.alias("failures"),
    )


def describe_failures(report_df: DataFrame) -> list[str]:
    """Return one message per failed check in a :func:`run_suite` report."""
    return sorted(
        f"{row.model}: {row.test_name} on {row.column_name} has {row.failures} failures"
        for row in report_df.filter("status = 'fail'").collect()
    )


def assert_suite_passes(models: Models, suite: Suite) -> None:
    """Run a suite and, if any checks fail, raise an error listing all of them."""
    failures = describe_failures(run_suite(models, suite))
    if failures:
        raise FailedChecksError("; ".join(failures))


@dataclass(frozen=True)
class CustomCheck:
    """A SQL query that must return a single integer equal to ``expected``.

    The query can reference catalog tables directly, or models through placeholders, as in ``FROM {fact_trips}``.
    """

    name: str
    query: str
    expected: int | None = 0


def run_custom_checks(
    spark: SparkSession, models: Models, checks: Sequence[CustomCheck]
) -> DataFrame:
    """Return one row per check with ``check_name``, ``actual``, ``expected`` and ``passed``.

    A query with multiple columns is rejected immediately. One that returns no rows, multiple rows or a
    fractional value fails only when the report is evaluated.
    """
    return union_all(_run_custom_check(spark, models, check) for check in checks)


def _run_custom_check(
    spark: SparkSession, models: Models, check: CustomCheck
) -> DataFrame:
    referenced_models = {
        field for _, field, _, _ in Formatter().parse(check.query) if field in models
    }
    result_df = spark.sql(
        check.query, **{name: models[name] for name in referenced_models}
    )
    error_message = f"The query of check {check.name} must give exactly one value"
    if len(result_df.columns) != 1:
        raise ValueError(error_message)
    value = cast_column("value", result_df.dtypes[0][1], "bigint", strict=True)
    scalar_value = F.when(F.count("*") == 1, F.max(value)).otherwise(
        F.raise_error(error_message)
    )
    expected = F.lit(check.expected).cast("bigint")
    return (
        result_df.toDF("value")
        .agg(scalar_value.alias("actual"))
        .select(
            F.lit(check.name).alias("check_name"),
            "actual",
            expected.alias("expected"),
            F.col("actual").eqNullSafe(expected).alias("passed"),
        )
    )
