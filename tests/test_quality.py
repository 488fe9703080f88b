from datetime import timedelta

import pytest

from tests.builders import at, make_df
from tests.comparison import connect_duckdb, collect_sorted_rows
from tripflow.plans.audit import queries
from tripflow.plans.warehouse.models import FACT_COLUMNS
from tripflow.quality import checks
from tripflow.quality.freshness import check_freshness
from tripflow.quality.suite import CustomCheck, run_custom_checks, run_suite


def test_suite_reports_failure_count_per_check(spark):
    models = {
        "child": make_df(
            spark,
            [(value, "x") for value in (1, 1, 1, 0, -2, -2, None, None)],
            v="bigint",
            w="string",
        ),
        "parent": make_df(spark, [(1,), (1,), (None,)], id="bigint"),
    }
    suite = [
        checks.NotNull("v"),
        checks.NotNull("w"),
        checks.Positive("v"),
        checks.NonNegative("v"),
        checks.Unique("v"),
        checks.UniqueCombination.of("v", "w"),
        checks.AcceptedValues("v", (0, 1)),
        checks.Relationship("v", "parent", "id"),
    ]
    assert collect_sorted_rows(run_suite(models, {"child": suite}).drop("model")) == [
        ("accepted_values", "v", 1, "fail"),
        ("non_negative", "v", 2, "fail"),
        ("not_null", "v", 2, "fail"),
        ("not_null", "w", 0, "pass"),
        ("positive", "v", 3, "fail"),
        ("relationships", "v", 3, "fail"),
        ("unique", "v", 2, "fail"),
        ("unique_combination", "v,w", 3, "fail"),
    ]


def test_custom_checks_use_null_safe_comparison(spark):
    custom_checks = [
        CustomCheck("rows", "SELECT count(*) FROM {numbers}", 3),
        CustomCheck("negatives", "SELECT max(id) FROM {numbers} WHERE id < 0"),
    ]
    assert collect_sorted_rows(
        run_custom_checks(spark, {"numbers": spark.range(3)}, custom_checks)
    ) == [
        ("negatives", None, 0, False),
        ("rows", 3, 3, True),
    ]


@pytest.mark.parametrize(
    "query", ["SELECT 1, 2", "SELECT * FROM range(2)", "SELECT * FROM range(0)"]
)
def test_custom_check_requires_scalar_result(spark, query):
    with pytest.raises(Exception, match="exactly one value"):
        run_custom_checks(spark, {}, [CustomCheck("odd", query)]).collect()


def test_freshness_thresholds_are_exclusive(spark):
    latest_time = at("2025-11-01 12:00")
    df = make_df(spark, [(latest_time,), (None,)], t="timestamp_ntz")
    status_by_age = {-1: "pass", 24: "pass", 24.5: "warn", 48: "warn", 49: "error"}
    report_df = check_freshness(
        df, "t", [latest_time + timedelta(hours=age) for age in status_by_age]
    )
    assert collect_sorted_rows(report_df, "age_hours", "status") == list(
        status_by_age.items()
    )
    assert collect_sorted_rows(
        check_freshness(df.filter("t IS NULL"), "t", [latest_time])
    ) == [(latest_time, None, None, "error")]


def test_only_candidate_matching_fact_schema_is_writable(spark, data_dir):
    report_rows = queries.check_fact_schema(spark, data_dir).collect()
    results = {(row.candidate, row.column_name): row[2:] for row in report_rows}
    assert {name: results["fact_trips", name] for name in FACT_COLUMNS} == {
        name: (type_name, type_name, "ok", True)
        for name, type_name in FACT_COLUMNS.items()
    }
    assert results["trips_deduplicated", "trip_id"] == ("string", "string", "ok", False)
    assert results["trips_deduplicated", "pickup_zone"] == (
        "string",
        None,
        "missing",
        False,
    )
    assert results["yellow_tripdata", "vendorid"] == (
        None,
        "bigint",
        "unexpected",
        False,
    )
    assert results["yellow_tripdata", "extra"] == (
        "decimal(18,3)",
        "double",
        "wrong_type",
        False,
    )
    assert len(results) == 3 * len(FACT_COLUMNS) + 8


def test_column_profile_against_exact_counts(spark, data_dir):
    profile = queries.raw_column_profile(spark, data_dir).collect()
    assert len(profile) == 19 + 21 + 8
    with connect_duckdb(data_dir) as connection:
        for table, column, row_count, missing_count, approx_distinct_count in profile:
            values = [
                value
                for (value,) in connection.sql(
                    f"SELECT {column} FROM {table}"
                ).fetchall()
            ]
            non_missing = [
                value for value in values if value is not None and value == value
            ]
            assert (row_count, missing_count) == (
                len(values),
                len(values) - len(non_missing),
            )
            assert approx_distinct_count == pytest.approx(
                len(set(non_missing)), rel=0.05, abs=2 if non_missing else 0
            )
