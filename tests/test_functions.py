import hashlib
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan, nextafter

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tripflow.functions.casts import (
    AMOUNT_TYPE,
    cast_column,
    common_type,
    exact_sum,
    wide_sum_to_cents,
)
from tripflow.functions.json_values import parse_document, infer_json_type
from tripflow.functions.keys import NULL_KEY_PLACEHOLDER, digest, surrogate_key
from tripflow.functions.sql_text import sql_literal
from tripflow.functions.times import (
    TimeWindow,
    hours_between,
    count_minute_boundaries,
    to_instant,
    to_wall_clock,
)


def evaluate(spark, column, rows, **columns):
    return [
        value for (value,) in make_df(spark, rows, **columns).select(column).collect()
    ]


def cast_all(spark, values, source_type, target_type, strict=False):
    return evaluate(
        spark,
        cast_column("v", source_type, target_type, strict=strict),
        [(v,) for v in values],
        v=source_type,
    )


def test_amounts_are_rounded_from_shortest_decimal_representation(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1, 1) * 10 ** (n % 13), n % 6) for n in range(5000)]
    values += [nextafter(value, inf) for value in values] + [
        0.5005,
        -0.0005,
        999999999.9995,
        1e9,
        5e-324,
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for value in values
    ]
    assert cast_all(spark, values, "double", AMOUNT_TYPE) == expected


@pytest.mark.parametrize(
    ("source", "target", "fitting", "misfits"),
    [
        ("double", AMOUNT_TYPE, {1.5: Decimal("1.500")}, [inf, 1e15]),
        ("double", "bigint", {3.0: 3, -(2.0**63): -(2**63)}, [2.7, -inf, 2.0**63]),
        ("bigint", "int", {5: 5}, [2**31]),
        ("bigint", "timestamp_ntz", {}, [20190101]),
        (
            "string",
            "bigint",
            {"1.0": 1, "-007": -7},
            ["abc", "1.5", " 1", "1\n", "1e3", "+1", "9" * 19],
        ),
        ("string", "double", {"-1.25": -1.25}, ["NaN", ".5", "1e3", "1d", ""]),
        (
            "string",
            "timestamp_ntz",
            {"2019-03-10 02:30:00": at("2019-03-10 02:30")},
            ["2019-02-30 10:00:00", "2019"],
        ),
    ],
)
def test_invalid_values_cast_to_null_or_raise_in_strict_mode(
    spark, source, target, fitting, misfits
):
    assert cast_all(spark, [*fitting, None], source, target, strict=True) == [
        *fitting.values(),
        None,
    ]
    assert cast_all(spark, misfits, source, target) == [None] * len(misfits)
    with pytest.raises(Exception, match="does not fit"):
        cast_all(spark, misfits[:1], source, target, strict=True)


def test_nan_casts_to_null_even_in_strict_mode(spark):
    assert cast_all(spark, [nan], "double", "bigint", strict=True) == [None]


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (["int", "bigint"], "bigint"),
        (["bigint", "double", "void"], "double"),
        (["timestamp_ntz", "void"], "timestamp_ntz"),
        (["bigint", "timestamp_ntz"], "string"),
        (["void"], "string"),
    ],
)
def test_common_type(types, expected):
    assert common_type(types) == expected


@pytest.mark.parametrize(
    ("values", "total"),
    [
        (["1.0E21", "2.5"], "1000000000000000000002.50"),
        (["9007199254740993", None], "9007199254740993.00"),
        (["1", "-0.005"], "1.00"),
        (["0.003", "0.002"], "0.01"),
        (["9" * 36, "-0.25"], "9" * 35 + "8.75"),
        (["9" * 36, "1"], None),
        ([None], None),
    ],
)
def test_wide_sum_preserves_precision(spark, values, total):
    assert evaluate(
        spark, wide_sum_to_cents("v"), [(v,) for v in values], v="string"
    ) == [total and Decimal(total)]


def test_exact_sum_rounds_only_the_total(spark):
    tips = [(0.004,), (0.001,), (None,), (1.0,)]
    assert evaluate(spark, exact_sum("tip", "decimal(10,2)"), tips, tip="double") == [
        Decimal("1.01")
    ]


def test_durations_use_wall_clock_time(spark):
    intervals = [
        (at("2019-01-01 00:00:59"), at("2019-01-01 00:01:01")),
        (at("2019-03-10 01:30:00"), at("2019-03-10 03:30:00")),
        (at("1970-01-01 00:00:00.1"), at("1969-12-31 23:59:59.9")),
        (None, at("2019-01-01")),
    ]
    start = F.col("start")
    end = F.col("end")
    columns = {"start": "timestamp_ntz", "end": "timestamp_ntz"}
    assert evaluate(
        spark, count_minute_boundaries(start, end), intervals, **columns
    ) == [1, 120, -1, None]
    assert evaluate(spark, hours_between(start, end), intervals, **columns) == [
        2 / 3600,
        2.0,
        -1 / 3600,
        None,
    ]


def test_instants_round_trip_across_dst_transitions(spark):
    times = [at("2019-03-10 02:30"), at("2019-11-03 01:30"), at("1900-01-01")]
    assert (
        evaluate(
            spark,
            to_wall_clock(to_instant(F.col("t"))),
            [(t,) for t in times],
            t="timestamp_ntz",
        )
        == times
    )


def test_window_lists_months_starting_within_bounds():
    assert TimeWindow.between("2019-11-02", date(2020, 2, 1)).months() == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]


@pytest.mark.parametrize("end", ["2019-01-01", datetime(2020, 1, 1, tzinfo=UTC)])
def test_window_rejects_empty_ranges_and_timezone_aware_bounds(end):
    with pytest.raises(ValueError):
        TimeWindow.between("2019-01-01", end)


def test_surrogate_key_encodes_fractional_seconds_and_nulls(spark):
    rows = [(2, at("2019-01-01 08:00:00.120"), None)]
    expected = hashlib.md5(
        f"2-2019-01-01 08:00:00.12-{NULL_KEY_PLACEHOLDER}".encode()
    ).hexdigest()
    assert evaluate(
        spark,
        surrogate_key("a", "b", "c"),
        rows,
        a="bigint",
        b="timestamp_ntz",
        c="bigint",
    ) == [expected]


def test_digest_avoids_delimiter_and_null_collisions(spark):
    rows = [("a,b", "c"), ("a", "b,c"), (None, "a"), ("a", None), ("null", "a")]
    assert len(
        set(evaluate(spark, digest("x", "y"), rows, x="string", y="string"))
    ) == len(rows)


def test_sql_literals_round_trip(spark):
    text = 'it\'s \\n ${spark.app.name} "é"'
    assert spark.sql(f"SELECT {sql_literal(text)}, {sql_literal(None)}").first() == (
        text,
        None,
    )


def test_json_type_inference(spark):
    expected = {
        "1": "bigint",
        "1.0": "double",
        "1e2": "double",
        "9223372036854775808": "double",
        '"1"': "string",
        '"2009-06-01 10:00:00"': "timestamp_ntz",
        "false": "boolean",
        "null": "null",
        "{}": "object",
        "[]": "array",
        "{} {}": None,
        "1,2": None,
        "": None,
    }
    inferred_types = evaluate(
        spark,
        infer_json_type(parse_document(F.col("text"))),
        [(text,) for text in expected],
        text="string",
    )
    assert dict(zip(expected, inferred_types)) == expected
