"""Estimate each service's yearly tariff with linear regression and use it to detect fare outliers."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.lookups import broadcast_if_small

MIN_TRAINING_TRIPS = 30

# Standard-rate trips with a plausible distance, duration and fare.
STANDARD_TRIP_FILTER = """
    rate_code_id = 1
    AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_minutes BETWEEN 1 AND 180
    AND fare_amount > 0 AND fare_amount < 500
"""

_MODEL_COLUMNS = (
    "trip_id",
    "service_type",
    "pickup_datetime",
    "rate_code_id",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
)

# Scale distance and fare by 1000 so that every sum is an exact integer.
_REGRESSION_VARIABLES = {
    "d": "cast(trip_distance * 1000 AS bigint)",
    "m": "trip_duration_minutes",
    "f": "cast(fare_amount * 1000 AS bigint)",
}

# Below this relative tolerance, the determinant is only floating-point error, so the matrix is treated as singular.
_SINGULARITY_TOLERANCE = 1e-14


def filter_standard_trips(facts: DataFrame) -> DataFrame:
    """Return plausible standard-rate trips with the columns needed for fitting and outlier detection."""
    return facts.filter(STANDARD_TRIP_FILTER).select(
        *_MODEL_COLUMNS, F.year("pickup_datetime").alias("pickup_year")
    )


def fit_tariffs(facts: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * distance + per_minute * duration`` per service and year.

    A single aggregation computes the sufficient statistics for least squares, and the normal equations are solved
    in closed form. Coefficients and ``rmse`` are null when distance and duration are collinear or either is constant.
    """
    variable_pairs = list(combinations_with_replacement(_REGRESSION_VARIABLES, 2))
    terms = {name: name for name in _REGRESSION_VARIABLES} | {
        a + b: f"{a} * {b}" for a, b in variable_pairs
    }
    group_keys = ["service_type", "pickup_year"]
    sums = (
        filter_standard_trips(facts)
        .selectExpr(
            *group_keys,
            *(f"{expr} AS {name}" for name, expr in _REGRESSION_VARIABLES.items()),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"sum(cast({term} AS decimal(18,0))) AS {name}")
                for name, term in terms.items()
            ),
        )
        .filter(F.col("n") >= MIN_TRAINING_TRIPS)
    )
    # Center before casting to double to avoid catastrophic cancellation between nearly equal values.
    moments = sums.selectExpr(
        *group_keys,
        "n",
        *(
            f"cast({name} AS double) / n AS mean_{name}"
            for name in _REGRESSION_VARIABLES
        ),
        *(
            f"cast(n * {a}{b} - {a} * {b} AS double) / n / n AS {a}{b}"
            for a, b in variable_pairs
        ),
    )
    slopes = moments.selectExpr(
        "*",
        f"CASE WHEN dd * mm - dm * dm > {_SINGULARITY_TOLERANCE} * dd * mm THEN dd * mm - dm * dm END AS determinant",
        "(df * mm - mf * dm) / determinant AS slope_d",
        "(mf * dd - df * dm) / determinant AS slope_m",
        "ff - slope_d * df - slope_m * mf AS residual_variance",
    )
    return slopes.selectExpr(
        *group_keys,
        "n AS training_trips",
        "(mean_f - slope_d * mean_d - slope_m * mean_m) / 1000 AS base_fare",
        "slope_d AS per_mile",
        "slope_m / 1000 AS per_minute",
        "sqrt(if(residual_variance < 0, 0, residual_variance)) / 1000 AS rmse",
    )


def find_fare_outliers(
    facts: DataFrame,
    tariffs: DataFrame,
    tolerance: float = 4.0,
    min_residual: float = 1.0,
) -> DataFrame:
    """Return standard trips whose absolute fare residual exceeds both ``tolerance * rmse`` and ``min_residual``."""
    expected_fare = F.expr(
        "base_fare + per_mile * trip_distance + per_minute * trip_duration_minutes"
    )
    return (
        filter_standard_trips(facts)
        .join(broadcast_if_small(tariffs), ["service_type", "pickup_year"])
        .withColumn("expected_fare", expected_fare)
        .filter(
            F.abs(F.col("fare_amount") - expected_fare)
            > F.greatest(tolerance * F.col("rmse"), F.lit(min_residual))
        )
        .select(
            "trip_id",
            "service_type",
            "trip_distance",
            "trip_duration_minutes",
            "fare_amount",
            "expected_fare",
        )
    )
