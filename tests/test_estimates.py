"""Test reports that have no exact SQL equivalent against brute-force results from NumPy and pandas."""

import random

import numpy as np
import pytest

from tests.builders import at, make_df, make_trip, write_raw_folder
from tests.comparison import connect_duckdb, collect_sorted_rows
from tripflow.operators.flow_rank import rank_by_flow
from tripflow.plans.reports import queries
from tripflow.plans.warehouse.expected_sql import FACT_TRIPS, TRIPS_UNIONED


def fetch(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def power_iteration(volumes, iterations=20):
    num_nodes = len(volumes)
    outflows = volumes.sum(axis=1, keepdims=True)
    transitions = np.divide(
        volumes, outflows, out=np.ones_like(volumes) / num_nodes, where=outflows > 0
    )
    scores = np.ones(num_nodes) / num_nodes
    for _ in range(iterations):
        scores = np.full(num_nodes, 0.15) / num_nodes + 0.85 * scores @ transitions
    return scores


def test_approx_distinct_trips_and_routes_are_within_tolerance(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT service_type, coalesce(period, 'all'), count(*),
                   count(DISTINCT (vendor_id, pickup_datetime, pickup_location_id)),
                   count(DISTINCT pickup_location_id || '>' || dropoff_location_id)
            FROM (SELECT *, strftime(pickup_datetime, '%Y-%m') AS period FROM ({TRIPS_UNIONED}))
            WHERE period IS NOT NULL GROUP BY service_type, ROLLUP (period) ORDER BY 1, 2""",
    )
    estimated = collect_sorted_rows(
        queries.approx_distinct_trips_and_routes(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = {
        (service, borough, measure): values
        for measure in ("trip_duration_minutes", "trip_distance", "total_amount")
        for service, borough, values in fetch(
            data_dir,
            f"""SELECT service_type, pickup_borough, list({measure} ORDER BY {measure})
                FROM ({FACT_TRIPS}) WHERE {measure} IS NOT NULL GROUP BY ALL""",
        )
    }
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_trip_percentiles(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, (count, *percentiles) in estimates.items():
        assert count == len(groups[group])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank
                for rank, value in enumerate(groups[group], 1)
                if float(value) == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_flow_rank_matches_dense_power_iteration(spark, data_dir):
    locations = [
        location
        for (location,) in fetch(
            data_dir, "SELECT locationid FROM taxi_zone_lookup ORDER BY 1"
        )
    ]
    index = {location: position for position, location in enumerate(locations)}
    volumes = np.zeros((len(index), len(index)))
    for pickup_id, dropoff_id in fetch(
        data_dir, f"SELECT pickup_location_id, dropoff_location_id FROM ({FACT_TRIPS})"
    ):
        if pickup_id in index and dropoff_id in index:
            volumes[index[pickup_id], index[dropoff_id]] += 1
    ranked = collect_sorted_rows(queries.zone_flow_rank(spark, data_dir))
    assert [row[:3] for row in ranked] == list(
        zip(locations, volumes.sum(axis=1), volumes.sum(axis=0))
    )
    assert [row[3] for row in ranked] == pytest.approx(
        list(power_iteration(volumes)), rel=1e-12
    )


@pytest.mark.parametrize(
    "flows", [[], [(0, 0, 1), (0, 1, 3), (1, 0, 2)]], ids=["no flows", "no dead ends"]
)
def test_flow_rank_handles_graphs_with_all_or_no_dangling_nodes(spark, flows):
    volumes = np.zeros((2, 2))
    for source, target, volume in flows:
        volumes[source, target] = volume
    edges_df = make_df(spark, flows, source="bigint", target="bigint", volume="bigint")
    scores = collect_sorted_rows(
        rank_by_flow(spark.range(2).toDF("node"), edges_df, iterations=3)
    )
    assert [score for _, score in scores] == pytest.approx(
        list(power_iteration(volumes, 3)), rel=1e-12
    )


def test_fare_model_matches_least_squares(spark, data_dir):
    groups = fetch(
        data_dir,
        f"""SELECT service_type, year(pickup_datetime), list([1, trip_distance, trip_duration_minutes, fare_amount])
            FROM ({FACT_TRIPS})
            WHERE rate_code_id = 1 AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0
              AND fare_amount < 500 AND trip_duration_minutes BETWEEN 1 AND 180
            GROUP BY 1, 2 HAVING count(*) >= 30 ORDER BY 1, 2""",
    )
    fitted = collect_sorted_rows(queries.fit_fare_model(spark, data_dir))
    assert [row[:3] for row in fitted] == [
        (service, year, len(trips)) for service, year, trips in groups
    ]
    for row, (_, _, trips) in zip(fitted, groups):
        design_matrix = np.array(trips, float)[:, :3]
        fares = np.array(trips, float)[:, 3]
        coefficients = np.linalg.lstsq(design_matrix, fares)[0]
        rmse = np.sqrt(np.mean((fares - design_matrix @ coefficients) ** 2))
        assert row[3:] == pytest.approx((*coefficients, rmse), rel=1e-8)


def test_fare_model_recovers_known_coefficients_and_returns_null_when_collinear(
    spark, tmp_path
):
    rng = random.Random(5)

    def make_metered_trip(year, pickup_minute, miles, minutes):
        pickup = str(at(f"{year}-06-01").replace(minute=pickup_minute))
        return make_trip(
            pickup,
            minutes,
            trip_distance=miles,
            fare_amount=2.5 + 2 * miles + 0.25 * minutes,
        )

    varied_trips = [
        make_metered_trip(2019, n, rng.randrange(1, 900) / 100, rng.randrange(1, 60))
        for n in range(30)
    ]
    collinear_trips = [
        make_metered_trip(2020, n, 0.3 * (n + 1) + 0.1, n + 1) for n in range(30)
    ]
    small_sample = [make_metered_trip(2021, n, 1.0 + n % 3, n + 1) for n in range(29)]
    assert collect_sorted_rows(
        queries.fit_fare_model(
            spark,
            write_raw_folder(tmp_path, varied_trips + collinear_trips + small_sample),
        )
    ) == [
        pytest.approx(("Green", 2019, 30, 2.5, 2.0, 0.25, 0.0), abs=1e-6),
        ("Green", 2020, 30, None, None, None, None),
    ]


def test_flags_only_fares_with_large_residuals(spark, tmp_path):
    def make_metered_trip(index, residual=0.0, **overrides):
        miles, minutes = 1.0 + index % 7, 5 + index % 11
        fare = 2.5 + 2 * miles + 0.25 * minutes + residual
        return make_trip(
            "2019-06-01",
            minutes,
            pulocationid=index,
            trip_distance=miles,
            fare_amount=fare,
            **overrides,
        )

    inliers = [
        make_metered_trip(index, residual=index % 3 / 10) for index in range(200)
    ]
    outliers = [
        make_metered_trip(200, 12.0),
        make_metered_trip(201, -11.0),
        make_metered_trip(202, 50.0, ratecodeid=2),
        make_metered_trip(203, float("nan")),
    ]
    flagged_df = queries.flag_unusual_fares(
        spark, write_raw_folder(tmp_path, green=inliers + outliers, yellow=outliers)
    )
    residuals_df = flagged_df.selectExpr(
        "service_type", "round(fare_amount - expected_fare)"
    )
    assert collect_sorted_rows(residuals_df) == [("Green", -11.0), ("Green", 12.0)]
