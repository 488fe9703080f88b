import pytest

from tests.comparison import assert_matches_sql
from tripflow.plans.reports import expected_sql, queries

CASES = {
    queries.short_trip_count: expected_sql.SHORT_TRIP_COUNT,
    queries.longest_trip_day: expected_sql.LONGEST_TRIP_DAY,
    queries.top_pickup_zone: expected_sql.TOP_PICKUP_ZONE,
    queries.largest_tip_dropoff: expected_sql.LARGEST_TIP_DROPOFF,
    queries.trips_per_day_and_month: expected_sql.TRIPS_PER_DAY_AND_MONTH,
    queries.least_frequent_zones: expected_sql.LEAST_FREQUENT_ZONES,
    queries.trips_in_listed_zones: expected_sql.TRIPS_IN_LISTED_ZONES,
    queries.service_share_by_borough: expected_sql.SERVICE_SHARE_BY_BOROUGH,
    queries.best_zone_for_year: expected_sql.BEST_ZONE_FOR_YEAR,
    queries.service_month_trips: expected_sql.SERVICE_MONTH_TRIPS,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), CASES[query], data_dir)
