import pytest

from tests.comparison import assert_matches_sql
from tripflow.plans.warehouse import expected_sql, queries

CASES = {
    queries.stg_green_trips: expected_sql.STG_GREEN_TRIPS,
    queries.stg_yellow_trips: expected_sql.STG_YELLOW_TRIPS,
    queries.stg_fhv_trips: expected_sql.STG_FHV_TRIPS,
    queries.trips_unioned: expected_sql.TRIPS_UNIONED,
    queries.trips_deduplicated: expected_sql.TRIPS_DEDUPLICATED,
    queries.fact_trips: expected_sql.FACT_TRIPS,
    queries.dim_vendors: expected_sql.DIM_VENDORS,
    queries.monthly_zone_revenue: expected_sql.MONTHLY_ZONE_REVENUE,
    queries.warehouse_build: expected_sql.WAREHOUSE_BUILD,
    queries.warehouse_dev_build: expected_sql.WAREHOUSE_DEV_BUILD,
    queries.fact_trips_incremental: expected_sql.FACT_TRIPS_INCREMENTAL,
    queries.fact_trips_lookback: expected_sql.FACT_TRIPS_LOOKBACK,
    queries.monthly_revenue_incremental: expected_sql.INCREMENTAL_REVENUE,
    queries.refresh_revenue_after_reissue: expected_sql.REVENUE_AFTER_REISSUE,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), CASES[query], data_dir)
