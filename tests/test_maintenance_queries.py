import pytest

from tests.comparison import assert_matches_sql
from tripflow.plans.maintenance import expected_sql, queries

CASES = {
    queries.external_and_managed_tables: expected_sql.TABLE_COUNTS,
    queries.build_partitioned_trip_table: expected_sql.DAILY_VENDOR_TOTALS,
    queries.vendors_in_dropoff_range: expected_sql.VENDORS_IN_DROPOFF_RANGE,
    queries.merge_reissued_trips: expected_sql.TRIPS_AFTER_MERGE,
    queries.delete_insert_reissued_files: expected_sql.TRIPS_AFTER_DELETE_INSERT,
    queries.replace_pickup_interval: expected_sql.TRIPS_AFTER_INTERVAL_REPLACEMENT,
    queries.truncate_insert_trips: expected_sql.TRIPS_AFTER_TRUNCATE_INSERT,
    queries.append_with_new_columns: expected_sql.TRIPS_AFTER_APPEND,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), CASES[query], data_dir)
