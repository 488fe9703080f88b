import pytest

from tests.comparison import assert_matches_sql
from tripflow.plans.audit import expected_sql, queries

CASES = {
    queries.warehouse_test_suite: expected_sql.WAREHOUSE_TEST_SUITE,
    queries.quarantine_failing_trips: expected_sql.PUBLISHED_AND_QUARANTINED,
    queries.source_freshness: expected_sql.SOURCE_FRESHNESS,
    queries.check_not_null: expected_sql.MISSING_REQUIRED_VALUES,
    queries.check_value_signs: expected_sql.SIGN_VIOLATIONS,
    queries.check_unique_trip_id: expected_sql.DUPLICATE_TRIP_IDS,
    queries.check_unique_combination: expected_sql.DUPLICATE_COMBINATIONS,
    queries.check_accepted_values: expected_sql.UNDOCUMENTED_CODES,
    queries.check_zone_relationships: expected_sql.UNKNOWN_LOCATIONS,
    queries.check_custom_invariants: expected_sql.INVARIANT_RESULTS,
    queries.reconcile_warehouse_layers: expected_sql.RECONCILED_LAYERS,
    queries.file_month_audit: expected_sql.FILE_MONTH_AUDIT,
    queries.total_amount_audit: expected_sql.TOTAL_AMOUNT_AUDIT,
    queries.lookback_losses: expected_sql.MISSED_TRIPS_BY_LOOKBACK,
    queries.reissue_changes: expected_sql.REISSUE_CHANGES,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), CASES[query], data_dir)
