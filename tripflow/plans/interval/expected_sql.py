"""DuckDB SQL that computes the expected staged trips for the tests."""

from __future__ import annotations

from tripflow.plans.warehouse.expected_sql import amount

RAW_TRIPS = """
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, *
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, *
    FROM green_tripdata"""


def staged_trips_sql(raw_trips_sql: str) -> str:
    """Return SQL that builds the full-history staging table from a raw trips query."""
    return f"""
    SELECT kept.*, coalesce(description, 'Unknown') AS payment_type_name
    FROM (SELECT DISTINCT ON (pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount) *
          FROM (SELECT pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
                       dolocationid AS dropoff_location_id, {amount("fare_amount")} AS fare_amount, taxi_type,
                       {amount("tip_amount")} AS tip_amount, {amount("total_amount")} AS total_amount,
                       coalesce(payment_type, 0) AS payment_type
                FROM ({raw_trips_sql}))
          WHERE pickup_datetime >= '2019-01-01' AND pickup_datetime < '2025-12-01' AND dropoff_datetime IS NOT NULL
            AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
            AND fare_amount >= 0 AND coalesce(tip_amount, 0) >= 0 AND coalesce(total_amount, 0) >= 0
          ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, payment_type, taxi_type) kept
    LEFT JOIN payment_type_lookup USING (payment_type)"""


STAGED_TRIPS = staged_trips_sql(RAW_TRIPS)
