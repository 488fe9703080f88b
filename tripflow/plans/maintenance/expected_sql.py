"""DuckDB reference queries that compute the expected results for the table maintenance tests."""

from __future__ import annotations

from tripflow.plans.warehouse.expected_sql import (
    CONFORMED_REISSUE,
    GREEN_AFTER_REISSUE,
    amount,
    cast_integer_sql,
    nan_to_null_sql,
)


def _distinct_trips_sql(source: str) -> str:
    return f"""
    SELECT DISTINCT ON (vendorid, lpep_pickup_datetime, pulocationid) *
    FROM (SELECT vendorid, lpep_pickup_datetime, pulocationid, lpep_dropoff_datetime, dolocationid,
                 {nan_to_null_sql("tip_amount")} AS tip_amount, {nan_to_null_sql("total_amount")} AS total_amount,
                 file_month
          FROM {source} WHERE vendorid IS NOT NULL AND lpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL)
    ORDER BY lpep_dropoff_datetime, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, dolocationid,
             file_month DESC"""


TABLE_COUNTS = """
    SELECT unnest(['external', 'managed']) AS table_kind, count(*) AS total_records,
           count(DISTINCT pulocationid) AS distinct_pickup_locations,
           count(*) FILTER (fare_amount = 0) AS zero_fare_trips
    FROM yellow_tripdata"""

DAILY_VENDOR_TOTALS = f"""
    SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS trip_count,
           sum({amount("total_amount")}) AS total_amount
    FROM yellow_tripdata GROUP BY 1, 2"""

VENDORS_IN_DROPOFF_RANGE = """
    SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid FROM yellow_tripdata
    WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'"""

TRIPS_AFTER_MERGE = f"""
    WITH stored AS ({_distinct_trips_sql("green_tripdata")}), batch AS ({_distinct_trips_sql("green_tripdata_reissue")})
    SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN batch USING (vendorid, lpep_pickup_datetime, pulocationid)
    UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored USING (vendorid, lpep_pickup_datetime, pulocationid)
    UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN stored USING (vendorid, lpep_pickup_datetime, pulocationid)"""

TRIPS_AFTER_DELETE_INSERT = GREEN_AFTER_REISSUE

TRIPS_AFTER_INTERVAL_REPLACEMENT = f"""
    FROM green_tripdata WHERE date_trunc('month', lpep_pickup_datetime) IS DISTINCT FROM DATE '2025-11-01'
    UNION ALL FROM ({CONFORMED_REISSUE}) WHERE date_trunc('month', lpep_pickup_datetime) = DATE '2025-11-01'"""

TRIPS_AFTER_TRUNCATE_INSERT = CONFORMED_REISSUE

TRIPS_AFTER_APPEND = f"""
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT * REPLACE ({cast_integer_sql("ratecodeid")} AS ratecodeid, {cast_integer_sql("passenger_count")} AS passenger_count,
                      {cast_integer_sql("trip_type")} AS trip_type)
    FROM green_tripdata_reissue"""
