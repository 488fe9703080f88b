"""DuckDB reference queries used to test the data quality checks and audits."""

from __future__ import annotations

from tripflow.plans.reports.expected_sql import ALL_PICKUPS
from tripflow.plans.warehouse import expected_sql as warehouse

_FAILING_ROWS_SQL = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1",
    "unique_combination": "SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN ('Green', 'Yellow')",
    "relationships": "FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT location_id FROM dim_zones)",
}

# Each entry holds space-separated (models, tests, columns) and expands to every combination of the three.
_DECLARED_TESTS = [
    ("stg_green_trips stg_yellow_trips", "not_null", "vendor_id pickup_datetime"),
    ("trips_deduplicated fact_trips", "unique", "trip_id"),
    (
        "trips_deduplicated fact_trips",
        "not_null",
        "trip_id vendor_id service_type pickup_datetime total_amount",
    ),
    (
        "trips_deduplicated fact_trips monthly_zone_revenue",
        "accepted_values",
        "service_type",
    ),
    ("fact_trips", "relationships", "pickup_location_id dropoff_location_id"),
    ("dim_zones", "unique not_null", "location_id"),
    ("dim_vendors", "unique not_null", "vendor_id"),
    ("payment_type_lookup", "unique not_null", "payment_type"),
    ("monthly_zone_revenue", "not_null", "pickup_zone revenue_month service_type"),
    (
        "monthly_zone_revenue",
        "not_null",
        "revenue_monthly_total_amount total_monthly_trips",
    ),
    (
        "monthly_zone_revenue",
        "unique_combination",
        "pickup_zone,revenue_month,service_type",
    ),
]

_TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{test}' AS test_name, '{column}' AS column_name, count(*) AS failures
        FROM ({_FAILING_ROWS_SQL[test].format(model=model, column=column)})"""
    for models, tests, columns in _DECLARED_TESTS
    for model in models.split()
    for test in tests.split()
    for column in columns.split()
)

WAREHOUSE_TEST_SUITE = f"""
    WITH stg_green_trips AS ({warehouse.STG_GREEN_TRIPS}), stg_yellow_trips AS ({warehouse.STG_YELLOW_TRIPS}),
         trips_deduplicated AS ({warehouse.TRIPS_DEDUPLICATED}), fact_trips AS ({warehouse.FACT_TRIPS}),
         dim_zones AS (SELECT locationid AS location_id FROM taxi_zone_lookup),
         dim_vendors AS ({warehouse.DIM_VENDORS}), monthly_zone_revenue AS ({warehouse.MONTHLY_ZONE_REVENUE})
    SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM ({_TEST_RESULTS})"""

SOURCE_FRESHNESS = """
    SELECT source_table, checked_at, newest_pickup,
           (epoch_us(checked_at) - epoch_us(newest_pickup)) / 3.6e9 AS age_hours,
           CASE WHEN age_hours > 48 OR age_hours IS NULL THEN 'error' WHEN age_hours > 24 THEN 'warn'
                ELSE 'pass' END AS status
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2025-12-01 12:00', TIMESTAMP '2025-12-03 12:00',
                                           INTERVAL 1 DAY)) AS checked_at
          FROM (SELECT 'green_tripdata' AS source_table, max(lpep_pickup_datetime) AS newest_pickup FROM green_tripdata
                UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
                UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata))"""

_REQUIRED_COLUMNS = "pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount"

MISSING_REQUIRED_VALUES = f"WITH trips AS ({warehouse.TRIPS_UNIONED}) " + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, service_type, vendor_id, {_REQUIRED_COLUMNS} FROM trips WHERE {column} IS NULL"
    for column in _REQUIRED_COLUMNS.split(", ")
)

SIGN_VIOLATIONS = f"WITH trips AS ({warehouse.TRIPS_UNIONED}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule_name, {column}::DECIMAL(18,3) AS bad_value,
               service_type, vendor_id, pickup_datetime, pickup_location_id
        FROM trips WHERE NOT {column} {condition}"""
    for rule, condition, columns in (
        ("positive", "> 0", ("passenger_count", "trip_distance")),
        ("non_negative", ">= 0", ("fare_amount", "tip_amount", "total_amount")),
    )
    for column in columns
)

DUPLICATE_TRIP_IDS = f"""
    SELECT {warehouse.TRIP_ID} AS trip_id, count(*) AS occurrences
    FROM ({warehouse.TRIPS_UNIONED}) GROUP BY 1 HAVING count(*) > 1"""

DUPLICATE_COMBINATIONS = f"""
    SELECT *, count(*) AS occurrences
    FROM (SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                 pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
                 {warehouse.amount("fare_amount")} AS fare_amount
          FROM yellow_tripdata
          UNION ALL
          SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
                 {warehouse.amount("fare_amount")}
          FROM green_tripdata)
    GROUP BY ALL HAVING count(*) > 1"""

UNDOCUMENTED_CODES = f"WITH facts AS ({warehouse.FACT_TRIPS}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS trip_count
        FROM facts WHERE {column} NOT IN ({accepted}) GROUP BY 2"""
    for column, accepted in (
        ("payment_type", "1, 2, 3, 4, 5"),
        ("store_and_fwd_flag", "'Y', 'N'"),
        ("service_type", "'Green', 'Yellow'"),
    )
)

UNKNOWN_LOCATIONS = f"WITH facts AS ({warehouse.FACT_TRIPS}) " + " UNION ALL ".join(
    f"""SELECT trip_id, '{column}' AS column_name, {column} AS location_id
        FROM facts WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM taxi_zone_lookup)"""
    for column in ("pickup_location_id", "dropoff_location_id")
)

INVARIANT_RESULTS = f"""
    WITH facts AS ({warehouse.FACT_TRIPS})
    SELECT check_name, actual::BIGINT AS actual, 0::BIGINT AS expected, actual = 0 AS passed
    FROM (SELECT 'dropoff_before_pickup' AS check_name, count(*) AS actual
          FROM facts WHERE dropoff_datetime < pickup_datetime
          UNION ALL SELECT 'total_below_fare', count(*) FROM facts WHERE total_amount < fare_amount
          UNION ALL SELECT 'repeated_trip_ids', count(*) - count(DISTINCT trip_id) FROM facts
          UNION ALL SELECT 'mart_trip_gap', coalesce(sum(total_monthly_trips), 0) - (SELECT count(*) FROM facts)
          FROM ({warehouse.MONTHLY_ZONE_REVENUE}))"""

RECONCILED_LAYERS = f"""
    WITH raw AS (
        SELECT service_type, date_trunc('month', pickup)::DATE AS pickup_month, count(*) AS raw_rows,
               count(*) - count(vendorid) AS no_vendor_rows,
               count(vendorid) - count(DISTINCT (vendorid, pickup, pulocationid)) FILTER (vendorid IS NOT NULL)
                   AS duplicate_rows,
               sum({warehouse.amount("total_amount")}) AS raw_total
        FROM (SELECT 'Green' AS service_type, vendorid, lpep_pickup_datetime AS pickup, pulocationid, total_amount
              FROM green_tripdata
              UNION ALL SELECT 'Yellow', vendorid, tpep_pickup_datetime, pulocationid, total_amount
              FROM yellow_tripdata)
        GROUP BY 1, 2)
    SELECT raw.service_type, pickup_month, raw_rows, no_vendor_rows, duplicate_rows, count(trip_id) AS fact_rows,
           count(trip_id) - count(pickup_zone) AS unknown_zone_rows,
           coalesce(any_value(raw_total), 0) AS raw_total, coalesce(sum(total_amount), 0) AS fact_total
    FROM raw LEFT JOIN ({warehouse.FACT_TRIPS}) facts
      ON facts.service_type = raw.service_type
     AND date_trunc('month', pickup_datetime)::DATE IS NOT DISTINCT FROM pickup_month
    GROUP BY 1, 2, 3, 4, 5"""

FILE_MONTH_AUDIT = f"""
    SELECT service, file_month, count(*) AS row_count, count(*) FILTER (pickup < file_month) AS before_month,
           count(*) FILTER (pickup >= file_month AND pickup < file_month + INTERVAL 1 MONTH) AS in_month,
           count(*) FILTER (pickup >= file_month + INTERVAL 1 MONTH) AS after_month,
           count(*) - count(pickup) AS no_pickup, min(pickup) AS first_pickup, max(pickup) AS last_pickup
    FROM ({ALL_PICKUPS}) GROUP BY 1, 2"""

_CHARGES = "fare_amount extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge congestion_surcharge"

TOTAL_AMOUNT_AUDIT = f"""
    SELECT service, file_month, count(*) FILTER (total = charged) AS balanced_rows,
           count(*) FILTER (total > charged) AS rows_above, count(*) FILTER (total < charged) AS rows_below,
           count(*) - count(total) AS rows_without_total, coalesce(sum(total - charged), 0) AS net_gap
    FROM (SELECT service, file_month, {warehouse.amount("total_amount")} AS total,
                 list_sum([0, {", ".join(map(warehouse.amount, _CHARGES.split()))}]) AS charged
          FROM (SELECT 'green' AS service, * FROM green_tripdata
                UNION ALL BY NAME SELECT 'yellow' AS service, * FROM yellow_tripdata))
    GROUP BY 1, 2"""

MISSED_TRIPS_BY_LOOKBACK = """
    WITH reports AS (
        FROM (SELECT 'green' AS service, vendorid, lpep_pickup_datetime AS pickup, pulocationid, file_month
              FROM green_tripdata
              UNION ALL SELECT 'yellow', vendorid, tpep_pickup_datetime, pulocationid, file_month FROM yellow_tripdata)
        WHERE vendorid IS NOT NULL),
    loads AS (
        SELECT file_month, unnest([0, 1, 7, 30, 90]) AS lookback_days,
               (SELECT max(pickup) FROM reports WHERE reports.file_month < months.file_month) AS latest
        FROM (SELECT DISTINCT file_month FROM reports) months)
    SELECT lookback_days, count(*) AS trips, count(*) FILTER (taken IS NOT TRUE) AS missed_trips
    FROM (SELECT lookback_days, bool_or(latest IS NULL OR pickup > latest - to_days(lookback_days)) AS taken
          FROM reports JOIN loads USING (file_month) GROUP BY lookback_days, service, vendorid, pickup, pulocationid)
    GROUP BY 1"""

_REISSUE_MEASURES = """ratecodeid passenger_count trip_type trip_distance fare_amount extra mta_tax tip_amount
                       tolls_amount improvement_surcharge total_amount congestion_surcharge"""

_COMPARED_COLUMNS = f"""
    file_month, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, pulocationid, dolocationid,
    payment_type, {", ".join(f"{warehouse.nan_to_null_sql(name)} AS {name}" for name in _REISSUE_MEASURES.split())}"""

REISSUE_CHANGES = f"""
    WITH later AS (SELECT {_COMPARED_COLUMNS} FROM green_tripdata_reissue),
         earlier AS (SELECT {_COMPARED_COLUMNS} FROM green_tripdata SEMI JOIN later USING (file_month))
    SELECT file_month, count(*) FILTER (change = 0) AS unchanged_rows, count(*) FILTER (change = 1) AS added_rows,
           count(*) FILTER (change = -1) AS withdrawn_rows,
           coalesce(sum(change * {warehouse.amount("total_amount")}), 0) AS total_change
    FROM (SELECT *, 0 AS change FROM (FROM later INTERSECT ALL FROM earlier)
          UNION ALL SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
          UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT ALL FROM later))
    GROUP BY 1"""

PUBLISHED_AND_QUARANTINED = f"""
    SELECT trip_id, if(reasons = '', 'published', 'quarantined') AS status, nullif(reasons, '') AS failed_tests,
           service_type, pickup_datetime, pickup_location_id, dropoff_location_id, total_amount
    FROM (SELECT *, concat_ws(',',
                 if(pickup_datetime IS NULL, 'not_null:pickup_datetime', NULL),
                 if(total_amount IS NULL, 'not_null:total_amount', NULL),
                 if(pickup_location_id IS DISTINCT FROM a.locationid, 'relationships:pickup_location_id', NULL),
                 if(dropoff_location_id IS DISTINCT FROM b.locationid, 'relationships:dropoff_location_id', NULL))
                 AS reasons
          FROM ({warehouse.FACT_TRIPS})
          LEFT JOIN taxi_zone_lookup a ON a.locationid = pickup_location_id
          LEFT JOIN taxi_zone_lookup b ON b.locationid = dropoff_location_id)"""
