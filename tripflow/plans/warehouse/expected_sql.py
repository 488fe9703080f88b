"""Expected warehouse results in DuckDB SQL, implemented independently of the Spark code for comparison in tests."""

from __future__ import annotations


def amount(value: str) -> str:
    """Cast to decimal via VARCHAR so rounding uses the shortest representation, e.g. 0.5005 becomes 0.501."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(18,3))"


def nan_to_null_sql(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def cast_integer_sql(value: str, type_name: str = "BIGINT") -> str:
    return f"CASE WHEN isfinite({value}) AND {value} = floor({value}) THEN TRY_CAST({value} AS {type_name}) END"


def _cast_amounts_sql(*columns: str) -> str:
    return ", ".join(f"{amount(name)} AS {name}" for name in columns)


def _staged_green_sql(source: str) -> str:
    return f"""
    SELECT vendorid AS vendor_id, TRY_CAST(ratecodeid AS INT) AS rate_code_id,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           store_and_fwd_flag, TRY_CAST(passenger_count AS INT) AS passenger_count,
           {_cast_amounts_sql("trip_distance")}, TRY_CAST(trip_type AS INT) AS trip_type,
           {_cast_amounts_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee")},
           {_cast_amounts_sql("improvement_surcharge", "total_amount")}, payment_type
    FROM {source} WHERE vendorid IS NOT NULL"""


def _staged_yellow_sql(source: str) -> str:
    return f"""
    SELECT vendorid AS vendor_id, TRY_CAST(ratecodeid AS INT) AS rate_code_id,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           store_and_fwd_flag, TRY_CAST(passenger_count AS INT) AS passenger_count,
           {_cast_amounts_sql("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
           {_cast_amounts_sql("improvement_surcharge", "total_amount")}, payment_type
    FROM {source} WHERE vendorid IS NOT NULL"""


def _unioned_trips_sql(green: str, yellow: str) -> str:
    return f"""
    SELECT *, 'Green' AS service_type FROM ({_staged_green_sql(green)})
    UNION ALL BY NAME
    SELECT *, 1 AS trip_type, 0::DECIMAL(18,3) AS ehail_fee, 'Yellow' AS service_type
    FROM ({_staged_yellow_sql(yellow)})"""


def _surrogate_key_part_sql(column: str) -> str:
    return f"coalesce(CAST({column} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"


TRIP_ID = f"""md5({_surrogate_key_part_sql("vendor_id")} || '-' || {_surrogate_key_part_sql("pickup_datetime")} || '-'
               || {_surrogate_key_part_sql("pickup_location_id")} || '-' || service_type)"""


def _deduplicated_trips_sql(green: str, yellow: str) -> str:
    return f"""
    SELECT {TRIP_ID} AS trip_id, vendor_id, service_type,
           kept.* EXCLUDE (vendor_id, service_type, payment_type),
           coalesce(kept.payment_type, 0) AS payment_type,
           coalesce(lookup.description, 'Unknown') AS payment_type_description
    FROM (SELECT DISTINCT ON (vendor_id, pickup_datetime, pickup_location_id, service_type) *
          FROM ({_unioned_trips_sql(green, yellow)})
          ORDER BY dropoff_datetime, total_amount DESC NULLS LAST, dropoff_location_id, ehail_fee, extra,
                   fare_amount, improvement_surcharge, mta_tax, passenger_count, payment_type, rate_code_id,
                   store_and_fwd_flag, tip_amount, tolls_amount, trip_distance, trip_type) kept
    LEFT JOIN payment_type_lookup lookup ON lookup.payment_type = coalesce(kept.payment_type, 0)"""


def facts_sql(green: str, yellow: str) -> str:
    """Return the fact table query for the given green and yellow raw trip relations."""
    return f"""
    SELECT trip_id, vendor_id, service_type, rate_code_id,
           pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
           dropoff_location_id, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
           pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
           date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
               AS trip_duration_minutes,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
           total_amount, payment_type, payment_type_description
    FROM ({_deduplicated_trips_sql(green, yellow)})
    LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN taxi_zone_lookup destination ON destination.locationid = dropoff_location_id"""


_OTHER_REVENUE_SUMS = ", ".join(
    f"sum({name}) AS revenue_monthly_{name}"
    for name in (
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
    )
)


def _revenue_from_facts_sql(facts_query: str) -> str:
    return f"""
    SELECT coalesce(facts.pickup_zone, 'Unknown Zone') AS pickup_zone,
           date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type,
           sum(fare_amount) AS revenue_monthly_fare, {_OTHER_REVENUE_SUMS}, count(*) AS total_monthly_trips,
           avg(passenger_count) AS avg_monthly_passenger_count,
           sum(trip_distance)::DOUBLE / count(trip_distance) AS avg_monthly_trip_distance
    FROM ({facts_query}) facts GROUP BY 1, 2, 3"""


def revenue_sql(green: str, yellow: str) -> str:
    """Return the revenue mart query for the given green and yellow raw trip relations."""
    return _revenue_from_facts_sql(facts_sql(green, yellow))


def _facts_as_of_month_sql(month: str) -> str:
    return facts_sql(
        *(
            f"(FROM {service}_tripdata WHERE file_month <= DATE '{month}')"
            for service in ("green", "yellow")
        )
    )


def _incremental_merge_sql(target: str, facts_query: str, lookback_days: int) -> str:
    return f"""
    WITH cutoff AS (SELECT max(pickup_datetime) - INTERVAL {lookback_days} DAY FROM {target}),
         batch AS (FROM ({facts_query}) WHERE (FROM cutoff) IS NULL OR pickup_datetime > (FROM cutoff))
    FROM {target} ANTI JOIN batch USING (trip_id) UNION ALL FROM batch"""


def _facts_after_three_runs_sql(lookback_days: int) -> str:
    return f"""
    WITH first_run AS MATERIALIZED ({_facts_as_of_month_sql("2019-12-01")}),
         second_run AS MATERIALIZED ({_incremental_merge_sql("first_run", _facts_as_of_month_sql("2025-10-01"), lookback_days)})
    FROM ({_incremental_merge_sql("second_run", facts_sql("green_tripdata", "yellow_tripdata"), lookback_days)})"""


# The reissued green trips, conformed to the green_tripdata schema.
CONFORMED_REISSUE = f"""
    SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
           {cast_integer_sql("ratecodeid")} AS ratecodeid, pulocationid, dolocationid,
           {cast_integer_sql("passenger_count")} AS passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, NULL::DOUBLE AS ehail_fee, improvement_surcharge, total_amount, payment_type,
           {cast_integer_sql("trip_type")} AS trip_type, congestion_surcharge, file_month
    FROM green_tripdata_reissue"""

GREEN_AFTER_REISSUE = f"""
    SELECT * FROM green_tripdata WHERE file_month NOT IN (SELECT file_month FROM green_tripdata_reissue)
    UNION ALL BY NAME {CONFORMED_REISSUE}"""

STG_GREEN_TRIPS = _staged_green_sql("green_tripdata")

STG_YELLOW_TRIPS = _staged_yellow_sql("yellow_tripdata")

STG_FHV_TRIPS = """
    SELECT dispatching_base_num, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           affiliated_base_number, pickup_datetime, dropoff_datetime, sr_flag
    FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"""

TRIPS_UNIONED = _unioned_trips_sql("green_tripdata", "yellow_tripdata")

TRIPS_DEDUPLICATED = _deduplicated_trips_sql("green_tripdata", "yellow_tripdata")

FACT_TRIPS = facts_sql("green_tripdata", "yellow_tripdata")

DIM_VENDORS = f"""
    SELECT DISTINCT vendor_id,
           CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                          WHEN 4 THEN 'Unknown/Other' END AS vendor_name
    FROM ({FACT_TRIPS})"""

MONTHLY_ZONE_REVENUE = revenue_sql("green_tripdata", "yellow_tripdata")

WAREHOUSE_BUILD = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{materialization}' AS stored_as, count(*) AS row_count,
               sum({amount_expr})::DECIMAL(38,3) AS total_amount FROM ({query})"""
    for model, materialization, amount_expr, query in (
        ("stg_green_trips", "view", "total_amount", STG_GREEN_TRIPS),
        ("stg_yellow_trips", "view", "total_amount", STG_YELLOW_TRIPS),
        ("stg_fhv_trips", "view", "NULL", STG_FHV_TRIPS),
        ("taxi_zone_lookup", "table", "NULL", "FROM taxi_zone_lookup"),
        ("payment_type_lookup", "table", "NULL", "FROM payment_type_lookup"),
        ("trips_unioned", "table", "total_amount", TRIPS_UNIONED),
        ("trips_deduplicated", "table", "total_amount", TRIPS_DEDUPLICATED),
        ("dim_zones", "table", "NULL", "FROM taxi_zone_lookup"),
        ("fact_trips", "table", "total_amount", FACT_TRIPS),
        ("dim_vendors", "table", "NULL", DIM_VENDORS),
        (
            "monthly_zone_revenue",
            "table",
            "revenue_monthly_total_amount",
            MONTHLY_ZONE_REVENUE,
        ),
    )
)

WAREHOUSE_DEV_BUILD = (
    f"SELECT * FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month = DATE '2019-01-01'"
)

FACT_TRIPS_INCREMENTAL = _facts_after_three_runs_sql(lookback_days=0)

FACT_TRIPS_LOOKBACK = _facts_after_three_runs_sql(lookback_days=30)

INCREMENTAL_REVENUE = _revenue_from_facts_sql(FACT_TRIPS_INCREMENTAL)

REVENUE_AFTER_REISSUE = revenue_sql(f"({GREEN_AFTER_REISSUE})", "yellow_tripdata")

FACTS_WITH_REISSUED_ROWS = facts_sql(
    f"(FROM green_tripdata UNION ALL BY NAME {CONFORMED_REISSUE})", "yellow_tripdata"
)
