"""DuckDB reference queries for testing the exact reports. Estimates and model fits are tested against NumPy."""

from tripflow.plans.warehouse.expected_sql import (
    MONTHLY_ZONE_REVENUE,
    amount,
    nan_to_null_sql,
)

_GREEN_IN_NOVEMBER = "(FROM green_tripdata WHERE date_trunc('month', lpep_pickup_datetime) = DATE '2025-11-01')"

# Raw rows from all three services. `staged` flags the rows that pass the staging filter.
ALL_PICKUPS = """
    SELECT 'green' AS service, 'Green' AS service_type, file_month, lpep_pickup_datetime AS pickup, pulocationid,
           vendorid IS NOT NULL AS staged
    FROM green_tripdata
    UNION ALL SELECT 'yellow', 'Yellow', file_month, tpep_pickup_datetime, pulocationid, vendorid IS NOT NULL
    FROM yellow_tripdata
    UNION ALL SELECT 'fhv', 'FHV', file_month, pickup_datetime, pulocationid, dispatching_base_num IS NOT NULL
    FROM fhv_tripdata"""

SHORT_TRIP_COUNT = f"""
    SELECT count(*) AS month_trips, count(*) FILTER (trip_distance <= 1) AS short_trips FROM {_GREEN_IN_NOVEMBER}"""

LONGEST_TRIP_DAY = f"""
    SELECT lpep_pickup_datetime::DATE AS pickup_date, trip_distance
    FROM {_GREEN_IN_NOVEMBER} WHERE trip_distance < 100 AND NOT isnan(trip_distance)
    ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1"""

TOP_PICKUP_ZONE = f"""
    SELECT zone AS pickup_zone, sum({amount("total_amount")}) AS total_sum
    FROM green_tripdata JOIN taxi_zone_lookup ON locationid = pulocationid
    WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
    GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1"""

LARGEST_TIP_DROPOFF = f"""
    SELECT zone AS dropoff_zone, {nan_to_null_sql("tip_amount")} AS tip_amount
    FROM {_GREEN_IN_NOVEMBER} JOIN taxi_zone_lookup ON locationid = dolocationid
    WHERE pulocationid IN (SELECT locationid FROM taxi_zone_lookup WHERE zone = 'Marrow Quay North')
    ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1"""

TRIPS_PER_DAY_AND_MONTH = f"""
    SELECT DISTINCT service, pickup::DATE AS pickup_date,
           count(*) OVER (PARTITION BY service, pickup::DATE) AS day_trips,
           count(*) OVER (PARTITION BY service, year(pickup), month(pickup)) AS month_trips
    FROM ({ALL_PICKUPS}) WHERE pickup IS NOT NULL"""

LEAST_FREQUENT_ZONES = """
    SELECT locationid AS location_id, zone AS pickup_zone, count(*) AS trip_count,
           row_number() OVER (ORDER BY count(*), locationid)::INT AS place
    FROM yellow_tripdata JOIN taxi_zone_lookup ON locationid = pulocationid
    GROUP BY 1, 2 QUALIFY place <= 10"""

TRIPS_IN_LISTED_ZONES = """
    SELECT locationid AS location_id, zone AS zone_name,
           (SELECT count(*) FROM green_tripdata WHERE pulocationid = locationid) AS pickups,
           (SELECT count(*) FROM green_tripdata WHERE dolocationid = locationid) AS dropoffs
    FROM taxi_zone_lookup
    WHERE zone IN ('Marrow Quay North', 'Marrow Quay South', 'Lantern Exchange', 'Skerrow Airfield',
                   'Tern Islets', 'Nowhere Green')"""

SERVICE_SHARE_BY_BOROUGH = f"""
    SELECT borough, pickup_month, service_type, trip_count,
           ((100000 * trip_count // sum(trip_count) OVER (PARTITION BY borough, pickup_month))::INT
            * 0.001)::DECIMAL(5,2) AS percentage
    FROM (SELECT coalesce(zones.borough, 'Unknown') AS borough, date_trunc('month', pickup)::DATE AS pickup_month,
                 service_type, count(*) AS trip_count
          FROM ({ALL_PICKUPS}) LEFT JOIN taxi_zone_lookup zones ON locationid = pulocationid
          WHERE staged AND pickup IS NOT NULL GROUP BY 1, 2, 3)"""

BEST_ZONE_FOR_YEAR = f"""
    SELECT pickup_zone, sum(revenue_monthly_total_amount) AS total_revenue
    FROM ({MONTHLY_ZONE_REVENUE}) WHERE service_type = 'Green' AND year(revenue_month) = 2020
    GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1"""

SERVICE_MONTH_TRIPS = f"""
    SELECT service_type, year(revenue_month)::INT AS revenue_year, month(revenue_month)::INT AS month_of_year,
           sum(total_monthly_trips)::BIGINT AS total_trips, count(*) AS zone_rows
    FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month IS NOT NULL GROUP BY ALL"""
