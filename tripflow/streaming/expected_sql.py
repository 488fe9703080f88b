"""DuckDB SQL for the expected final results of the streaming jobs, used by the tests."""

from __future__ import annotations

from tripflow.plans.ingest.expected_sql import valid_timestamp_sql


def _json_timestamp_sql(key: str) -> str:
    return valid_timestamp_sql(f"json_extract_string(document, '$.{key}')")


def _json_number_sql(key: str, type_name: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if type_name == "DOUBLE" else "")
    value = f"TRY_CAST(json_extract_string(document, '$.{key}') AS {type_name})"
    return f"""CASE WHEN json_type(document, '$.{key}') IN ({json_types}) AND isfinite({value}::DOUBLE)
               THEN {value} END AS {key.lower()}"""


DECODED_MESSAGES = f"""
    SELECT message_id,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN {_json_timestamp_sql("lpep_pickup_datetime")} IS NULL
                THEN 'no_event_time' ELSE 'ok' END AS status,
           {_json_timestamp_sql("lpep_pickup_datetime")} AS event_time, {_json_timestamp_sql("lpep_dropoff_datetime")} AS dropoff_time,
           {_json_number_sql("PULocationID", "BIGINT")}, {_json_number_sql("DOLocationID", "BIGINT")},
           {_json_number_sql("passenger_count", "DOUBLE")}, {_json_number_sql("trip_distance", "DOUBLE")},
           {_json_number_sql("tip_amount", "DOUBLE")}, {_json_number_sql("total_amount", "DOUBLE")}
    FROM (SELECT message_id, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS document
          FROM trip_messages)"""

_PICKUPS = f"FROM ({DECODED_MESSAGES}) WHERE status = 'ok' AND pulocationid IS NOT NULL"

LONG_TRIP_COUNT = f"""
    SELECT count(*) AS total_messages, count(*) FILTER (trip_distance > 5) AS long_trips FROM ({DECODED_MESSAGES})"""

PICKUP_COUNTS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, pulocationid, count(*) AS num_trips
    {_PICKUPS} GROUP BY 1, 2"""

PICKUP_SESSIONS = f"""
    SELECT pulocationid || '_' || strftime(session_start, '%Y-%m-%d %H:%M:%S.%g') AS session_id, pulocationid,
           count(*) AS trip_count
    FROM (SELECT *, max(opening) OVER (PARTITION BY pulocationid ORDER BY event_time) AS session_start
          FROM (SELECT pulocationid, event_time,
                       CASE WHEN lag(event_time) OVER (PARTITION BY pulocationid ORDER BY event_time)
                                 >= event_time - INTERVAL 5 MINUTE THEN NULL ELSE event_time END AS opening
                {_PICKUPS}))
    GROUP BY pulocationid, session_start"""

CLOSED_SESSIONS = f"""{PICKUP_SESSIONS}
    HAVING max(event_time) + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 5 SECOND {_PICKUPS})"""

DROPPED_PICKUPS_BY_DELAY = f"""
    SELECT delay_seconds, count(*) AS pickups,
           count(*) FILTER (time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE
                            <= newest_before - to_seconds(delay_seconds)) AS dropped_pickups,
           (((dropped_pickups * 20000 + pickups) // (pickups * 2)) * 0.01)::DECIMAL(5,2) AS percentage
    FROM (SELECT *, unnest([0, 5, 60, 600, 3600, 86400]) AS delay_seconds
          FROM (SELECT event_time, pulocationid, max(event_time) OVER earlier AS newest_before
                FROM ({DECODED_MESSAGES}) JOIN trip_messages USING (message_id)
                WINDOW earlier AS (ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
    WHERE event_time IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1"""

HOURLY_TIPS = f"""
    SELECT date_trunc('hour', event_time) AS window_start,
           CASE WHEN max(abs(tip_amount)) < 1e20
                THEN TRY_CAST(sum(TRY_CAST(tip_amount::VARCHAR AS DECIMAL(38,18))) AS DECIMAL(10,2))
           END AS total_tip_amount
    FROM ({DECODED_MESSAGES}) WHERE status = 'ok' GROUP BY 1"""

GREEN_PICKUP_COUNTS = """
    SELECT time_bucket(INTERVAL 5 MINUTE, lpep_pickup_datetime) AS window_start, pulocationid, count(*) AS num_trips
    FROM green_tripdata WHERE lpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2"""

BUSIEST_PICKUP_WINDOWS = f"""
    SELECT *, row_number() OVER (ORDER BY num_trips DESC, window_start, pulocationid)::INT AS place
    FROM ({PICKUP_COUNTS}) QUALIFY place <= 3"""

LONGEST_PICKUP_SESSION = f"""
    SELECT pulocationid, max(trip_count) AS max_trips FROM ({PICKUP_SESSIONS}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

BEST_TIP_HOUR = f"SELECT * FROM ({HOURLY_TIPS}) ORDER BY total_tip_amount DESC NULLS LAST, window_start LIMIT 1"
