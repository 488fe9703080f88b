"""DuckDB SQL that computes the expected ingestion results for the tests."""

from __future__ import annotations

from tripflow.plans.warehouse.expected_sql import nan_to_null_sql


def valid_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp, using a round-trip check to null out invalid values and formats."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"


def is_decimal_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"


def _cast_numbers_sql(type_name: str, *columns: str) -> str:
    return ", ".join(
        f"TRY_CAST({nan_to_null_sql(name)} AS {type_name}) AS {name}"
        for name in columns
    )


# Non-empty archive lines split into fields, flagged by whether the field count matches the header.
CSV_LINES = """
    SELECT line_id, file_name, line_text, string_split(line_text, ',') AS fields,
           string_split(lower(header_line), ',') AS names, len(fields) = len(names) AS accepted
    FROM trip_csv_lines JOIN trip_csv_files USING (file_name) WHERE line_text <> ''"""

_FIELDS = f"""
    FROM (SELECT line_id, file_name, unnest(names) AS column_name, unnest(fields) AS field
          FROM ({CSV_LINES}) WHERE accepted)
    WHERE field <> ''"""

GREEN_TRIPS_IN_DATABASE = f"""
    SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
           {_cast_numbers_sql("BIGINT", "ratecodeid")}, pulocationid, dolocationid,
           {_cast_numbers_sql("BIGINT", "passenger_count")},
           {_cast_numbers_sql("DOUBLE", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount")},
           {_cast_numbers_sql("DOUBLE", "tolls_amount", "improvement_surcharge", "total_amount")}, payment_type,
           {_cast_numbers_sql("BIGINT", "trip_type")}, {_cast_numbers_sql("DOUBLE", "congestion_surcharge")}
    FROM green_tripdata_reissue"""

DRIFTED_DELIVERIES = "SELECT * FROM green_tripdata UNION ALL BY NAME SELECT * FROM green_tripdata_reissue"

CSV_REJECTS = f"""
    SELECT line_id, '*' AS column_name, file_name, 'field_count' AS reason, line_text AS raw_value
    FROM ({CSV_LINES}) WHERE NOT accepted
    UNION ALL
    SELECT line_id, column_name, file_name, 'bad_value', field FROM ({_FIELDS})
    WHERE NOT CASE
        WHEN ends_with(column_name, '_datetime') THEN {valid_timestamp_sql("field")} IS NOT NULL
        WHEN column_name IN ('store_and_fwd_flag', 'dispatching_base_num', 'affiliated_base_number') THEN true
        WHEN ends_with(column_name, 'id') OR column_name IN ('passenger_count', 'payment_type', 'trip_type', 'sr_flag')
            THEN regexp_full_match(field, '-?[0-9]{{1,18}}([.]0+)?')
        ELSE {is_decimal_sql("field")} END"""

CSV_SCHEMA_DRIFT = f"""
    WITH headers AS (
        SELECT file_name, split_part(file_name, '_', 1) AS service, string_split(lower(header_line), ',') AS names
        FROM trip_csv_files),
    per_file AS (
        SELECT service, file_name, column_name, list_position(names, column_name) AS column_position,
               count(field) AS filled_values,
               CASE WHEN column_position IS NULL THEN 'absent' WHEN count(field) = 0 THEN 'empty'
                    WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) THEN 'bigint'
                    WHEN bool_and({is_decimal_sql("field")}) THEN 'double'
                    WHEN bool_and({valid_timestamp_sql("field")} IS NOT NULL) THEN 'timestamp' ELSE 'string' END AS inferred_type
        FROM headers JOIN (SELECT DISTINCT service, unnest(names) AS column_name FROM headers) USING (service)
        LEFT JOIN ({_FIELDS}) USING (file_name, column_name) GROUP BY 1, 2, 3, 4)
    SELECT file_name, column_name, column_position, filled_values, inferred_type,
           CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'double'] THEN 'double'
                ELSE 'string' END AS merged_type
    FROM per_file LEFT JOIN (SELECT service, column_name, list_sort(list(DISTINCT inferred_type)) AS types
                             FROM per_file WHERE filled_values > 0 GROUP BY 1, 2) USING (service, column_name)"""
