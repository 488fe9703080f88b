"""Staging models that rename and cast raw trips to the warehouse schema, as DataFrames or catalog views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.casts import AMOUNT_TYPE
from tripflow.functions.times import TimeWindow
from tripflow.operators.conform import get_column_types, conform_column_sql
from tripflow.schemas import FHV, GREEN, YELLOW, ColumnTypes, Service
from tripflow.sinks.catalog import replace_view

TRIP_COLUMNS = {
    "vendor_id": "bigint",
    "rate_code_id": "int",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
}

# Yellow cabs are always street-hailed (trip type 1) and charge no e-hail fee.
YELLOW_DEFAULTS = {"trip_type": 1, "ehail_fee": 0}

FHV_TRIP_COLUMNS = {
    "dispatching_base_num": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "affiliated_base_number": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "sr_flag": "bigint",
}

_RAW_NAMES = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}


@dataclass(frozen=True)
class StagingModel:
    """Staging model for one service's trips. Rows with a null in the ``required`` column are dropped.

    ``window`` filters on pickup time, for development runs. Values that cannot be cast to their target type
    become null, or fail the job if ``strict`` is set.
    """

    service: Service
    columns: ColumnTypes
    required: str

    @property
    def name(self) -> str:
        return f"stg_{self.service.name}_trips"

    def rows(
        self,
        raw_trips: DataFrame,
        window: TimeWindow | None = None,
        *,
        strict: bool = False,
    ) -> DataFrame:
        expressions, condition = self._query(raw_trips, window, strict)
        return raw_trips.filter(condition).selectExpr(*expressions)

    def create_view(
        self,
        spark: SparkSession,
        raw_table: str,
        namespace: str,
        window: TimeWindow | None = None,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Create or replace the staging view over ``raw_table`` in ``namespace`` and return it as a DataFrame."""
        expressions, condition = self._query(spark.table(raw_table), window, strict)
        view = f"{namespace}.{self.name}"
        replace_view(
            spark,
            view,
            f"SELECT {', '.join(expressions)} FROM {raw_table} WHERE {condition}",
        )
        return spark.table(view)

    def _query(
        self, raw_trips: DataFrame, window: TimeWindow | None, strict: bool
    ) -> tuple[list[str], str]:
        raw_types = get_column_types(raw_trips)
        time_columns = {
            "pickup_datetime": self.service.pickup_time,
            "dropoff_datetime": self.service.dropoff_time,
        }
        raw_names = {
            name: (_RAW_NAMES | time_columns).get(name, name) for name in self.columns
        }
        for required_column in (raw_names[self.required], self.service.pickup_time):
            if required_column not in raw_types:
                raise ValueError(
                    f"Raw {self.service.name} trips must have the column {required_column}"
                )
        column_exprs = {
            name: conform_column_sql(
                raw_types, raw_names[name], target_type, strict=strict
            )
            for name, target_type in self.columns.items()
        }
        condition = f"{column_exprs[self.required]} IS NOT NULL"
        if window:
            condition += f" AND {window.contains_sql(column_exprs['pickup_datetime'])}"
        return [f"{expr} AS {name}" for name, expr in column_exprs.items()], condition


GREEN_STAGING = StagingModel(GREEN, TRIP_COLUMNS, required="vendor_id")
YELLOW_STAGING = StagingModel(
    YELLOW,
    {
        name: type_name
        for name, type_name in TRIP_COLUMNS.items()
        if name not in YELLOW_DEFAULTS
    },
    required="vendor_id",
)
FHV_STAGING = StagingModel(FHV, FHV_TRIP_COLUMNS, required="dispatching_base_num")

STAGING_MODELS = (GREEN_STAGING, YELLOW_STAGING, FHV_STAGING)
