"""Schemas of the raw inputs, as mappings from column name to Spark type name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]

YELLOW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

GREEN_COLUMNS = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
}

FHV_COLUMNS = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "bigint",
    "affiliated_base_number": "string",
}

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

PAYMENT_TYPE_COLUMNS = {"payment_type": "bigint", "description": "string"}


@dataclass(frozen=True)
class Service:
    """A taxi service type and the schema of its raw trip data."""

    name: str
    label: str
    pickup_time: str
    dropoff_time: str
    columns: ColumnTypes

    @property
    def raw_table(self) -> str:
        return f"{self.name}_tripdata"


YELLOW = Service(
    "yellow", "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", YELLOW_COLUMNS
)
GREEN = Service(
    "green", "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_COLUMNS
)
FHV = Service("fhv", "FHV", "pickup_datetime", "dropoff_datetime", FHV_COLUMNS)

METERED_SERVICES = (GREEN, YELLOW)
ALL_SERVICES = (GREEN, YELLOW, FHV)
