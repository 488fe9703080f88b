"""The models between staging and the revenue mart, defined as DataFrame transformations.

Chained without materialization, they form a single plan that shuffles trips twice: once for
deduplication, and once, after partial aggregation, for the mart.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.casts import AMOUNT_TYPE, sum_amounts
from tripflow.functions.keys import map_codes, surrogate_key
from tripflow.functions.times import TimeWindow, count_minute_boundaries, month_start
from tripflow.operators.conform import conform_to_schema
from tripflow.operators.dedup import deduplicate_by_key
from tripflow.operators.lookups import join_lookup
from tripflow.plans.warehouse.staging import (
    GREEN_STAGING,
    TRIP_COLUMNS,
    YELLOW_DEFAULTS,
    YELLOW_STAGING,
    StagingModel,
)
from tripflow.schemas import ZONE_COLUMNS
from tripflow.sources.raw_tables import RawTables

# The natural key of a trip, in the order it is hashed into trip_id.
TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")

# The same key with the pickup time first, which sorts fastest.
TIME_FIRST_KEY = tuple(sorted(TRIP_KEY, key=lambda name: name != "pickup_datetime"))

# Tiebreakers for duplicate trip records: earliest dropoff, then highest total, which ranks a charge before
# its refund. The remaining columns sort ascending only to make the result independent of input order.
TIEBREAK_COLUMNS = (
    "dropoff_datetime",
    "total_amount",
    *sorted(set(TRIP_COLUMNS) - {*TRIP_KEY, "dropoff_datetime", "total_amount"}),
)

# The licensed meter vendors, by ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

MISSING_PAYMENT_TYPE = 0
UNKNOWN_PAYMENT = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"

FACT_COLUMNS = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "int",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "trip_duration_minutes": "bigint",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
}

# Maps each revenue column in the mart to the fact column it sums.
REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def tag_service(staged_trips: DataFrame, staging: StagingModel) -> DataFrame:
    """Add ``service_type`` and defaults for missing trip columns to one service's staged trips."""
    missing_columns = {
        name: F.lit(value).cast(TRIP_COLUMNS[name])
        for name, value in YELLOW_DEFAULTS.items()
        if name not in staging.columns
    }
    tagged = staged_trips.withColumns(
        {**missing_columns, "service_type": F.lit(staging.service.label)}
    )
    return tagged.select(*TRIP_COLUMNS, "service_type")


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union the staged green and yellow trips, keeping duplicates."""
    return tag_service(green, GREEN_STAGING).unionByName(
        tag_service(yellow, YELLOW_STAGING)
    )


def trip_id() -> Column:
    return surrogate_key(*TRIP_KEY)


def add_payment_description(
    trips: DataFrame, payment_types: DataFrame, output_column: str
) -> DataFrame:
    """Fill null payment types with the default and join their descriptions. Unknown codes are preserved."""
    filled = trips.withColumn(
        "payment_type", F.coalesce("payment_type", F.lit(MISSING_PAYMENT_TYPE))
    )
    joined = join_lookup(
        filled,
        "payment_type",
        payment_types,
        "payment_type",
        {output_column: "description"},
    )
    return joined.withColumn(
        output_column, F.coalesce(output_column, F.lit(UNKNOWN_PAYMENT))
    )


def _reorder_fact_columns(trips: DataFrame) -> DataFrame:
    input_columns = trips.columns
    declared_columns = [name for name in FACT_COLUMNS if name in input_columns]
    return trips.select(
        *declared_columns, *(name for name in input_columns if name not in FACT_COLUMNS)
    )


def best_reports(
    trips: DataFrame, required_columns: Collection[str] = TIEBREAK_COLUMNS
) -> DataFrame:
    """Deduplicate staged trips, keeping the top-ranked record for each trip key.

    Callers that read only the key and a few other columns can pass them as ``required_columns``. Tiebreaking
    then stops at the last of those columns, so Spark neither reads nor shuffles the later tiebreak columns.
    """
    return deduplicate_by_key(trips, TIME_FIRST_KEY, get_dedup_order(required_columns))


def get_dedup_order(
    required_columns: Collection[str] = TIEBREAK_COLUMNS,
) -> list[Column]:
    """Return the sort order for ranking duplicates, up to the last tiebreaker in ``required_columns``."""
    last_index = max(
        (
            TIEBREAK_COLUMNS.index(name)
            for name in required_columns
            if name not in TRIP_KEY
        ),
        default=0,
    )
    return [
        F.desc_nulls_last(name) if name == "total_amount" else F.asc_nulls_last(name)
        for name in TIEBREAK_COLUMNS[: last_index + 1]
    ]


def enrich_trips(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add the trip ID and payment type description."""
    trips_with_id = trips.withColumn("trip_id", trip_id())
    return _reorder_fact_columns(
        add_payment_description(
            trips_with_id, payment_types, "payment_type_description"
        )
    )


def deduplicate_trips(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return one row per trip. The ID and payment description are added afterwards to avoid shuffling them."""
    return enrich_trips(best_reports(trips), payment_types)


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    return conform_to_schema(zone_lookup, ZONE_COLUMNS).withColumnRenamed(
        "locationid", "location_id"
    )


def build_trip_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add duration, borough and zone names to deduplicated trips. Trips with unmatched locations are kept."""
    for prefix in ("pickup", "dropoff"):
        column_mapping = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone"}
        trips = join_lookup(
            trips, f"{prefix}_location_id", zones, "location_id", column_mapping
        )
    duration = count_minute_boundaries(
        F.col("pickup_datetime"), F.col("dropoff_datetime")
    )
    return _reorder_fact_columns(trips.withColumn("trip_duration_minutes", duration))


def build_vendor_dimension(trips: DataFrame) -> DataFrame:
    """Return the distinct vendor IDs in ``trips`` with their names."""
    return (
        trips.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", map_codes(F.col("vendor_id"), VENDOR_NAMES))
    )


def revenue_by_zone_and_month(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, month and service."""
    return facts.groupBy(
        F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *(sum_amounts(source).alias(name) for name, source in REVENUE_SUMS.items()),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        # Avoid F.avg, which would round the mean of this decimal column to seven places.
        F.try_divide(
            F.sum("trip_distance").cast("double"), F.count("trip_distance")
        ).alias("avg_monthly_trip_distance"),
    )


@dataclass
class LazyModels:
    """Lazily evaluated models over the raw tables, with no intermediate materialization.

    ``window`` filters on pickup time, and ``needed`` is passed to :func:`best_reports` as ``required_columns``.
    """

    raw: RawTables
    window: TimeWindow | None = None
    needed: Collection[str] = TIEBREAK_COLUMNS

    def staged(self, staging: StagingModel) -> DataFrame:
        return staging.rows(self.raw.trips(staging.service), self.window)

    @cached_property
    def unioned(self) -> DataFrame:
        return union_trips(self.staged(GREEN_STAGING), self.staged(YELLOW_STAGING))

    @cached_property
    def best_reports(self) -> DataFrame:
        return best_reports(self.unioned, self.needed)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return enrich_trips(self.best_reports, self.raw.payment_types())

    @cached_property
    def zones(self) -> DataFrame:
        return build_zone_dimension(self.raw.zones())

    @cached_property
    def facts(self) -> DataFrame:
        return build_trip_facts(self.deduplicated, self.zones)

    @cached_property
    def revenue(self) -> DataFrame:
        return revenue_by_zone_and_month(self.facts)
