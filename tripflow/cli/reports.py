"""Commands that run reports on raw trips and warehouse tables."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.cli import arguments as common
from tripflow.cli.arguments import command, option, show
from tripflow.plans.audit import queries as audits
from tripflow.plans.reports import queries as reports
from tripflow.plans.reports import raw_trips, star_schema
from tripflow.plans.warehouse.build import Warehouse
from tripflow.schemas import GREEN
from tripflow.sources.raw_tables import RawTables, standardize_time_columns

_SERVICE = option("--service", "green by default", type=common.service, default=GREEN)
_MONTH = option("--month", "the month of the pickups, as yyyy-mm", type=common.month)

# These reports hardcode a date or zone. Dedicated commands run the same queries with user-supplied values.
_FIXED_ARGUMENT_REPORTS = {
    reports.short_trip_count,
    reports.longest_trip_day,
    reports.top_pickup_zone,
    reports.largest_tip_dropoff,
    reports.trips_in_listed_zones,
    reports.best_zone_for_year,
    audits.source_freshness,
}

_PREDEFINED_REPORTS = {
    name: function
    for module in (reports, audits)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function not in _FIXED_ARGUMENT_REPORTS
}


def _trips(raw: RawTables, args: Namespace) -> DataFrame:
    return standardize_time_columns(raw.trips(args.service), args.service)


@command(
    common.RAW,
    _SERVICE,
    _MONTH,
    option("--short-miles", "1 by default", type=float, default=1.0),
)
def trip_lengths(spark: SparkSession, args: Namespace) -> None:
    """Count total and short trips for a month, and find the date of the longest trip."""
    trips_df = _trips(common.get_raw_tables(spark, args), args)
    show(raw_trips.count_short_trips(trips_df, args.month, args.short_miles))
    show(raw_trips.find_longest_trip_day(trips_df, args.month))


@command(
    common.RAW,
    _SERVICE,
    option("--day", "the day of the pickups", type=date.fromisoformat),
)
def top_zone(spark: SparkSession, args: Namespace) -> None:
    """Find the pickup zone with the highest revenue on a given day."""
    raw = common.get_raw_tables(spark, args)
    show(raw_trips.find_highest_grossing_zone(_trips(raw, args), raw.zones(), args.day))


@command(
    common.RAW, _SERVICE, _MONTH, option("--zone", "the exact name of the pickup zone")
)
def largest_tip(spark: SparkSession, args: Namespace) -> None:
    """Find the dropoff zone of the trip with the largest tip for a given pickup zone and month."""
    raw = common.get_raw_tables(spark, args)
    show(
        raw_trips.find_largest_tip_dropoff(
            _trips(raw, args), raw.zones(), args.zone, args.month
        )
    )


@command(
    common.RAW, _SERVICE, option("--zones", "the exact names of the zones", nargs="+")
)
def zone_traffic(spark: SparkSession, args: Namespace) -> None:
    """Count pickups and dropoffs for the given zones."""
    raw = common.get_raw_tables(spark, args)
    show(
        raw_trips.count_trips_by_zone(
            _trips(raw, args), raw.zones(), args.zones
        ).orderBy("location_id")
    )


@command(
    common.NAMESPACE, _SERVICE, option("--year", "the year of the pickups", type=int)
)
def best_zone(spark: SparkSession, args: Namespace) -> None:
    """Query the revenue mart for the zone with the highest revenue in a given year."""
    show(
        star_schema.find_top_revenue_zone(
            Warehouse(spark, args.namespace).read_revenue(),
            args.service.label,
            args.year,
        )
    )


@command(
    option(
        "name",
        f"one of {', '.join(_PREDEFINED_REPORTS)}",
        choices=_PREDEFINED_REPORTS,
        metavar="name",
    ),
    option("--data-dir", "a folder of raw tables, as <table>.parquet"),
    option(
        "--output",
        "a new folder for the whole result; otherwise its first rows are shown",
        default=None,
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or audit."""
    result_df = _PREDEFINED_REPORTS[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df)


COMMANDS = (trip_lengths, top_zone, largest_tip, zone_traffic, best_zone, report)
