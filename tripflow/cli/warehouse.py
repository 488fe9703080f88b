"""Commands that build, maintain and test the warehouse."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tripflow.cli import arguments as common
from tripflow.cli.arguments import command, option, show, flag_option
from tripflow.functions.times import TimeWindow, as_datetime
from tripflow.operators.frames import cached
from tripflow.plans.audit.quarantine import publish_passing_trips
from tripflow.plans.audit.reconciliation import check_raw_freshness
from tripflow.plans.audit.suites import WAREHOUSE_SUITE, write_test_report
from tripflow.plans.interval.run import IntervalTables, run_interval
from tripflow.plans.warehouse import refresh
from tripflow.plans.warehouse.build import (
    DEVELOPMENT_WINDOW,
    Warehouse,
    build_star_schema,
    build_warehouse,
)
from tripflow.plans.warehouse.fact_loads import build_facts_from_raw, load_facts
from tripflow.plans.warehouse.reissue import apply_reissued_files
from tripflow.plans.warehouse.staging import GREEN_STAGING, YELLOW_STAGING
from tripflow.quality.freshness import ERROR_AFTER, WARN_AFTER
from tripflow.quality.suite import describe_failures
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.compaction import SMALL_FILE_MB, TARGET_FILE_MB, compact
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import raw_layout

_LOOKBACK = option(
    "--lookback-days",
    "how far back to merge late trips",
    type=common.days,
    default=timedelta(0),
)

_STAGING = {
    staging.service.name: staging for staging in (GREEN_STAGING, YELLOW_STAGING)
}


@command(
    common.RAW,
    common.NAMESPACE,
    common.FULL_REFRESH,
    _LOOKBACK,
    flag_option("--strict", "fail on a raw value that does not fit its staged type"),
)
def build(spark: SparkSession, args: Namespace) -> None:
    """Build all models, from the staging views to the revenue mart."""
    raw = common.get_raw_tables(spark, args)
    warehouse = build_warehouse(
        raw,
        args.namespace,
        full_refresh=args.full_refresh,
        lookback=args.lookback_days,
        strict=args.strict,
    )
    show(warehouse.summary())


@command(
    common.RAW,
    option("--namespace", "dev by default", default="dev"),
    option(
        "--start",
        "the first pickup time",
        type=as_datetime,
        default=DEVELOPMENT_WINDOW.start,
    ),
    option("--end", "excluded", type=as_datetime, default=DEVELOPMENT_WINDOW.end),
)
def dev_build(spark: SparkSession, args: Namespace) -> None:
    """Build a development copy of the star schema, limited to a pickup time window."""
    build_star_schema(
        common.get_raw_tables(spark, args),
        args.namespace,
        TimeWindow(args.start, args.end),
    )


@command(common.RAW, common.NAMESPACE, common.FULL_REFRESH, _LOOKBACK)
def update_facts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge trips newer than the fact table's latest pickup time."""
    create_namespace(spark, args.namespace)
    table = Warehouse(spark, args.namespace).facts
    facts_df = build_facts_from_raw(common.get_raw_tables(spark, args))
    load_facts(
        table, facts_df, lookback=args.lookback_days, full_refresh=args.full_refresh
    )


@command(common.RAW, common.NAMESPACE, _LOOKBACK)
def update(spark: SparkSession, args: Namespace) -> None:
    """Load new trips and refresh the vendor dimension and the affected months of the revenue mart."""
    create_namespace(spark, args.namespace)
    warehouse = Warehouse(spark, args.namespace)
    refresh.refresh_facts_and_revenue(
        warehouse, common.get_raw_tables(spark, args), args.lookback_days
    )
    warehouse.store_vendors()


@command(common.RAW, common.NAMESPACE, *common.MONTHS)
def rebuild_months(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of pickup months in an existing warehouse, including all late-arriving trips."""
    warehouse = Warehouse(spark, args.namespace)
    refresh.rebuild_months(
        warehouse, common.get_raw_tables(spark, args), args.first_month, args.last_month
    )
    warehouse.store_vendors()


@command(
    common.NAMESPACE,
    option(
        "--small-file-mb",
        "the mean size to merge below",
        type=float,
        default=SMALL_FILE_MB,
    ),
    option(
        "--target-file-mb",
        "the size to merge up to",
        type=float,
        default=TARGET_FILE_MB,
    ),
)
def compact_facts(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files created by frequent updates to the fact table."""
    compacted_partitions = compact(
        Warehouse(spark, args.namespace).facts, args.small_file_mb, args.target_file_mb
    )
    print("Compacted partitions:", len(compacted_partitions))


@command(common.RAW, common.NAMESPACE)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish trips that pass the data quality tests and quarantine the rest with their failure reasons."""
    trips_df = publish_passing_trips(common.get_raw_tables(spark, args), args.namespace)
    show(
        trips_df.groupBy("status", "failed_tests")
        .count()
        .orderBy("status", "failed_tests")
    )


@command(
    option("--input", "the reissued rows with their file_month, as Parquet"),
    option("--service", "whose files they are", choices=_STAGING),
    option("--raw-namespace", "holds the service's raw table"),
    common.NAMESPACE,
)
def reissue(spark: SparkSession, args: Namespace) -> None:
    """Apply reissued monthly files and rebuild the affected months of the fact table and revenue mart."""
    warehouse = Warehouse(spark, args.namespace)
    staging = _STAGING[args.service]
    raw_table = Table(
        spark,
        f"{args.raw_namespace}.{staging.service.raw_table}",
        raw_layout(staging.service),
    )
    affected_partitions = apply_reissued_files(
        warehouse, raw_table, staging, spark.read.parquet(args.input)
    )
    warehouse.store_vendors()
    print(
        "Refreshed months:",
        *sorted(month or "undated" for _, month in affected_partitions),
    )


@command(
    common.NAMESPACE,
    flag_option("--stored-only", "skip the tests of models that were not built"),
)
def test(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality tests and write the results to test_report; exit with 1 if any test fails."""
    warehouse = Warehouse(spark, args.namespace)
    models = warehouse.models()
    suite = {
        model: checks for model, checks in WAREHOUSE_SUITE.items() if model in models
    }
    missing_models = sorted(WAREHOUSE_SUITE.keys() - suite.keys())
    if not suite or (missing_models and not args.stored_only):
        raise SystemExit(
            f"{args.namespace} lacks {', '.join(missing_models)}; run build, or test with --stored-only"
        )
    report_df = write_test_report(models, warehouse.table("test_report"), suite)
    show(report_df.orderBy("model", "test_name", "column_name"))
    return 1 if describe_failures(report_df) else 0


@command(
    common.RAW,
    option(
        "--at",
        "the wall-clock time of the check; now by default",
        type=as_datetime,
        default=None,
    ),
    option("--warn-hours", "24 by default", type=common.hours, default=WARN_AFTER),
    option("--error-hours", "48 by default", type=common.hours, default=ERROR_AFTER),
)
def freshness(spark: SparkSession, args: Namespace) -> int:
    """Check the freshness of each raw trip table; exit with 1 if any has an error status."""
    raw = common.get_raw_tables(spark, args)
    check_time = args.at or datetime.now()
    with cached(
        check_raw_freshness(raw, [check_time], args.warn_hours, args.error_hours)
    ) as freshness_df:
        show(freshness_df)
        return 0 if freshness_df.filter("status = 'error'").isEmpty() else 1


@command(
    option("--folder", "holds <service>_tripdata_<yyyy-mm>.parquet"),
    option(
        "--payments-csv",
        "the payment lookup, with the header payment_type_id,payment_type_name",
    ),
    *common.WINDOW,
    common.SERVICES,
    common.NAMESPACE,
    common.FULL_REFRESH,
    flag_option(
        "--fetch-overlapped",
        "also fetch the file of a month that began before the window",
    ),
)
def daily_report(spark: SparkSession, args: Namespace) -> None:
    """Ingest and stage trips for a date range, then build the daily report."""
    tables = IntervalTables(spark, args.namespace)
    window = TimeWindow(args.start, args.end)
    options = {
        "full_refresh": args.full_refresh,
        "fetch_overlapped": args.fetch_overlapped,
    }
    run_interval(
        tables, args.folder, args.payments_csv, window, args.services, **options
    )


COMMANDS = (
    build,
    dev_build,
    update_facts,
    update,
    rebuild_months,
    compact_facts,
    reissue,
    test,
    quarantine,
    freshness,
    daily_report,
)
