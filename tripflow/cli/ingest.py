"""Commands for data ingestion and storage layout."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripflow.cli import arguments as common
from tripflow.cli.arguments import command, option, show, flag_option
from tripflow.functions.times import TimeWindow, as_datetime, month_range
from tripflow.operators.json_tables import DOCUMENT
from tripflow.plans.feeds import books, trips
from tripflow.plans.ingest import conversion, database_loads
from tripflow.plans.ingest.backfill import Backfill
from tripflow.plans.ingest.csv_types import load_typed
from tripflow.plans.maintenance import layouts
from tripflow.schemas import PAYMENT_TYPE_COLUMNS, YELLOW, ZONE_COLUMNS
from tripflow.sinks import loads
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.database import CHUNK_SIZE
from tripflow.sinks.documents import DocumentTables
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table
from tripflow.sources.csv_archive import unpack_files
from tripflow.sources.json_lines import read_documents
from tripflow.sources.keyed import WebRecords, batch_keys
from tripflow.sources.lookup_csv import read_typed_csv
from tripflow.sources.monthly_files import GZIP_CSV, locate_files
from tripflow.sources.paged import WebPages
from tripflow.sources.web import WebClient
from tripflow.workspace import scratch_space

_INPUT = option("--input", "a Parquet file or folder")
_SERVICE = option("--service", "yellow by default", type=common.service, default=YELLOW)
_CSV_FOLDER = option("--csv-folder", "holds <service>_tripdata_<yyyy-mm>.csv.gz")
_PARQUET_FOLDER = option("--parquet-folder", "keeps the converted months between runs")
_CONNECTIONS = option(
    "--connections", "requests in flight", type=int, default=WebClient.connections
)


@command(
    _INPUT,
    common.JDBC_URL,
    option("--table", "the table to replace", default="green_trips"),
    option("--chunk-size", "rows per insert", type=int, default=CHUNK_SIZE),
)
def load_green_trips(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with green trips cast to the declared schema."""
    trips_df = spark.read.parquet(args.input)
    database_loads.load_green_trips(
        trips_df, common.get_database(spark, args), args.table, args.chunk_size
    )


@command(
    common.ZONES_CSV,
    common.JDBC_URL,
    option("--table", "the table to replace", default="zones"),
)
def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the zone lookup."""
    database_loads.load_zones(
        args.zones_csv, common.get_database(spark, args), args.table
    )


@command(common.ZONES_CSV, common.PAYMENTS_CSV, common.NAMESPACE)
def seed_lookups(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the zone and payment lookup tables in the raw namespace."""
    create_namespace(spark, args.namespace)
    for table_name, path, columns in (
        ("taxi_zone_lookup", args.zones_csv, ZONE_COLUMNS),
        ("payment_type_lookup", args.payments_csv, PAYMENT_TYPE_COLUMNS),
    ):
        Table(spark, f"{args.namespace}.{table_name}").replace(
            read_typed_csv(spark, path, columns)
        )


@command(
    _CSV_FOLDER,
    _PARQUET_FOLDER,
    common.SERVICES,
    *common.MONTHS,
    common.NAMESPACE,
    flag_option(
        "--declared-types",
        "give known columns their usual types instead of inferred ones",
    ),
)
def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert new monthly CSV files to Parquet and rebuild the raw tables."""
    converted_files = conversion.ConvertedFiles(spark, args.parquet_folder)
    months = month_range(args.first_month, args.last_month)
    conversion.ingest_csv_files(
        converted_files,
        args.csv_folder,
        args.services,
        months,
        args.namespace,
        declared_types=args.declared_types,
    )
    show(converted_files.log().drop("columns").orderBy("file_name"))


@command(
    _CSV_FOLDER,
    _PARQUET_FOLDER,
    *common.MONTHS,
    common.ZONES_CSV,
    common.PAYMENTS_CSV,
    common.NAMESPACE,
)
def csv_to_mart(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end batch pipeline from monthly CSV files to the revenue mart."""
    conversion.build_mart_from_csv(
        conversion.ConvertedFiles(spark, args.parquet_folder),
        args.csv_folder,
        month_range(args.first_month, args.last_month),
        read_typed_csv(spark, args.zones_csv, ZONE_COLUMNS),
        read_typed_csv(spark, args.payments_csv, PAYMENT_TYPE_COLUMNS),
        args.namespace,
    )


@command(
    _CSV_FOLDER,
    common.SERVICES,
    *common.MONTHS,
    common.NAMESPACE,
    flag_option("--strict", "fail on any reject"),
)
def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Load monthly CSV files into csv_rows using the declared schema, and write rejects to csv_rejects."""
    months = month_range(args.first_month, args.last_month)
    file_names = [
        file.name
        for file in locate_files(
            spark, args.csv_folder, args.services, months, GZIP_CSV
        ).found
    ]
    if not file_names:
        raise SystemExit(f"{args.csv_folder} holds none of these months")
    create_namespace(spark, args.namespace)
    rows_table = Table(spark, f"{args.namespace}.csv_rows")
    rejects_table = Table(spark, f"{args.namespace}.csv_rejects")
    with scratch_space(spark) as scratch:
        load_typed(
            unpack_files(spark, args.csv_folder, file_names, scratch),
            rows_table,
            rejects_table,
            strict=args.strict,
        )
    show(
        rejects_table.read()
        .groupBy("file_name", "column_name", "reason")
        .count()
        .orderBy("file_name", "column_name")
    )


@command(_CSV_FOLDER, common.SERVICES, *common.MONTHS, common.NAMESPACE)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load or reload a range of monthly CSV files, leaving other months unchanged."""
    job = Backfill(spark, args.namespace)
    job.run(args.csv_folder, args.services, args.first_month, args.last_month)
    show(job.report(args.services).orderBy("service", "file_month"))


@command(
    option("--url", "the address of a page, with {page} and optionally {feed} in it"),
    option("--feeds", "the values for {feed}", type=int, nargs="+", default=[1]),
    option("--first-page", "1 by default", type=int, default=1),
    _CONNECTIONS,
    common.NAMESPACE,
)
def ingest_trip_api(spark: SparkSession, args: Namespace) -> None:
    """Fetch trips from a paginated JSON API and overwrite the taxi_trips table."""
    source = WebPages(spark, args.url, args.feeds, WebClient(args.connections))
    show(
        trips.summarize_trips(
            trips.load_trips(spark, source, args.namespace, args.first_page).read()
        )
    )


@command(
    option("--url", "the address of a request, with {keys} in it"),
    option("--keys", "a text file with one key per line"),
    option("--batch-size", "keys per request", type=int, default=50),
    _CONNECTIONS,
    common.NAMESPACE,
)
def ingest_book_api(spark: SparkSession, args: Namespace) -> None:
    """Fetch books by key and overwrite the books table and its child tables."""
    tables = books.get_book_tables(spark, args.namespace)
    batches_df = batch_keys(
        spark.read.text(args.keys).filter(F.col("value") != ""), args.batch_size
    )
    books.load_books(
        WebRecords(args.url, WebClient(args.connections)), batches_df, tables
    )
    show(tables.catalogue())


@command(
    option("--input", "a file or folder with one JSON document per line"),
    option("--table", "the name of the parent table"),
    option(
        "--load-id", "a number for this load; repeating it replaces the load", type=int
    ),
    common.NAMESPACE,
)
def ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Append JSON documents with arbitrary schemas to a parent table and its child tables."""
    tables = DocumentTables(spark, args.namespace, args.table)
    lines_df = read_documents(spark, args.input, args.load_id)
    tables.append(
        lines_df.filter(F.col(DOCUMENT).isNotNull()).drop("line"), args.load_id
    )
    show(tables.catalogue())
    print("Unreadable lines:", lines_df.filter(F.col(DOCUMENT).isNull()).count())


@command(
    _INPUT,
    _SERVICE,
    common.ZONES_CSV,
    option("--output", "a new folder, or one that holds earlier output"),
    option("--files", "how many files to write", type=int, default=4),
    option("--day", "the pickup day to count", type=date.fromisoformat),
)
def rebalance(spark: SparkSession, args: Namespace) -> None:
    """Repartition trips into evenly sized files and show a summary report."""
    trips_df = spark.read.parquet(args.input)
    show(
        layouts.rebalance_and_report(
            trips_df, args.service, args.zones_csv, args.output, args.files, args.day
        )
    )


@command(_INPUT, _SERVICE, option("--table", "the table to create or replace"))
def partition_trips(spark: SparkSession, args: Namespace) -> None:
    """Store trips partitioned by dropoff date and clustered by vendor."""
    Table(spark, args.table, layouts.dropoff_layout(args.service)).replace(
        spark.read.parquet(args.input)
    )


@command(
    option(
        "strategy",
        "how to apply the batch",
        choices=["append", "truncate", "merge", "delete-insert", "interval"],
    ),
    _INPUT,
    option("--table", "the table to load, which is created if need be"),
    option("--partition-by", "the table's partition columns", nargs="+", default=[]),
    option(
        "--key",
        "the key for merge and delete-insert, the time column for interval",
        nargs="+",
        default=[],
    ),
    option(
        "--window",
        "for interval",
        type=as_datetime,
        nargs=2,
        metavar=("START", "END"),
        default=None,
    ),
    flag_option("--add-columns", "first extend the table by the batch's new columns"),
)
def load_batch(spark: SparkSession, args: Namespace) -> None:
    """Load a batch into a table using the selected load strategy."""
    if args.strategy in ("merge", "delete-insert") and not args.key:
        raise SystemExit(f"{args.strategy} needs --key")
    if args.strategy == "interval" and (len(args.key) != 1 or not args.window):
        raise SystemExit("interval needs one --key and a --window")
    table = Table(spark, args.table, Layout(tuple(args.partition_by)))
    batch_df = spark.read.parquet(args.input)
    if args.add_columns and table.exists():
        table.add_columns_of(batch_df)
    strategies = {
        "append": lambda: loads.append(table, batch_df),
        "truncate": lambda: loads.truncate_insert(table, batch_df),
        "merge": lambda: loads.merge(table, batch_df, args.key),
        "delete-insert": lambda: loads.delete_insert(table, batch_df, args.key),
        "interval": lambda: loads.replace_interval(
            table, batch_df, args.key[0], TimeWindow(*args.window)
        ),
    }
    strategies[args.strategy]()


COMMANDS = (
    load_green_trips,
    load_zones,
    seed_lookups,
    ingest_csv,
    csv_to_mart,
    check_csv,
    backfill,
    ingest_trip_api,
    ingest_book_api,
    ingest_json,
    rebalance,
    partition_trips,
    load_batch,
)
