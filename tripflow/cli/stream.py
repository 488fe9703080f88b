"""Commands that publish and consume trip messages, or stream files from a directory."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from tripflow.cli import arguments as common
from tripflow.cli.arguments import Option, command, option, show, flag_option
from tripflow.plans.warehouse.fact_loads import FACT_LAYOUT
from tripflow.plans.warehouse.models import build_zone_dimension
from tripflow.schemas import PAYMENT_TYPE_COLUMNS, ZONE_COLUMNS
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table
from tripflow.sources.lookup_csv import read_typed_csv
from tripflow.sources.raw_tables import RawFolder
from tripflow.streaming import jobs
from tripflow.streaming.fact_stream import stream_monthly_files, bootstrap_from_batch
from tripflow.streaming.lateness import LatenessCounts
from tripflow.streaming.logs import KafkaTopic, ParquetLog, TextLog
from tripflow.streaming.messages import encode_trips
from tripflow.streaming.runs import StreamRun
from tripflow.streaming.targets import DatabaseTarget, KeyedTarget, TableTarget


def message_log(uri: str) -> KafkaTopic | ParquetLog | TextLog:
    if uri.startswith("kafka://"):
        bootstrap_servers, topic = uri.removeprefix("kafka://").split("/")
        return KafkaTopic(bootstrap_servers, topic)
    return ParquetLog(uri) if uri.rstrip("/").endswith(".parquet") else TextLog(uri)


def destination(uri: str) -> KafkaTopic | TextLog:
    log = message_log(uri)
    if isinstance(log, ParquetLog):
        raise ArgumentTypeError("a Parquet log can only be read")
    return log


def timed_log(uri: str) -> KafkaTopic | ParquetLog:
    log = message_log(uri)
    if isinstance(log, TextLog):
        raise ArgumentTypeError(
            "a folder of text files does not record when messages arrived"
        )
    return log


_SOURCE = option(
    "--source",
    "a text folder, a <name>.parquet log, or kafka://<servers>/<topic>",
    type=message_log,
)

_RUN_OPTIONS = (
    option("--checkpoint", "a shared folder from which the job resumes"),
    flag_option("--live", "keep running instead of stopping at the end of the backlog"),
    flag_option(
        "--close-windows",
        "close windows as a live job does, so that the state of repeated runs stays small",
    ),
    option(
        "--watermark-delay",
        "how long a closing window waits for late trips",
        default=StreamRun.watermark_delay,
    ),
    option("--interval", "how often a live job commits", default=StreamRun.interval),
    option(
        "--batch-limit",
        "the most files, or Kafka messages, in one batch",
        type=int,
        default=None,
    ),
)


def _target_options(table: str) -> tuple[Option, Option]:
    return (
        option("--table", f"{table} by default", default=table),
        option(
            "--jdbc-url",
            "keep the table in this database instead of the catalog",
            default=None,
        ),
    )


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(
        args.checkpoint,
        args.live,
        args.watermark_delay,
        args.interval,
        close_windows=args.close_windows,
    )


def _build_source(args: Namespace) -> KafkaTopic | ParquetLog | TextLog:
    if not args.batch_limit:
        return args.source
    if isinstance(args.source, KafkaTopic):
        return replace(
            args.source, options={"maxOffsetsPerTrigger": str(args.batch_limit)}
        )
    return replace(args.source, files_per_batch=args.batch_limit)


def _build_target(spark: SparkSession, args: Namespace, layout: Layout) -> KeyedTarget:
    if args.jdbc_url:
        return DatabaseTarget(common.get_database(spark, args), args.table)
    return TableTarget(Table(spark, args.table, layout))


def _build_window_target(spark: SparkSession, args: Namespace) -> KeyedTarget:
    return _build_target(spark, args, jobs.DAILY_WINDOW_LAYOUT)


@command(
    option("--input", "green trips as Parquet"),
    option(
        "--destination", "a text folder or kafka://<servers>/<topic>", type=destination
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON message per green trip."""
    args.destination.publish(encode_trips(spark.read.parquet(args.input)))


@command(
    _SOURCE, option("--miles", "5 by default", type=float, default=jobs.LONG_TRIP_MILES)
)
def count_long_trips(spark: SparkSession, args: Namespace) -> None:
    """Count all messages and the trips that exceed a distance threshold."""
    show(jobs.count_long_trips(spark, args.source, args.miles))


@command(
    _SOURCE,
    option("--table", "decoded_messages by default", default="decoded_messages"),
    *_RUN_OPTIONS,
)
def stream_decode(spark: SparkSession, args: Namespace) -> None:
    """Decode every message and append it to a typed table."""
    jobs.store_decoded(
        spark, _build_source(args), args.table, _build_stream_run(args)
    ).awaitTermination()


@command(_SOURCE, *_target_options("pickup_location_counts"), *_RUN_OPTIONS)
def stream_pickups(spark: SparkSession, args: Namespace) -> None:
    """Count trips per five-minute window and pickup location."""
    jobs.count_pickups(
        spark,
        _build_source(args),
        _build_window_target(spark, args),
        _build_stream_run(args),
    ).awaitTermination()


@command(_SOURCE, *_target_options("session_window_counts"), *_RUN_OPTIONS)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group trips into session windows per pickup location."""
    target = _build_target(spark, args, jobs.DAILY_SESSION_LAYOUT)
    jobs.track_sessions(
        spark, _build_source(args), target, _build_stream_run(args)
    ).awaitTermination()


@command(_SOURCE, *_target_options("hourly_tips"), *_RUN_OPTIONS)
def stream_tips(spark: SparkSession, args: Namespace) -> None:
    """Sum tips per one-hour tumbling window."""
    jobs.sum_hourly_tips(
        spark,
        _build_source(args),
        _build_window_target(spark, args),
        _build_stream_run(args),
    ).awaitTermination()


@command(
    _SOURCE, common.ZONES_CSV, *_target_options("daily_zone_totals"), *_RUN_OPTIONS
)
def stream_zone_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running daily totals per pickup zone."""
    zones_df = read_typed_csv(spark, args.zones_csv, ZONE_COLUMNS)
    jobs.total_by_zone(
        _build_source(args),
        zones_df,
        _build_target(spark, args, jobs.ZONE_TOTAL_LAYOUT),
        _build_stream_run(args),
    ).awaitTermination()


@command(
    option(
        "--source", "a <name>.parquet log or kafka://<servers>/<topic>", type=timed_log
    ),
    option("--table", "pickup_lateness by default", default="pickup_lateness"),
    option(
        "--delay-seconds",
        "the watermark delay to assess",
        type=int,
        default=LatenessCounts.delay_seconds,
    ),
    *_RUN_OPTIONS,
)
def stream_lateness(spark: SparkSession, args: Namespace) -> None:
    """Count the late messages that a watermark would drop from each window."""
    lateness_counts = LatenessCounts(
        Table(spark, args.table, jobs.DAILY_WINDOW_LAYOUT),
        delay_seconds=args.delay_seconds,
    )
    lateness_counts.consume(
        _build_source(args), _build_stream_run(args)
    ).awaitTermination()


@command(
    option("--folder", "receives <service>_tripdata_<yyyy-mm>.parquet"),
    common.ZONES_CSV,
    common.PAYMENTS_CSV,
    option("--table", "streamed_fact_trips by default", default="streamed_fact_trips"),
    option(
        "--built-from",
        "on the first run over a batch-built table: its folder of raw tables",
        default=None,
    ),
    *_RUN_OPTIONS,
)
def stream_facts(spark: SparkSession, args: Namespace) -> None:
    """Merge new monthly files into a fact table as they arrive."""
    zones_df = build_zone_dimension(read_typed_csv(spark, args.zones_csv, ZONE_COLUMNS))
    payment_types_df = read_typed_csv(spark, args.payments_csv, PAYMENT_TYPE_COLUMNS)
    table = Table(spark, args.table, FACT_LAYOUT)
    if args.built_from:
        bootstrap_from_batch(table, RawFolder(spark, args.built_from))
    stream_monthly_files(
        args.folder,
        zones_df,
        payment_types_df,
        table,
        _build_stream_run(args),
        args.batch_limit,
    ).awaitTermination()


COMMANDS = (
    publish,
    count_long_trips,
    stream_decode,
    stream_pickups,
    stream_sessions,
    stream_tips,
    stream_zone_totals,
    stream_lateness,
    stream_facts,
)
