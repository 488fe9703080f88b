"""Incrementally update the trip fact table as monthly Parquet files land in a directory.

The fact table stores a null payment type as 0, but deduplication ranks a null last and a reported 0 first. To tell
them apart, an auxiliary table tracks the reports with an explicit 0. It is append-only, so it does not need to
share a transaction with the fact table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.frames import create_literal_df, union_all
from tripflow.operators.repeated_keys import find_duplicate_keys
from tripflow.plans.warehouse import models
from tripflow.plans.warehouse.fact_loads import FACT_LAYOUT
from tripflow.plans.warehouse.staging import GREEN_STAGING, YELLOW_STAGING
from tripflow.plans.warehouse.trip_tasks import (
    TRIP_TASK_KEY,
    select_best_reports,
    count_by_partition,
    repartition_by_trip,
    key_hash,
    deduplicate_if_skewed,
)
from tripflow.quality.schema import enforce_schema
from tripflow.session import SPLIT_WIDE_PROJECTIONS, session_settings
from tripflow.sinks import loads
from tripflow.sinks.files import UNSORTED_WRITES
from tripflow.sinks.layout import Partition
from tripflow.sinks.tables import Table
from tripflow.sources.monthly_files import (
    PARQUET,
    is_service_file,
    parse_file_month,
    read_by_schema,
)
from tripflow.sources.raw_tables import RawTables
from tripflow.streaming.logs import file_stream
from tripflow.streaming.runs import StreamRun
from tripflow.workspace import ScratchFolder, scratch_space

_STAGING_MODELS = (GREEN_STAGING, YELLOW_STAGING)
_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

_MAX_BROADCAST_KEYS = 500_000

_MERGE_SETTINGS = {
    **UNSORTED_WRITES,
    **SPLIT_WIDE_PROJECTIONS,
    # An input split of this size holds roughly the target number of reports per task.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Hexadecimal trip IDs make up half of a fact file, and the default codec cannot compress them.
    "spark.sql.parquet.compression.codec": "zstd",
}


def bootstrap_from_batch(table: Table, built_from: RawTables) -> None:
    """Backfill the zero-payment table for a fact table that a batch job built from the given raw tables.

    Without this step, streaming merges rank a stored payment type of 0 as null.
    """
    loads.append(
        _zero_payment_table(table),
        _zero_payments(models.LazyModels(built_from).unioned),
    )


def stream_monthly_files(
    folder: str,
    zones: DataFrame,
    payment_types: DataFrame,
    table: Table,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge each new green or yellow file into ``table``, keeping the top-ranked report for each trip.

    The table itself holds the state, so late trips are never dropped and the result matches a full build regardless
    of file order. Only file paths are streamed. Each file is then read with its own schema and staged by column
    name to handle schema drift.
    """
    spark = table.spark
    if table.exists():
        enforce_schema(table.read(), models.FACT_COLUMNS)
    else:
        table.replace(create_literal_df(spark, [], models.FACT_COLUMNS), shuffle=False)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            with scratch_space(spark) as scratch, session_settings(
                spark, _MERGE_SETTINGS
            ):
                _merge_reports(
                    table, _staged(spark, paths), zones, payment_types, scratch
                )

    table_names = ",".join(staging.service.raw_table for staging in _STAGING_MODELS)
    reader = (
        file_stream(spark, files_per_batch).format("binaryFile").schema(_FILE_COLUMNS)
    )
    files = reader.load(f"{folder}/{{{table_names}}}_*.{PARQUET}").select("path")
    return run.start(files.writeStream.foreachBatch(merge_batch))


def _staged(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stage the reports in ``paths``. ``_stray`` flags pickups outside the month in the source file name."""
    is_outside_file_month = ~FACT_LAYOUT.period.value().eqNullSafe(
        parse_file_month("_metadata.file_path")
    )
    return union_all(
        models.tag_service(staging.rows(raw_df), staging).withColumn(
            "_stray", is_outside_file_month
        )
        for staging in _STAGING_MODELS
        for raw_df in read_by_schema(
            spark, [path for path in paths if is_service_file(staging.service, path)]
        )
    )


def _merge_reports(
    table: Table,
    staged: DataFrame,
    zones: DataFrame,
    payment_types: DataFrame,
    scratch: ScratchFolder,
) -> None:
    """Upsert the top-ranked report for each trip, rewriting an existing partition only if one of its trips is updated.

    Reports with a unique trip key are written without a shuffle. Potential duplicates are shuffled once, as are
    reports outside their file's month, which would otherwise produce a small file per task and month.
    """
    layout = table.layout
    reports = staged.drop("_stray")

    def build_facts(*deduped_dfs: DataFrame) -> DataFrame:
        trips = models.enrich_trips(
            union_all(df.select(*reports.columns) for df in deduped_dfs), payment_types
        )
        return enforce_schema(
            models.build_trip_facts(trips, zones), models.FACT_COLUMNS
        )

    table.recover()
    loads.append(_zero_payment_table(table), _zero_payments(reports).distinct())
    row_counts = count_by_partition(layout, reports)[0]
    existing_partitions = table.partitions()
    overlap_counts = {
        partition: count
        for partition, count in row_counts.items()
        if partition in existing_partitions
    }
    candidates = _find_candidate_matches(table, overlap_counts, reports, scratch)
    combined = staged.unionByName(candidates, allowMissingColumns=True)
    duplicate_keys = find_duplicate_keys(
        combined, models.TRIP_KEY, F.col("_stray"), scratch
    )
    upserts = scratch.store(
        _resolve_conflicts(
            table,
            overlap_counts,
            duplicate_keys.matching(reports),
            duplicate_keys.matching(candidates),
        )
    )
    updates = upserts.filter("_replaces")
    update_counts = (
        count_by_partition(layout, updates)[0] if overlap_counts else Counter()
    )
    if update_counts:
        facts = build_facts(layout.within(upserts, update_counts))
        table.rewrite_partitions(
            _get_retained_trips(table, update_counts, updates).unionByName(facts),
            update_counts,
            shuffle=False,
        )
    if overlap_counts:
        unique_reports = duplicate_keys.others(layout.restrict(reports, overlap_counts))
        table.append(
            build_facts(
                unique_reports,
                layout.within(upserts, overlap_counts.keys() - update_counts.keys()),
            ),
            shuffle=False,
        )
    if new_partitions := row_counts.keys() - overlap_counts.keys():
        unique_reports = duplicate_keys.others(layout.restrict(reports, new_partitions))
        table.overwrite_partitions(
            build_facts(unique_reports, layout.within(upserts, new_partitions)),
            shuffle=False,
        )


def _select_broadcast_partitions(row_counts: Mapping[Partition, int]) -> set[Partition]:
    """Return the smallest partitions whose combined key count fits within the broadcast limit."""
    sorted_partitions = sorted(row_counts, key=row_counts.get)
    running_totals = accumulate(map(row_counts.get, sorted_partitions))
    return {
        partition
        for partition, total in zip(sorted_partitions, running_totals)
        if total <= _MAX_BROADCAST_KEYS
    }


def _find_candidate_matches(
    table: Table,
    row_counts: Mapping[Partition, int],
    reports: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the existing trips that may match an incoming report.

    Partitions with few incoming reports are filtered by a broadcast semi join on key hash. The rest are read in full.
    """
    broadcast_partitions = _select_broadcast_partitions(row_counts)
    candidates = table.read(row_counts.keys() - broadcast_partitions).select(
        *reports.columns
    )
    if broadcast_partitions:
        key_hashes = table.layout.restrict(reports, broadcast_partitions).select(
            key_hash().alias("_key")
        )
        matched = table.read(broadcast_partitions).join(
            F.broadcast(key_hashes), key_hash() == F.col("_key"), "left_semi"
        )
        candidates = candidates.unionByName(
            scratch.store(matched.select(*reports.columns))
        )
    return candidates


def _resolve_conflicts(
    table: Table,
    partitions: Collection[Partition],
    reports: DataFrame,
    existing: DataFrame,
) -> DataFrame:
    """Deduplicate ``reports`` against each other and ``existing`` rows from ``partitions``, clustered by month."""
    row_counts, max_copies = count_by_partition(
        table.layout, reports.unionByName(existing)
    )
    incoming = deduplicate_if_skewed(reports, max_copies).withColumn(
        "_stored", F.lit(False)
    )
    candidates = incoming.unionByName(
        _restore_reported_payment_types(table, partitions, existing).withColumn(
            "_stored", F.lit(True)
        )
    )
    return table.layout.with_period(
        _select_upserts(repartition_by_trip(table.layout, candidates, row_counts))
    )


def _restore_reported_payment_types(
    table: Table, partitions: Collection[Partition], existing: DataFrame
) -> DataFrame:
    """Reset defaulted payment types to null in ``existing`` rows, keeping explicitly reported zeros."""
    is_zero = F.col("payment_type").eqNullSafe(models.MISSING_PAYMENT_TYPE)
    explicit_zeros = (
        _zero_payment_table(table).read(partitions).select("report").distinct()
    )
    joined = existing.filter(is_zero).join(
        explicit_zeros, _report_digest() == F.col("report"), "left"
    )
    restored = joined.withColumn(
        "payment_type", F.when(F.col("report").isNotNull(), F.col("payment_type"))
    )
    return existing.filter(~is_zero).unionByName(restored.drop("report"))


def _select_upserts(candidates: DataFrame) -> DataFrame:
    """Return each trip's top-ranked report unless already stored. ``_replaces`` flags updates to existing rows."""
    rank_window = Window.partitionBy(*TRIP_TASK_KEY).orderBy(
        *models.get_dedup_order(), F.desc("_stored")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_position": F.row_number().over(rank_window),
        "_replaces": F.max("_stored").over(unbounded_window),
    }
    return (
        candidates.withColumns(window_columns)
        .filter("_position = 1 AND NOT _stored")
        .drop("_position", "_stored", "_task")
    )


def _get_retained_trips(
    table: Table, update_counts: Mapping[Partition, int], updates: DataFrame
) -> DataFrame:
    """Return the unchanged trips in the updated partitions, clustered for writing.

    Partitions with few updates use a broadcast anti join to avoid a shuffle.
    """

    def get_updated_ids(partitions: Collection[Partition]) -> DataFrame:
        return table.layout.within(updates, partitions).select(
            models.trip_id().alias("trip_id")
        )

    broadcast_partitions = _select_broadcast_partitions(update_counts)
    retained = table.read(broadcast_partitions).join(
        F.broadcast(get_updated_ids(broadcast_partitions)), "trip_id", "left_anti"
    )
    if remaining_partitions := update_counts.keys() - broadcast_partitions:
        retained = retained.unionByName(
            table.layout.gather(
                table.read(remaining_partitions).join(
                    get_updated_ids(remaining_partitions), "trip_id", "left_anti"
                )
            )
        )
    return retained


def _zero_payment_table(table: Table) -> Table:
    return Table(table.spark, f"{table.name}_zero_payments", FACT_LAYOUT)


def _zero_payments(reports: DataFrame) -> DataFrame:
    explicit_zeros = reports.filter(
        F.col("payment_type") == models.MISSING_PAYMENT_TYPE
    )
    return explicit_zeros.select(
        "service_type", "pickup_datetime", _report_digest().alias("report")
    )


def _report_digest() -> Column:
    values = [
        F.col(name).cast("string")
        for name in (*models.TRIP_KEY, *models.TIEBREAK_COLUMNS)
    ]
    return F.md5(F.to_json(F.array(*values)))
