"""Compact the small files created by frequent appends to a table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import create_literal_df
from tripflow.sinks.catalog import describe_table
from tripflow.sinks.files import BYTES_PER_MB, list_parquet_files
from tripflow.sinks.layout import Partition, parse_partition
from tripflow.sinks.tables import Table

SMALL_FILE_MB = 8
TARGET_FILE_MB = 128


class PartitionFileStats(NamedTuple):
    files: int
    megabytes: float


def get_partition_file_stats(table: Table) -> dict[Partition, PartitionFileStats]:
    """Return the file count and total size of each partition that has data files, without opening them."""
    depth = len(table.layout.partition_columns)
    partition_dir = F.array_join(
        F.slice(F.split("path", "/"), -depth - 1, depth), "/"
    ).alias("folder")
    files_df = list_parquet_files(
        table.spark, describe_table(table.spark, table.name)["location"]
    )
    totals = (
        files_df.groupBy(partition_dir)
        .agg(F.count("*"), F.sum("length") / BYTES_PER_MB)
        .collect()
    )
    stats = {
        parse_partition(path): PartitionFileStats(*metrics) for path, *metrics in totals
    }
    return {
        partition: stats[partition]
        for partition in table.partitions()
        if partition in stats
    }


def compact(
    table: Table,
    small_file_mb: float = SMALL_FILE_MB,
    target_file_mb: float = TARGET_FILE_MB,
) -> set[Partition]:
    """Compact partitions into as few files as ``target_file_mb`` allows and return the rewritten partitions.

    A partition is rewritten only if that reduces its file count and its mean file size is at most ``small_file_mb``.
    An interrupted compaction is completed by the next change to the table.
    """
    table.recover()
    target_counts = {
        partition: target_count
        for partition, (file_count, size_mb) in get_partition_file_stats(table).items()
        if (target_count := math.ceil(size_mb / target_file_mb)) < file_count
        and size_mb / file_count <= small_file_mb
    }
    if target_counts:
        table.rewrite_partitions(
            _repartition_for_compaction(table, target_counts),
            target_counts.keys(),
            shuffle=False,
        )
    return set(target_counts)


def _repartition_for_compaction(
    table: Table, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Read the given partitions and distribute each round-robin over as many tasks as its target file count."""
    df = table.read(file_counts.keys())
    partition_columns = table.layout.partition_columns
    counts_df = create_literal_df(
        table.spark,
        file_counts.items(),
        {"_partition": "array<string>", "_files": "int"},
    )
    partition_key = F.array(
        *(F.col(name).cast("string") for name in partition_columns)
    ).cast("array<string>")
    return (
        table.layout.with_period(df)
        .withColumns(
            {"_partition": partition_key, "_turn": F.monotonically_increasing_id()}
        )
        .join(F.broadcast(counts_df), "_partition")
        .repartition(
            sum(file_counts.values()),
            *partition_columns,
            F.col("_turn") % F.col("_files"),
        )
        .select(*(df[index] for index in range(len(df.columns))))
    )
