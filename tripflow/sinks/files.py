"""Write Parquet files directly to directories."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.frames import union_all
from tripflow.session import session_settings
from tripflow.sources.filesystem import list_names
from tripflow.workspace import scratch_space

BYTES_PER_MB = 1024 * 1024

# Matches the directory entries created by a completed or interrupted Parquet write.
_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-.*\.parquet|_SUCCESS)(\.crc)?|_temporary")

_SHARD_COLUMN = "balanced_file_share"

# A task that writes to only a few partitions keeps a writer open for each instead of sorting its rows.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def isolated_commit_settings() -> dict[str, str]:
    """Return settings that make an append commit only the output of its own tasks.

    Hadoop commits all completed tasks under a job's attempt ID, and Spark gives every job the same ID.
    Without these settings, an append would also commit files left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def write_balanced(df: DataFrame, output_dir: str, file_count: int) -> DataFrame:
    """Write ``df`` as ``file_count`` files of nearly equal size and return a DataFrame that reads them.

    Overwrites previous output, but raises an error if the directory contains other files or the input itself.
    Each file must be written by a single task. Its rows are staged as compressed Parquet in a scratch
    directory, which takes a fraction of the bytes of a shuffle.
    """
    spark = df.sparkSession
    existing_names = list_names(spark, output_dir)
    input_names = (
        {path.rpartition("/")[2] for path in df.inputFiles()}
        if existing_names
        else set()
    )
    conflicts = sorted(
        name
        for name in existing_names
        if name in input_names or not _OUTPUT_FILE_PATTERN.fullmatch(name)
    )
    if conflicts:
        raise ValueError(
            f"Refusing to overwrite {output_dir}: {conflicts[0]} is not earlier output"
        )
    if file_count < 1:
        raise ValueError(f"The number of files must be positive, got {file_count}")
    with scratch_space(spark) as scratch:
        shards = _write_round_robin_shards(
            df, f"{scratch.folder}/shares", file_count
        ) or [df.limit(0)]
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        with session_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
            union_all(shard.coalesce(1) for shard in shards).write.mode(
                "overwrite"
            ).parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _write_round_robin_shards(
    df: DataFrame, path: str, num_shards: int
) -> list[DataFrame]:
    """Write each task's rows round-robin to ``num_shards`` shards and return the non-empty shards."""
    spark = df.sparkSession
    # The lower 33 bits are the row number within a task. The offset starts each task on a different shard.
    position = F.monotonically_increasing_id() % 2**33 + F.spark_partition_id()
    with session_settings(spark, UNSORTED_WRITES):
        df.withColumn(_SHARD_COLUMN, position % num_shards).write.partitionBy(
            _SHARD_COLUMN
        ).parquet(path, compression="zstd")
    shard_dirs = sorted(
        name for name in list_names(spark, path) if name.startswith(_SHARD_COLUMN)
    )
    return [
        spark.read.schema(df.schema).parquet(f"{path}/{name}") for name in shard_dirs
    ]


def list_parquet_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the Parquet files in a directory, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def file_stats(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row with the Parquet file count and mean file size."""
    return list_parquet_files(spark, directory).agg(
        F.count("*").alias("file_count"),
        (F.avg("length") / BYTES_PER_MB).alias("avg_file_mb"),
    )
