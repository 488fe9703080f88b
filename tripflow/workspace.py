"""Scratch directories and namespaces on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import is_local_session
from tripflow.sinks.catalog import create_namespace
from tripflow.sources.filesystem import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_session(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{_unique_name(prefix)}"


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create an empty namespace located in the shared directory and return its name."""
    name = _unique_name(prefix)
    create_namespace(spark, name, location=f"{shared_root(spark)}/{name}")
    return name


@dataclass(frozen=True)
class ScratchFolder:
    """A directory for intermediate results that are reused within a job."""

    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The returned DataFrame survives executor loss."""
        path = f"{self.folder}/{_unique_name('rows')}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared directory, for results that outlive the caller."""
    return ScratchFolder(new_scratch_path(df.sparkSession, prefix)).store(df)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a new scratch directory and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield ScratchFolder(folder)
    finally:
        filesystem.delete(path, True)
