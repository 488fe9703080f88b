"""Strategies for loading a batch into a target table.

Each strategy creates the table on first use, conforms the batch to its schema by column name and
writes only the affected partitions. All except :func:`append` are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import TimeWindow
from tripflow.operators.frames import cached
from tripflow.operators.lookups import semi_join, anti_join
from tripflow.sinks.layout import Layout
from tripflow.sinks.tables import Table


class DuplicateKeyError(ValueError):
    """Raised when a batch contains multiple rows for a key that must be unique."""


def append(
    table: Table,
    batch_df: DataFrame,
    *,
    add_columns: bool = False,
    shuffle: bool = True,
) -> None:
    """Append all rows. ``add_columns`` enables schema evolution; new columns are null in existing rows."""
    if not table.exists():
        table.replace(batch_df, shuffle=shuffle)
        return
    if add_columns:
        table.add_columns_of(batch_df)
    table.append(table.fit(batch_df), shuffle=shuffle)


def truncate_insert(table: Table, batch_df: DataFrame) -> None:
    """Replace all rows, keeping the table's schema, location and properties."""
    if table.exists():
        table.recover()
        table.overwrite_partitions(table.fit(batch_df), table.partitions())
    else:
        table.replace(batch_df)


def replace_interval(
    table: Table, batch_df: DataFrame, column: str, window: TimeWindow
) -> None:
    """Replace the rows whose date or timestamp ``column`` falls within ``window`` with the batch's rows.

    The whole window is cleared, even where the batch has no data. Batch rows outside it are ignored.
    """
    in_window = window.contains(column)
    if not table.exists():
        table.replace(batch_df.filter(in_window))
        return
    table.recover()
    source_df = table.fit(batch_df).filter(in_window)
    if table.layout.splits_at(column, window):
        window_partitions = [
            partition
            for partition in table.partitions()
            if partition[-1]
            and window.start.date()
            <= date.fromisoformat(partition[-1])
            < window.end.date()
        ]
        table.overwrite_partitions(source_df, window_partitions)
    else:
        outside_window = ~in_window | F.col(column).isNull()
        affected_df = table.read_window(column, window).unionByName(source_df)
        _rewrite_partitions(
            table,
            source_df,
            affected_df,
            lambda df: df.filter(outside_window).unionByName(source_df),
        )


def delete_insert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
) -> None:
    """Delete rows whose key is in the batch or ``deletes_df``, then insert the batch. Duplicate keys are allowed."""
    if not table.exists():
        table.replace(batch_df)
        return
    table.recover()
    if deletes_df is None and set(keys) == set(table.layout.partition_columns):
        table.overwrite_partitions(table.fit(batch_df))
        return
    with cached(table.fit(batch_df)) as source_df:
        _replace_keys(table, source_df, keys, deletes_df)


def merge(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the batch: replace rows with matching keys and insert the rest.

    Raises :class:`DuplicateKeyError` before writing the batch if it contains duplicate keys.
    """
    table.recover()
    exists = table.exists()
    with cached(table.fit(batch_df) if exists else batch_df) as source_df:
        duplicate = (
            source_df.groupBy(*keys)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
            .first()
        )
        if duplicate:
            raise DuplicateKeyError(
                f"The batch for {table.name} repeats the key {duplicate[:-1]}"
            )
        if exists:
            _replace_keys(table, source_df, keys)
        else:
            table.replace(source_df)


def _keys_determine_partition(layout: Layout, keys: Sequence[str]) -> bool:
    """Return whether rows with equal keys always share a partition, so other partitions can be pruned."""
    source_columns = {
        *layout.partition_by,
        *([layout.period.source] if layout.period else []),
    }
    return source_columns <= set(keys)


def _replace_keys(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
) -> None:
    affected_df = changes_df = (
        source_df
        if deletes_df is None
        else source_df.unionByName(table.fit(deletes_df))
    )
    if not _keys_determine_partition(table.layout, keys):
        affected_df = semi_join(table.read(), changes_df, keys).unionByName(source_df)
    _rewrite_partitions(
        table,
        source_df,
        affected_df,
        lambda df: anti_join(df, changes_df, keys).unionByName(source_df),
    )


def _rewrite_partitions(
    table: Table,
    source_df: DataFrame,
    affected_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions that ``affected_df`` falls into by applying ``merge_fn`` to their existing rows."""
    affected_partitions = table.layout.partitions_of(affected_df)
    if affected_partitions & table.partitions():
        table.rewrite_partitions(
            merge_fn(table.read(affected_partitions)), affected_partitions
        )
    elif affected_partitions:
        table.overwrite_partitions(source_df)
