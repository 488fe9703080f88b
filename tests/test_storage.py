"""Tests for file output, external tables and the shared workspace directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_raw_trips_df, make_trip, write_lines
from tests.comparison import collect_sorted_rows
from tests.shuffles import measure_shuffle_rows
from tripflow import workspace
from tripflow.plans.maintenance import layouts
from tripflow.session import run_concurrently, session_settings
from tripflow.sinks.catalog import register_external_table
from tripflow.sinks.files import BYTES_PER_MB, file_stats, write_balanced
from tripflow.sources.filesystem import list_names


def test_write_balanced_overwrites_existing_output(spark, tmp_path):
    write_balanced(spark.range(10), str(tmp_path), 2)
    assert write_balanced(spark.range(4000), str(tmp_path), 4).count() == 4000
    files = list(tmp_path.glob("*.parquet"))
    assert [pq.read_metadata(path).num_rows for path in files] == pytest.approx(
        [1000] * 4, abs=20
    )
    mean_size_mb = sum(path.stat().st_size for path in files) / 4 / BYTES_PER_MB
    assert collect_sorted_rows(file_stats(spark, str(tmp_path))) == [
        (4, pytest.approx(mean_size_mb))
    ]


@pytest.mark.parametrize("file_count", [3, 4])
def test_skewed_input_is_balanced_without_shuffle(spark, tmp_path, file_count):
    skewed_df = (
        spark.range(5000, numPartitions=5)
        .filter("id < 1000 OR id % 100 = 0")
        .selectExpr("nullif(id % 2, 0) AS odd")
    )
    assert (
        measure_shuffle_rows(
            spark, lambda: write_balanced(skewed_df, str(tmp_path), file_count)
        )
        == 0
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*.parquet")
    ]
    assert row_counts == pytest.approx([1040 / file_count] * file_count, abs=2)
    assert dict(spark.read.parquet(str(tmp_path)).groupBy("odd").count().collect()) == {
        1: 500,
        None: 540,
    }


def test_write_balanced_preserves_schema_for_empty_input(spark, tmp_path):
    write_balanced(spark.range(10), str(tmp_path), 2)
    assert write_balanced(spark.range(0), str(tmp_path), 4).count() == 0
    assert [pq.read_schema(path).names for path in tmp_path.glob("*.parquet")] == [
        ["id"]
    ]


def test_write_balanced_refuses_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    written_df = write_balanced(spark.range(10), str(tmp_path), 2)
    with pytest.raises(ValueError, match="Refusing"):
        write_balanced(written_df, str(tmp_path), 4)
    notes_path = write_lines(tmp_path / "notes.txt", "keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        write_balanced(spark.range(10), str(tmp_path), 4)
    assert Path(notes_path).exists()
    assert written_df.count() == 10


def test_dropping_external_table_preserves_files_and_managed_copy(
    spark, namespace, tmp_path
):
    external_table = f"{namespace}.external"
    managed_table = f"{namespace}.managed"
    location = str(tmp_path / "files")
    layouts.publish_external_table(
        make_raw_trips_df(spark, [make_trip("2019-01-01"), make_trip("2019-02-01")]),
        location,
        external_table,
    )
    layouts.copy_to_managed_table(spark, external_table, managed_table)
    spark.sql(f"DROP TABLE {external_table}")
    assert (
        spark.read.parquet(location).count() == spark.table(managed_table).count() == 2
    )
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, managed_table, location)


def test_scratch_space_uses_shared_root_and_deletes_only_its_own_directory(spark):
    materialized_df = workspace.materialize(spark.range(3), "kept")
    with workspace.scratch_space(spark) as scratch:
        assert scratch.store(spark.range(5)).count() == 5
    parent, _, name = scratch.folder.rpartition("/")
    assert parent == workspace.shared_root(spark)
    assert name not in list_names(spark, parent)
    assert materialized_df.count() == 3


def test_session_settings_are_restored_on_exit(spark):
    conf_before = spark.conf.getAll
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tripflow.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == conf_before


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
