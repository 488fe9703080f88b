"""Test the shuffle and write volume of the streaming trip merge. All trips are synthetic."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_trip, write_parquet, write_raw_folder
from tests.shuffles import measure_shuffle_bytes, measure_output_rows
from tripflow.operators import repeated_keys
from tripflow.plans.warehouse.fact_loads import (
    FACT_LAYOUT,
    build_facts_from_raw,
    read_facts,
)
from tripflow.plans.warehouse.models import build_zone_dimension
from tripflow.schemas import GREEN
from tripflow.sinks.tables import Table
from tripflow.sources.raw_tables import RawFolder
from tripflow.streaming.fact_stream import stream_monthly_files
from tripflow.streaming.runs import StreamRun
from tripflow.workspace import ScratchFolder


@pytest.fixture
def table(spark, namespace):
    return Table(spark, f"{namespace}.facts", FACT_LAYOUT)


@pytest.fixture
def deliver(table, tmp_path):
    def merge_file(raw, month, trips):
        write_parquet(
            tmp_path / "files" / f"green_tripdata_{month}.parquet", trips, GREEN.columns
        )
        run = StreamRun(str(tmp_path / "checkpoint"))
        stream_monthly_files(
            str(tmp_path / "files"),
            build_zone_dimension(raw.zones()),
            raw.payment_types(),
            table,
            run,
        )

    return merge_file


def make_distinct_trips(pickup, count):
    random_amount = partial(random.Random(3).uniform, 0, 100)
    return [
        make_trip(
            pickup,
            pulocationid=location,
            fare_amount=random_amount(),
            tip_amount=random_amount(),
            total_amount=random_amount(),
        )
        for location in range(count)
    ]


def test_shuffles_only_keys_for_trips_without_duplicates(
    spark, tmp_path, table, deliver
):
    trips = [
        *make_distinct_trips("2019-01-01", 5000),
        make_trip("2019-01-01", 5),
        make_trip("2018-12-31"),
    ]
    raw = RawFolder(spark, write_raw_folder(tmp_path / "raw", trips))
    assert measure_shuffle_bytes(
        spark, lambda: deliver(raw, "2019-01", trips)
    ) < 20 * len(trips)
    assert Counter(read_facts(table).collect()) == Counter(
        build_facts_from_raw(raw).collect()
    )


def test_month_with_early_arriving_record_is_written_once(
    spark, tmp_path, table, deliver
):
    january = [make_trip("2019-01-31"), make_trip("2019-02-01", 20)]
    february = make_distinct_trips("2019-02-01", 1000)
    raw = RawFolder(spark, write_raw_folder(tmp_path / "raw", january + february))
    deliver(raw, "2018-12", [])
    deliver(raw, "2019-01", january)
    assert (
        1000
        <= measure_output_rows(spark, lambda: deliver(raw, "2019-02", february))
        < 1020
    )
    assert Counter(read_facts(table).collect()) == Counter(
        build_facts_from_raw(raw).collect()
    )


@pytest.mark.parametrize(("word_bits", "least_others"), [(20, 1790), (3, 1), (0, 0)])
def test_duplicate_key_filter_has_no_false_negatives_even_when_saturated(
    spark, tmp_path, monkeypatch, word_bits, least_others
):
    monkeypatch.setattr(repeated_keys, "_WORD_BITS", word_bits)
    keys = [*range(2000), *range(200), None, None]
    keys_df = make_df(spark, [(key,) for key in keys], key="bigint")
    key_filter = repeated_keys.find_duplicate_keys(
        keys_df, ["key"], F.col("key") == 1999, ScratchFolder(str(tmp_path))
    )
    matched_keys, unmatched_keys = (
        [row.key for row in filter_fn(keys_df).collect()]
        for filter_fn in (key_filter.matching, key_filter.others)
    )
    assert Counter(matched_keys + unmatched_keys) == Counter(keys)
    assert (
        set(unmatched_keys) <= set(range(200, 1999))
        and len(unmatched_keys) >= least_others
    )
    assert key_filter.words.count() <= 2**word_bits
