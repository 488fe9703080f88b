import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tripflow.operators.conform import conform_types, conform_to_schema, union_by_name
from tripflow.operators.lookups import semi_join, anti_join
from tripflow.operators.ranking import percentage, share_of_total
from tripflow.operators.running import reverse_cumulative_min
from tripflow.session import session_settings


def test_conform_to_schema_matches_columns_case_insensitively(spark):
    df = make_df(spark, [(2.0, "x"), (2.5, "y")], Count="double", extra="string")
    conformed_df = conform_to_schema(df, {"absent": "date", "count": "bigint"})
    assert conformed_df.dtypes == [("absent", "date"), ("count", "bigint")]
    assert collect_sorted_rows(conformed_df) == [(None, 2), (None, None)]


def test_conform_types_requires_a_declared_column(spark):
    with pytest.raises(ValueError, match="none of the declared"):
        conform_types(spark.range(1), {"fare": "double"})


def test_union_by_name_widens_drifted_types(spark):
    unioned_df = union_by_name(
        [
            make_df(spark, [(1, 7)], Riders="bigint", code="bigint"),
            make_df(spark, [("x", 1.5)], code="string", riders="double"),
            make_df(spark, [(0.5,)], fee="double"),
        ]
    )
    assert unioned_df.dtypes == [
        ("riders", "double"),
        ("code", "string"),
        ("fee", "double"),
    ]
    assert collect_sorted_rows(unioned_df) == [
        (1.0, "7", None),
        (1.5, "x", None),
        (None, None, 0.5),
    ]


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], k="bigint")
    right_df = make_df(spark, [(1,), (1,), (None,)], k="bigint")
    assert collect_sorted_rows(semi_join(left_df, right_df, ["k"])) == [(1,), (None,)]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["k"])) == [(2,)]


def test_percentage_rounds_half_up(spark):
    df = make_df(
        spark,
        [(1, 800), (2, 3), (5, 5), (10**15 - 1, 8 * 10**17)],
        part="bigint",
        whole="bigint",
    )
    shares = df.select(percentage(F.col("part"), F.col("whole"))).collect()
    assert [share for (share,) in shares] == [
        Decimal(text) for text in ("0.13", "66.67", "100.00", "0.12")
    ]


def test_share_of_total_ranks_across_range_partitions(spark):
    names = random.Random(2).choices([None, *(f"type {i}" for i in range(300))], k=1000)
    ranked_counts = sorted(
        Counter(names).items(), key=lambda item: (-item[1], item[0] is None, item[0])
    )
    df = make_df(spark, zip(names), name="string")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shares_df = share_of_total(df, "name", "uses")
    assert len(shares_df.inputFiles()) > 1
    assert collect_sorted_rows(shares_df, "place", "name", "uses", "percentage") == [
        (rank, name, count, Decimal(count) / 10)
        for rank, (name, count) in enumerate(ranked_counts, 1)
    ]
    assert share_of_total(df.limit(0), "name", "uses").collect() == []


def test_reverse_cumulative_min_propagates_across_blocks(spark):
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-300, 300), 120), reverse=True)
    values = [
        None,
        *(
            rng.choice([None, position + rng.randrange(80)])
            for position in positions[1:]
        ),
    ]
    expected = accumulate(
        values, lambda *pair: min((v for v in pair if v is not None), default=None)
    )
    result_df = reverse_cumulative_min(
        make_df(spark, zip(positions, values), p="bigint", v="bigint"),
        "p",
        "v",
        block_size=16,
    )
    assert collect_sorted_rows(result_df) == sorted(zip(positions, expected))
