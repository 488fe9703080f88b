from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    add_conflicting_columns,
)
from tripflow.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 16, 17, 1025])
def test_permutation_is_a_bijection_with_an_inverse(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = collect_sorted_rows(
        permuted_df.withColumn("back", permutation.row_number_at(F.col("position")))
    )
    assert (
        sorted(row[1] for row in rows) == [row[2] for row in rows] == list(range(size))
    )


def test_different_seeds_give_uncorrelated_permutations_beyond_double_precision(spark):
    size = 2**54
    permutation_a = FeistelPermutation(size, 1)
    permutation_b = FeistelPermutation(size, 2)
    permuted_df = spark.range(size - 2000, size).select(
        "id",
        *(
            permutation.position_of(F.col("id"))
            for permutation in (permutation_a, permutation_b)
        ),
    )
    rows = np.array(
        collect_sorted_rows(
            permuted_df.toDF("id", "one", "other").withColumn(
                "back", permutation_a.row_number_at(F.col("one"))
            )
        )
    )
    assert (rows[:, 0] == rows[:, 3]).all()
    assert np.abs(np.corrcoef(rows[:, :3].argsort(axis=0).T) - np.eye(3)).max() < 0.08


def test_shards_are_balanced_contiguous_deterministic_and_written_in_order(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 20, "long " * 200_000]),
        *[(7, "copy")] * 70,
        (None, "b"),
        (None, "a"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "shard", "key", "partition", "position"
    )
    sharded_df = assign_shards(docs_df, 5, seed=9)
    assignments = collect_sorted_rows(
        sharded_df, "slot", "shard", "row_number", "doc_id", "text"
    )
    assert [row[:2] for row in assignments] == [
        divmod(position, 5) for position in range(len(rows))
    ]
    assert Counter(row[3:] for row in assignments) == Counter(rows)
    ordered_doc_ids = [row[3] for row in sorted(assignments, key=lambda row: row[2])]
    assert ordered_doc_ids == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    resharded_df = assign_shards(docs_df.repartition(3), 5, seed=9)
    assert (
        collect_sorted_rows(
            resharded_df, "slot", "shard", "row_number", "doc_id", "text"
        )
        == assignments
    )
    assert_no_python_udfs(sharded_df)

    write_shards(sharded_df.select("shard", "slot", "text"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    texts = [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
    assert texts == [row[4] for row in assignments if row[1] == 3]


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
