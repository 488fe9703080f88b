import random

import pyarrow as pa

from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import add_conflicting_columns
from tripflow.llm.hamming import find_nearest_codes, binary_quantize


def codes(spark, rows):
    def to_int64_words(code):
        unsigned = [
            code >> shift & 2**64 - 1 for shift in range(0, code.bit_length(), 64)
        ]
        return [word - 2**64 * (word >= 2**63) for word in unsigned]

    records = [
        {"id": row_id, "code": None if code is None else to_int64_words(code)}
        for row_id, code in rows
    ]
    schema = pa.schema({"id": pa.int64(), "code": pa.list_(pa.int64())})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_long_codes_in_many_cells_match_brute_force(spark):
    rng = random.Random(3)
    centroids = [rng.getrandbits(80) for _ in range(20)]
    noise_masks = [
        sum(1 << bit for bit in rng.sample(range(80), 6)) for _ in range(600)
    ]
    rows = {
        row_id: rng.choice(centroids) ^ mask for row_id, mask in enumerate(noise_masks)
    }
    rows |= dict.fromkeys(range(-300, 0), centroids[0])
    queries = {row_id: rows[row_id] for row_id in rows if row_id % 50 == 0} | {
        1000: centroids[1] ^ 2**79
    }
    edge_cases = [(None, centroids[1]), (2000, None), (7, rows[7])]
    codes_df = add_conflicting_columns(
        codes(spark, [*rows.items(), *edge_cases]), "distance", "query_id", "segment"
    )
    result_df = find_nearest_codes(
        codes_df, codes(spark, [*queries.items(), *edge_cases[:2]]), k=7, cell_bits=5
    )
    assert collect_sorted_rows(result_df) == brute_force.find_nearest_neighbours(
        rows, queries, 7
    )


def test_returns_all_rows_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = {5: 0b1111, 3: 0b0011, 4: 0b1100, 9: 0}
    queries = {1: 0}
    result_df = find_nearest_codes(
        codes(spark, rows.items()), codes(spark, queries.items()), k=10
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 9, 0),
        (1, 2, 3, 2),
        (1, 3, 4, 2),
        (1, 4, 5, 4),
    ]


def test_empty_codes_or_queries_return_no_rows(spark):
    non_empty_df = codes(spark, [(1, 1)])
    empty_df = codes(spark, [])
    assert (
        find_nearest_codes(empty_df, non_empty_df).collect()
        == find_nearest_codes(non_empty_df, empty_df).collect()
        == []
    )


def test_binary_quantize_sets_bit_for_each_positive_value(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 0.5],
        [-1.0] * 63 + [1.0, 1.0],
        [],
        None,
    ]
    df = spark.createDataFrame(
        pa.table({"vector": pa.array(vectors, pa.list_(pa.float32()))})
    )
    assert [row[0] for row in df.select(binary_quantize("vector")).collect()] == [
        [0b100001],
        [-(2**63), 1],
        None,
        None,
    ]
