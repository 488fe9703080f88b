import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tripflow.llm.frames import stored_steps
from tripflow.llm.jaccard.components import connected_components
from tripflow.llm.jaccard.join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tripflow.llm.jaccard.regions import join_regions, find_region_edges
from tripflow.llm.jaccard.voronoi import (
    SetIndex,
    join_tile,
    iter_tile_edges,
    assign_voronoi_regions,
)


def generate_overlapping_sets(seed, count):
    """Generate sets that form clusters, chains and singletons. Each is new or a mutated copy of an earlier set."""
    rng, sets = random.Random(seed), []
    for _ in range(count):
        base_set = (
            rng.choice(sets)
            if sets and rng.random() < 0.92
            else set(rng.sample(range(900), 30))
        )
        subset = rng.sample(sorted(base_set), max(5, len(base_set) - rng.randint(0, 6)))
        sets.append({*subset, *rng.sample(range(900), rng.randint(0, 6))})
    return sets


def compute_expected_edges(sets, min_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if 100 * len(left & right) >= min_percent * len(left | right)
    ]


def compute_expected_components(edges):
    return {
        node: label
        for node, label in brute_force.compute_component_labels(edges).items()
        if node != label
    }


@pytest.mark.parametrize("min_percent", [40, 75, 90])
def test_endpoints_of_every_edge_share_a_voronoi_region(min_percent):
    for seed in range(10):
        sets = generate_overlapping_sets(seed, 150)
        arrays = [np.array(sorted(shingles)) for shingles in sets]
        distances, _ = SetIndex(arrays, min_percent).measure(arrays[::10])
        regions = assign_voronoi_regions(distances, distances[:, ::10], min_percent)
        assert all(
            (regions[:, src] & regions[:, dst]).any()
            for src, dst in compute_expected_edges(sets, min_percent)
        )
        assert min_percent < 75 or regions.sum(axis=1).max() < 0.9 * len(sets)


@pytest.mark.parametrize("min_percent", [40, 75, 100])
def test_join_tile_matches_brute_force(min_percent):
    for seed in range(10):
        sets = generate_overlapping_sets(seed, 20 * seed + 1)
        ids = list(range(len(sets)))
        edges = join_tile(
            pa.table(
                {"doc_id": ids, "label": ids, "shingles": list(map(sorted, sets))}
            ),
            min_percent,
        )
        assert dict(zip(*edges.to_pydict().values())) == compute_expected_components(
            compute_expected_edges(sets, min_percent)
        )


@pytest.mark.parametrize("min_percent", [40, 75, 100])
@pytest.mark.parametrize("slices", [1, 2])
def test_tile_emits_all_edges_for_one_slice_and_cross_slice_edges_for_two(
    min_percent, slices
):
    for seed in range(10):
        sets = generate_overlapping_sets(seed, 20 * seed + 1)
        ids = np.arange(len(sets))
        tile = pa.table(
            {"doc_id": ids, "slice": ids % slices, "shingles": list(map(sorted, sets))}
        )
        actual = [
            row
            for batch in iter_tile_edges(tile, min_percent)
            for row in batch.to_pylist()
        ]
        expected = {
            (src, dst)
            for src, dst in compute_expected_edges(sets, min_percent)
            if slices == 1 or (src + dst) % 2
        }
        assert {(row["doc_id"], row["other_id"]) for row in actual} == expected


def test_oversized_region_is_split_and_tiled_without_losing_edges(spark):
    rng = random.Random(5)
    dense_cluster = [
        {*rng.sample(range(1000, 1030), 27), *rng.sample(range(2000, 2040), 3)}
        for _ in range(60)
    ]
    sets = generate_overlapping_sets(5, 90) + dense_cluster
    ids = list(range(len(sets)))
    columns = {
        "region": [7] * len(ids),
        "set_id": ids,
        "doc_id": ids,
        "size": list(map(len, sets)),
    }
    members_df = spark.createDataFrame(
        pa.table({**columns, "shingles": list(map(sorted, sets))})
    )
    with stored_steps(spark) as scratch:
        assert compute_expected_components(
            collect_sorted_rows(join_regions(members_df, 75, 700, scratch))
        ) == compute_expected_components(compute_expected_edges(sets, 75))
        assert collect_sorted_rows(
            find_region_edges(members_df, 75, 700, scratch), "doc_id", "other_id"
        ) == compute_expected_edges(sets, 75)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (77, 77),
        (101, 500),
    ]
    with stored_steps(spark) as scratch:
        components_df = connected_components(
            make_df(spark, edges, a="bigint", b="bigint"), scratch
        )
        assert dict(collect_sorted_rows(components_df)) == compute_expected_components(
            edges
        )


def test_clusters_match_brute_force_and_dedup_keeps_one_document_per_cluster(spark):
    words = [f"w{i}" for i in range(200)]
    # A Jaccard similarity of 12/16 exactly meets the threshold, while 11/15 falls below it.
    boundary_texts = [
        " ".join(words[start:end])
        for start, end in ((0, 16), (0, 20), (100, 115), (100, 119))
    ]
    base_text = generate_text("base", 120)
    long_text = generate_text("long", 40_000)
    boilerplate = generate_text("boilerplate", 40)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *boundary_texts,
        "ONE",
        "É",
        "é",
        "echo " * 5,
        "echo " * 50,
        long_text,
        make_near_duplicate(long_text, 1, 300),
        *[base_text] * 60,
        *(make_near_duplicate(base_text, seed, seed % 6) for seed in range(60)),
        *(f"{boilerplate} {generate_text(seed, seed)}" for seed in range(40)),
        *(generate_text(seed, 80) for seed in range(100, 130)),
    ]
    rows = list(zip(random.Random(4).sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, base_text),
        (None, base_text),
        rows[-1],
        (900, generate_text(100, 80)),
        (900, make_near_duplicate(generate_text(101, 80), 1, 1)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "label", "component_id", "place"
    )
    components_df = cluster_near_duplicates(docs)
    expected = brute_force.jaccard_components(rows)
    assert collect_sorted_rows(components_df) == sort_rows(expected)

    representative_ids = sorted({component for _, _, component in expected} - {None})
    deduplicated_df = drop_near_duplicates(docs, components_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (docs.columns, [(doc_id,) for doc_id in [*representative_ids, None, None]])


def test_similar_pairs_link_representatives_and_list_duplicates(spark):
    def make_text(n_words):
        return " ".join(f"w{i}" for i in range(n_words))

    # These texts have 12, 16, 20 and 15 shingles. Each shingle set is a subset of the larger ones.
    rows = [
        (1, make_text(16)),
        (2, make_text(20)),
        (3, make_text(24)),
        (3, make_text(19)),
    ]
    rows += [(4, make_text(20).upper())] * 2 + [
        (None, make_text(20)),
        (5, None),
        (6, ""),
        (7, generate_text(7, 40_000)),
    ]
    pairs = find_similar_pairs(
        add_conflicting_columns(documents(spark, rows), "label", "slice", "similarity")
    )
    assert collect_sorted_rows(pairs.copies, "doc_id", "representative") == [(4, 2)]
    assert collect_sorted_rows(pairs.links) == [
        (1, 2, 12 / 16),
        (1, 3, 12 / 15),
        (2, 3, 15 / 16),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    pairs = find_similar_pairs(documents(spark, []))
    assert pairs.copies.collect() == pairs.links.collect() == []
