import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tripflow.llm.columns import word_count
from tripflow.llm.mixing import mix_sources
from tripflow.llm.quota_flow import compute_capped_targets, solve_min_cost_flow


def run_mix(docs, weights, **options):
    sources = F.transform(
        F.split("sources", ","), lambda name: F.when(name != "?", name)
    )
    return mix_sources(docs, sources, word_count("text"), weights, **options)


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    caps = {"a": 10, "b": 500, "c": 100, None: 0, "unweighted": 50}
    assert compute_capped_targets(weights, caps, 210) == {
        "a": 10,
        "b": 100,
        "c": 100,
        None: 0,
        "unweighted": 0,
    }
    assert compute_capped_targets(weights, caps, 10_000) == {**caps, "unweighted": 0}


def test_solver_finds_min_cost_max_flow():
    rng = random.Random(6)
    patterns = [("a",), ("a", "b"), ("b", "c"), ("c",)]
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[pattern] <= 3 * supplies[pattern] for pattern in patterns
        )
        cost = sum(
            (token // supplies[pattern]) ** 2
            for pattern in patterns
            for token in range(outflow[pattern])
        )
        return is_feasible, outflow.total(), -cost

    for _ in range(25):
        supplies = {pattern: rng.randint(1, 2) for pattern in patterns}
        quotas = {source: rng.randint(0, 4) for source in "abc"}
        flow = solve_min_cost_flow(supplies, quotas, max_epochs=3, steps_per_epoch=1)
        best_score = max(
            map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
        )
        assert (
            score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
            == best_score
        )


def test_reallocates_shared_tokens_and_respects_max_epochs():
    supplies = {("a", "b"): 100, ("a", "c"): 100}
    assert solve_min_cost_flow(supplies, {"a": 100, "b": 100}, 2) == {
        ("a", "b"): {"b": 100},
        ("a", "c"): {"a": 100},
    }
    assert (
        sum(
            solve_min_cost_flow({("a", "b"): 10}, {"a": 20, "b": 20}, 2)[
                "a", "b"
            ].values()
        )
        == 20
    )


def test_overlapping_sources_meet_token_targets_exactly(spark):
    rng = random.Random(7)
    memberships = ["a", "a", "b,a,a", "b", "?"]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(memberships))
        for doc_id in range(300)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (400, "w " * 50_000, "c"),
        (401, "no source", None),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, "sources"), "size", "taken", "copies"
    )
    weights = {"a": 1, "b": 1, "c": 8, None: 5}
    mix = run_mix(docs, weights, budget=1.2)
    result_rows = mix.documents.collect()
    tokens_by_source = Counter()
    for row in result_rows:
        assert (
            row.taken
            == sum(draw.end - draw.start for draw in row.draws)
            <= 2 * row.size
        )
        for draw in row.draws:
            assert draw.source in row.sources and 0 <= draw.start < draw.end <= row.size
            tokens_by_source[draw.source] += draw.end - draw.start
    summary = {row.source: row for row in mix.sources.collect()}
    assert len(result_rows) == len(rows)
    assert tokens_by_source == {
        source: round(row.target) for source, row in summary.items()
    }
    assert tokens_by_source[None] == 2 * summary[None].source_size
    for pattern in (["a"], ["a", "b"], ["b"]):
        epochs = [
            row.taken / row.size
            for row in result_rows
            if row.sources == pattern and row.size
        ]
        assert max(epochs) - min(epochs) <= 1

    sampled_counts = collect_sorted_rows(mix.documents, "doc_id", "taken")
    assert (
        collect_sorted_rows(
            run_mix(docs.repartition(3), weights, budget=1.2).documents,
            "doc_id",
            "taken",
        )
        == sampled_counts
    )
    assert (
        collect_sorted_rows(
            run_mix(docs, weights, budget=1.2, seed=1).documents, "doc_id", "taken"
        )
        != sampled_counts
    )
    copy_counts = Counter(row[0] for row in collect_sorted_rows(mix.corpus, "doc_id"))
    assert all(
        abs(copy_counts[row.doc_id] - row.taken / row.size) <= 0.5
        for row in result_rows
        if row.doc_id
    )


def test_empty_table(spark):
    mix = run_mix(documents(spark, [], "sources"), {})
    assert mix.documents.collect() == mix.sources.collect() == []
