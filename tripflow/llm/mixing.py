"""Mix sources to target weights when a document may belong to multiple sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import pack_passthrough_columns
from tripflow.llm.quota_flow import (
    SourceCombination,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
    source_order,
)
from tripflow.operators.frames import create_literal_df
from tripflow.workspace import materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Sort each source combination's documents in 4,096 hash ranges so that no task sorts an entire source.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``sources`` has one row per source: ``source``, ``source_size``, ``target`` and the tokens ``routed`` to it.
    ``documents`` has one row per input row: ``doc_id``, ``sources``, ``size``, the total tokens ``taken``, and
    ``draws``. Each draw allocates the token range [``start``, ``end``) to one ``source`` in one ``epoch``.
    ``corpus`` repeats each input row as many times as it is sampled, rounded to whole documents. Copies keep their
    id, and rows with the same id, sources and size get the same number of copies.
    """

    sources: DataFrame
    documents: DataFrame
    corpus: DataFrame


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> MixResult:
    """Sample and repeat documents so that each source gets its share of ``budget`` times the total token count.

    ``sources`` is the array of a document's sources and ``size`` is its token count. ``weights`` is a mapping, or
    a function that builds one from the sorted sources; a source without a weight gets no tokens. Targets are capped
    at ``max_epochs`` times the source size, and each document is sampled at most ``max_epochs`` times across all
    its sources. A source falls short of its target only when overlap makes the targets infeasible.

    Spark sums tokens per source combination, and only those totals are collected to the driver. A min-cost flow
    allocates them to the quotas with minimal repetition. Each combination's documents are then consumed in seeded
    hash order, once per epoch, so token targets are met exactly and no document repeats until all others in its
    combination have been sampled. Each quota boundary splits at most one document per combination.

    A null element in ``sources`` is treated as a separate source. Documents with no sources, or a null or negative
    size, are never sampled. Null and duplicate ids get no special handling, and empty input gives an empty mix.
    Other columns do not affect sampling. The same rows and seed give the same mix, regardless of row order.
    """
    spark = docs.sparkSession
    normalized_sources = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    annotated_df = docs.select(
        pack_passthrough_columns(docs, ()),
        F.col(doc_id).alias("doc_id"),
        normalized_sources.alias("sources"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("lot", F.xxhash64(F.lit(seed).cast("long"), "doc_id", "size"))
    sizes_df = materialize(annotated_df.drop("row"), "document_sizes")
    combination_sizes = {
        tuple(combination): tokens
        for combination, tokens in sizes_df.groupBy("sources").sum("size").collect()
    }
    source_sizes: Counter[Source] = Counter()
    for combination, tokens in combination_sizes.items():
        source_sizes.update(dict.fromkeys(combination, tokens))
    source_names = sorted(source_sizes, key=source_order)
    caps = {source: max_epochs * source_sizes[source] for source in source_names}
    targets = compute_capped_targets(
        weights(source_names) if callable(weights) else weights,
        caps,
        budget * sum(combination_sizes.values()),
    )
    flow = solve_min_cost_flow(
        combination_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )
    routed_tokens: Counter[Source] = Counter()
    for allocation in flow.values():
        routed_tokens.update(allocation)
    summary = [
        (source, source_sizes[source], targets[source], routed_tokens[source])
        for source in source_names
    ]
    summary_schema = {
        "source": "string",
        "source_size": "bigint",
        "target": "double",
        "routed": "bigint",
    }
    offsets_df = _add_token_offsets(sizes_df).join(
        F.broadcast(_build_source_allocations(spark, combination_sizes, flow)),
        "sources",
    )
    sampled_tokens = F.aggregate(
        "draws",
        F.lit(0).cast("long"),
        lambda acc, draw: acc + draw["end"] - draw["start"],
    )
    allocations_df = offsets_df.withColumn(
        "draws", _compute_epoch_allocations(max_epochs)
    ).withColumn("taken", sampled_tokens)
    documents_df = allocations_df.select("doc_id", "sources", "size", "draws", "taken")
    return MixResult(
        create_literal_df(spark, summary, summary_schema),
        documents_df,
        _replicate_rows(annotated_df, allocations_df),
    )


def _replicate_rows(annotated_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Repeat each row as many times as it is sampled, without shuffling the full rows.

    Within a source combination, the copy count drops at a single hash (``lot``) threshold, so only one threshold
    per combination is broadcast.
    """
    has_tokens = F.col("size") > 0
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    threshold = F.max(F.struct(copies.alias("copies"), "lot")).alias("last")
    thresholds_df = (
        allocations_df.filter(has_tokens)
        .groupBy("sources")
        .agg(threshold, F.min(copies).alias("fewest"))
    )
    repeat_count = F.when(
        F.col("lot") <= F.col("last.lot"), F.col("last.copies")
    ).otherwise(F.col("fewest"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.when(has_tokens, repeat_count)))
    return (
        annotated_df.join(F.broadcast(thresholds_df), "sources")
        .select("row", repeats)
        .select("row.*")
    )


def _add_token_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add ``place``, each document's token offset within its source combination, ordered by hash (``lot``)."""
    bucketed_df = sizes_df.withColumn("range", F.shiftright("lot", 64 - _RANGE_BITS))

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_offsets_df = (
        bucketed_df.groupBy("sources", "range")
        .agg(F.sum("size").alias("size"))
        .select(
            "sources",
            "range",
            exclusive_prefix_sum(Window.partitionBy("sources").orderBy("range")).alias(
                "range_place"
            ),
        )
    )
    offset_in_range = exclusive_prefix_sum(
        Window.partitionBy("sources", "range").orderBy("lot", "doc_id", "size")
    )
    return bucketed_df.join(range_offsets_df, ["sources", "range"]).withColumn(
        "place", F.col("range_place") + offset_in_range
    )


def _build_source_allocations(
    spark: SparkSession,
    combination_sizes: Mapping[SourceCombination, int],
    flow: Mapping[SourceCombination, Mapping[Source, int]],
) -> DataFrame:
    """For each source combination, return the interval of its multi-epoch token stream allocated to each source."""
    rows = []
    for combination, allocation in flow.items():
        bounds = list(accumulate(allocation.values(), initial=0))
        intervals = [
            dict(zip(("source", "low", "high"), interval))
            for interval in zip(allocation, bounds, bounds[1:])
        ]
        rows.append((combination, combination_sizes[combination], intervals))
    intervals_type = "array<struct<source:string,low:bigint,high:bigint>>"
    return create_literal_df(
        spark,
        rows,
        {
            "sources": "array<string>",
            "line_length": "bigint",
            "stretches": intervals_type,
        },
    )


def _compute_epoch_allocations(max_epochs: int) -> Column:
    """Return the token ranges of a document that overlap each source's interval in each epoch."""

    def compute_overlaps(epoch: Column) -> Column:
        def clamp_to_document(bound: Column) -> Column:
            return F.least(
                F.greatest(
                    bound - epoch * F.col("line_length") - F.col("place"), F.lit(0)
                ),
                "size",
            )

        return F.transform(
            "stretches",
            lambda interval: F.struct(
                interval["source"].alias("source"),
                epoch.alias("epoch"),
                clamp_to_document(interval["low"]).alias("start"),
                clamp_to_document(interval["high"]).alias("end"),
            ),
        )

    overlaps = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), compute_overlaps)
    )
    return F.filter(overlaps, lambda draw: draw["start"] < draw["end"])
