"""HTML extraction: learn each site's template from its pages, then strip that boilerplate to get the main text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import split_text_batches
from tripflow.llm.columns import pack_passthrough_columns, text_or_empty, url_host
from tripflow.llm.frames import salted_join, stored_steps
from tripflow.llm.html_page import Page
from tripflow.workspace import materialize


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a DOM subtree as part of its host's template.

    A subtree is recurring if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages. The
    latter caps a template at ``1 / min_share`` times the average subtree count per page, regardless of host size.

    Recurrence alone is not enough, because articles quote and copy each other. The subtree must also appear on
    ``site_share`` of the pages, or be rotating content in a fixed slot: a DOM position where at least half of the
    pages have recurring subtrees, and where those account for at least ``site_share`` of all occurrences.
    """

    min_pages: int = 4
    min_share: float = 0.005
    site_share: float = 0.8


def learn_templates(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one materialized row per ``host`` with a template: its ``host_pages`` count and ``template`` digests.

    Only digests are shuffled. They are pre-aggregated within each task and keyed by subtree, so a large host is
    distributed across the cluster. Pages without a host or HTML are not counted.
    """
    pages_df = pages.select(
        url_host(url_col).alias("host"), F.col(html_col).cast("string").alias("text")
    )
    pages_df = pages_df.filter((F.col("host") != "") & F.col("text").isNotNull())
    subtrees_df = pages_df.mapInArrow(
        _list_subtrees, "host string, slot long, digest long, leads long"
    )
    slot_keys = ["host", "slot"]
    page_count = F.col("pages")
    host_pages = F.col("host_pages")
    with stored_steps(pages.sparkSession) as scratch:
        agg_exprs = [F.count("*").alias("pages"), F.sum("leads").alias("leads")]
        counts_df = scratch.store(
            subtrees_df.groupBy(*slot_keys, "digest").agg(*agg_exprs)
        )
        hosts_df = scratch.store(
            counts_df.filter(F.col("slot") < 0).select(
                "host", page_count.alias("host_pages")
            )
        )
        frequent_df = counts_df.filter(
            (F.col("slot") >= 0) & (page_count >= rules.min_pages)
        )
        recurring_df = salted_join(
            frequent_df, hosts_df, "host", uses="host_pages", spread_by="digest"
        )
        slots_df = (
            recurring_df.filter(page_count >= rules.min_share * host_pages)
            .groupBy(*slot_keys, "host_pages")
            .agg(
                F.collect_list("digest").alias("recurring"),
                F.collect_list(
                    F.when(page_count >= rules.site_share * host_pages, F.col("digest"))
                ).alias("constant"),
                F.sum("pages").alias("recurring_uses"),
                F.sum("leads").alias("pages"),
            )
            .join(
                counts_df.groupBy(slot_keys).agg(F.sum("pages").alias("uses")),
                slot_keys,
            )
        )
        is_fixed_slot = (
            F.col("recurring_uses") >= rules.site_share * F.col("uses")
        ) & (2 * page_count >= host_pages)
        digests = F.explode(
            F.when(is_fixed_slot, F.col("recurring")).otherwise(F.col("constant"))
        ).alias("digest")
        by_host = slots_df.select("host", "host_pages", digests).groupBy(
            "host", "host_pages"
        )
        return materialize(
            by_host.agg(F.collect_list("digest").alias("template")), "site_templates"
        )


def extract_main_text(
    pages: DataFrame,
    templates_df: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    id_col: str = "page_id",
) -> DataFrame:
    """Add each page's main ``text`` and the number of ``template_subtrees`` removed from it.

    Removes the subtrees in the host's template, along with boilerplate identified by markup rather than frequency,
    such as reader comments, forms and the menus of a single-page host. The remaining article text has character
    references decoded, whitespace collapsed to single spaces, and one line per block.

    Null or empty HTML gives empty text; malformed, deeply nested and very long pages are parsed in full. A page
    without a host has no template. Each input row is returned once, even if its id is null or duplicated, and empty
    input gives empty output. Existing columns with the same names as the added ones are overwritten.
    """
    pages_df = pages.select(
        pack_passthrough_columns(pages, ("text", "template_subtrees")),
        url_host(url_col).alias("host"),
        text_or_empty(html_col).alias("html"),
        F.col(id_col).alias("page_id"),
    )
    joined_df = salted_join(
        pages_df,
        templates_df,
        "host",
        uses="host_pages",
        spread_by="page_id",
        how="left",
    )
    extracted = F.arrow_udf(
        _extract_text_batch, "struct<text:string,template_subtrees:int>"
    )("html", "template")
    return joined_df.select("row", extracted.alias("extracted")).select(
        "row.*", "extracted.*"
    )


def _list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the subtrees of each page, plus a sentinel row with slot -1 that is used to count pages per host."""
    for batch in split_text_batches(batches):
        page_subtrees = [
            [(-1, 0, True), *Page(html).subtrees()]
            for html in batch["text"].to_pylist()
        ]
        slots, digests, leads = np.array(
            [subtree for page in page_subtrees for subtree in page], dtype=np.int64
        ).T
        hosts = batch["host"].take(
            np.repeat(np.arange(len(batch)), [len(page) for page in page_subtrees])
        )
        yield pa.record_batch(
            {"host": hosts, "slot": slots, "digest": digests, "leads": leads}
        )


def _extract_text_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    results = [
        Page(html.as_py()).main_text(
            set(template.values.to_numpy().tolist()) if template.is_valid else ()
        )
        for html, template in zip(pages, templates)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "template_subtrees": pa.int32()})
    )
