"""Readers for APIs that paginate by page number without reporting a total page count.

A feed is one paginated listing. It ends at the first page that is missing or an empty JSON array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.frames import (
    create_literal_df,
    repartition_for_parallelism,
    union_all,
)
from tripflow.sources.web import WebClient
from tripflow.workspace import ScratchFolder

PAGE_KEY = ("feed_id", "page_no")

_EMPTY_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"

# The join key is the feed plus a block of pages, which avoids skew by spreading long feeds across tasks.
_PAGES_PER_BLOCK = 64


class PageSource(Protocol):
    def feeds(self) -> DataFrame:
        """Return the distinct ``feed_id`` values to read."""

    def fetch(self, feeds_df: DataFrame, first_page: int, last_page: int) -> DataFrame:
        """Return ``feed_id``, ``page_no`` and ``body`` for the feeds' existing pages in the inclusive range."""

    def wave_sizes(self) -> Iterator[int]:
        """Return an infinite iterator of batch sizes, in pages per feed."""


@dataclass(frozen=True)
class WebPages:
    """An HTTP source whose URL template has a ``{page}`` placeholder, plus ``{feed}`` if there are multiple feeds."""

    spark: SparkSession
    url_template: str
    feed_ids: Sequence[int] = (1,)
    client: WebClient = WebClient()
    max_wave: int = 100_000

    def feeds(self) -> DataFrame:
        return create_literal_df(
            self.spark,
            [(feed_id,) for feed_id in set(self.feed_ids)],
            {"feed_id": "bigint"},
        )

    def fetch(self, feeds_df: DataFrame, first_page: int, last_page: int) -> DataFrame:
        requests_df = feeds_df.selectExpr(
            "feed_id", f"explode(sequence({first_page}L, {last_page}L)) AS page_no"
        )
        url = F.lit(self.url_template)
        for placeholder, column in {"{feed}": "feed_id", "{page}": "page_no"}.items():
            url = F.replace(url, F.lit(placeholder), F.col(column).cast("string"))
        return self.client.fetch(requests_df.withColumn("url", url)).filter(
            "body IS NOT NULL"
        )

    def wave_sizes(self) -> Iterator[int]:
        """Double the batch size up to ``max_wave``, limiting wasted requests to roughly the feed's page count."""
        return (
            min(self.client.connections * 2**batch_index, self.max_wave)
            for batch_index in count()
        )


@dataclass(frozen=True)
class RecordedPages:
    """A source that replays recorded API responses from a DataFrame with ``feed_id``, ``page_no`` and ``body``."""

    pages: DataFrame

    def feeds(self) -> DataFrame:
        return self.pages.select("feed_id").distinct()

    def fetch(self, feeds_df: DataFrame, first_page: int, last_page: int) -> DataFrame:
        pages_df = repartition_for_parallelism(self.pages, *PAGE_KEY).filter(
            F.col("page_no").between(first_page, last_page)
        )
        return filter_to_page_range(
            pages_df, feeds_df.withColumn("end_page", F.lit(last_page + 1)), first_page
        )

    def wave_sizes(self) -> Iterator[int]:
        """Use batches of up to a million pages, since each batch costs one scan regardless of its size."""
        return (1000 ** min(batch_index, 2) for batch_index in count(1))


def find_end_pages(pages_df: DataFrame, first_page: int = 1) -> DataFrame:
    """Return the ``end_page`` of each feed with data: the first missing or empty page from ``first_page`` onward.

    Each non-empty page emits the next page number as a candidate, which avoids sorting a feed in one task.
    """
    non_empty_df = pages_df.filter(
        (F.col("page_no") >= first_page) & ~F.col("body").rlike(_EMPTY_ARRAY)
    )
    candidates = f"stack(3, page_no, true, try_add(page_no, 1), false, {first_page}L, false) AS (page_no, is_filled)"
    return (
        non_empty_df.selectExpr("feed_id", candidates)
        .groupBy("feed_id", "page_no")
        .agg(F.bool_or("is_filled").alias("is_filled"))
        .filter("NOT is_filled")
        .groupBy("feed_id")
        .agg(F.min("page_no").alias("end_page"))
    )


def filter_to_page_range(
    df: DataFrame, end_pages_df: DataFrame, first_page: int = 1
) -> DataFrame:
    """Keep rows whose ``page_no`` is at least ``first_page`` and less than their feed's ``end_page``."""

    def block_expr(page: str | int) -> str:
        return f"{page} div {_PAGES_PER_BLOCK}"

    blocks_df = end_pages_df.selectExpr(
        "*",
        f"explode(sequence({block_expr(first_page)}, {block_expr('end_page')})) AS block",
    )
    return (
        df.withColumn("block", F.expr(block_expr("page_no")))
        .join(blocks_df, ["feed_id", "block"])
        .filter(f"page_no >= {first_page} AND page_no < end_page")
        .select(*df.columns)
    )


def read_pages(
    source: PageSource, scratch: ScratchFolder, first_page: int = 1
) -> DataFrame:
    """Read every feed to its end, discarding any responses past the end page.

    Pages are requested in growing batches from the feeds that are still active. Each batch is
    materialized, so executor loss or re-evaluating the DataFrame does not call the API again.
    """
    active_feeds_df = source.feeds()
    batch_sizes = source.wave_sizes()
    batch_dfs = []
    while True:
        next_page = first_page + next(batch_sizes)
        pages_df = scratch.store(
            source.fetch(active_feeds_df, first_page, next_page - 1)
        )
        end_pages_df = scratch.store(find_end_pages(pages_df, first_page))
        batch_dfs.append(filter_to_page_range(pages_df, end_pages_df, first_page))
        active_feeds_df = end_pages_df.filter(F.col("end_page") == next_page).select(
            "feed_id"
        )
        first_page = next_page
        if active_feeds_df.isEmpty():
            return union_all(batch_dfs)
