"""Predefined queries over the recorded trip and book API responses in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.json_values import NUMERIC_STRING_TYPE
from tripflow.operators.frames import repartition_for_parallelism, union_all
from tripflow.operators.json_profile import infer_flat_schema
from tripflow.operators.json_tables import DOCUMENT, JsonSchema, normalize
from tripflow.operators.ranking import share_of_total
from tripflow.plans.feeds import books, trips
from tripflow.session import run_concurrently
from tripflow.sinks.documents import DocumentTables
from tripflow.sources.keyed import RecordedResponses
from tripflow.sources.paged import (
    PAGE_KEY,
    RecordedPages,
    filter_to_page_range,
    find_end_pages,
)
from tripflow.sources.raw_tables import read_table
from tripflow.workspace import create_scratch_namespace


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_api_pages")


def _read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _read_pages(spark, data_dir)
    return filter_to_page_range(
        repartition_for_parallelism(pages, *PAGE_KEY), find_end_pages(pages)
    )


def _read_current_trips(spark: SparkSession, data_dir: str, **fields: str) -> DataFrame:
    """Parse pages before dropping stale ones, so the join shuffles a few columns instead of response bodies."""
    pages = _read_pages(spark, data_dir)
    return filter_to_page_range(
        trips.parse_trips(repartition_for_parallelism(pages, *PAGE_KEY), fields),
        find_end_pages(pages),
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "book_api_responses"), "request_id"
    )


def _new_book_tables(spark: SparkSession) -> DocumentTables:
    return books.get_book_tables(spark, create_scratch_namespace(spark, "books"))


def _split_in_half(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` at the approximate median of ``column`` into two batches to load in sequence."""
    in_first_half = F.col(column) <= (
        df.agg(F.percentile_approx(column, 0.5)).first()[0] or 0
    )
    return df.filter(in_first_half), df.filter(~in_first_half)


def ingest_trip_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through every trip API feed and write the records to a typed table."""
    return trips.load_trips(
        spark,
        RecordedPages(_read_pages(spark, data_dir)),
        create_scratch_namespace(spark, "trip_api"),
    ).read()


def api_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, pickup time range and total tips of the API trips."""
    trips_df = _read_current_trips(
        spark,
        data_dir,
        Trip_Pickup_DateTime="timestamp_ntz",
        Tip_Amt=NUMERIC_STRING_TYPE,
    )
    return trips.summarize_trips(trips_df)


def api_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of API trips per payment type. Case and whitespace are not normalized."""
    return share_of_total(
        _read_current_trips(spark, data_dir, Payment_Type="string"),
        "payment_type",
        "trip_count",
    )


def api_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a flat schema from all values in the trip API records."""
    return infer_flat_schema(
        trips.trip_documents(_read_current_pages(spark, data_dir)), DOCUMENT
    )


def api_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip API feed's record count and the number of pages a load must skip."""
    return trips.audit_feeds(_read_pages(spark, data_dir))


def ingest_book_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and load all books, and return them with their child row counts."""
    source = RecordedResponses(_read_responses(spark, data_dir))
    tables = _new_book_tables(spark)
    books.load_books(source, source.requests(), tables)
    return books.books_with_child_counts(tables)


def book_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a child table for each array in the book documents, and return all child values."""
    tables = _new_book_tables(spark)
    tables.replace(books.book_versions(_read_responses(spark, data_dir)))
    return books.list_child_values(tables)


def merge_latest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each book after an initial load and an incremental load."""
    responses = _read_responses(spark, data_dir)
    tables = _new_book_tables(spark)
    initial_batch, _ = _split_in_half(responses, "request_id")
    for batch in (initial_batch, responses):
        books.merge_new_responses(batch, tables)
    return books.books_with_child_counts(tables).select(
        "book_key", "request_id", "bibkey", "title", "author_rows", "subject_rows"
    )


def top_authors_by_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by book count, deriving only the two tables required."""
    fields = dict.fromkeys(
        [("key",), (*books.AUTHORS_PATH, "url"), (*books.AUTHORS_PATH, "name")],
        {"string"},
    )
    tables = normalize(
        books.book_versions(_read_responses(spark, data_dir)),
        JsonSchema("books").extend(fields),
    )
    return books.top_authors(tables[()], tables[books.AUTHORS_PATH])


def normalize_unknown_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each API in two batches without a declared schema, and describe the resulting tables."""
    namespace = create_scratch_namespace(spark, "documents")
    feeds = {
        "trips": map(
            trips.trip_documents,
            _split_in_half(_read_current_pages(spark, data_dir), "page_no"),
        ),
        "books": map(
            books.book_versions,
            _split_in_half(_read_responses(spark, data_dir), "request_id"),
        ),
    }

    def load_feed(root: str) -> DataFrame:
        tables = DocumentTables(spark, namespace, root)
        for load_id, documents in enumerate(feeds[root]):
            tables.append(documents, load_id)
        return tables.catalogue()

    return union_all(
        run_concurrently(spark, [partial(load_feed, root) for root in feeds])
    )
