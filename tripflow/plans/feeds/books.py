"""Load nested book records from a key-based JSON API into a parent table and its child tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.json_values import get_nested_value, get_typed_value
from tripflow.functions.keys import digest
from tripflow.operators.dedup import deduplicate_by_key
from tripflow.operators.frames import create_literal_df, union_all
from tripflow.operators.json_profile import JsonPath
from tripflow.operators.json_tables import (
    DOCUMENT,
    BIGINT_TYPE_PRECEDENCE,
    PARENT_ID,
    ROOT_ID,
    ROW_ID,
)
from tripflow.operators.lookups import broadcast_if_small, anti_join
from tripflow.operators.ranking import rank_top_k
from tripflow.sinks.catalog import create_namespace
from tripflow.sinks.documents import DocumentTables
from tripflow.sinks.tables import Table
from tripflow.sources.keyed import (
    KeyedSource,
    parse_keyed_records,
    unreadable_responses,
)
from tripflow.workspace import scratch_space

logger = logging.getLogger(__name__)

# Columns that downstream consumers of the books table rely on. All others are inferred from the documents.
BOOK_FIELDS = {
    ("key",): {"string"},
    ("title",): {"string"},
    ("subtitle",): {"string"},
    ("number_of_pages",): {"bigint"},
    ("publish_date",): {"string"},
    ("cover", "small"): {"string"},
}

AUTHORS_PATH = ("authors", None)

_CHILD_COUNT_COLUMNS = (
    "author_rows",
    "subject_rows",
    "identifier_rows",
    "ebook_format_rows",
)
_LAST_REQUEST_PROPERTY = "tripflow.last_request_id"


def get_book_tables(spark: SparkSession, namespace: str) -> DocumentTables:
    return DocumentTables(
        spark, namespace, "books", BOOK_FIELDS, BIGINT_TYPE_PRECEDENCE
    )


def book_versions(responses: DataFrame) -> DataFrame:
    """Return one document per received book version, keyed by ``request_id`` and ``bibkey``."""
    return parse_keyed_records(responses, "bibkey", DOCUMENT).withColumn(
        ROOT_ID, digest("request_id", "bibkey")
    )


def get_latest_books(responses: DataFrame) -> DataFrame:
    """Return the latest version of each book, deduplicated by the document's ``key`` field."""
    book_key = get_typed_value(get_nested_value(F.col(DOCUMENT), ["key"]), "string")
    versions = (
        book_versions(responses)
        .filter(book_key.isNotNull())
        .withColumn(ROOT_ID, digest(book_key))
    )
    return deduplicate_by_key(
        versions, [ROOT_ID], [F.desc("request_id"), F.desc("bibkey")]
    )


def load_books(source: KeyedSource, batches: DataFrame, tables: DocumentTables) -> None:
    """Request the batches of keys and replace all book tables. Bad answers go to ``unreadable_responses``."""
    create_namespace(tables.spark, tables.namespace)
    malformed_table = Table(tables.spark, f"{tables.namespace}.unreadable_responses")
    with scratch_space(tables.spark) as scratch:
        responses = scratch.store(source.fetch(batches))
        tables.replace(book_versions(responses))
        # Reparse only the few responses with no stored book, to distinguish empty responses from malformed ones.
        unmatched_ids = scratch.store(
            anti_join(
                responses.select("request_id"), tables.parent.read(), ["request_id"]
            )
        )
        unmatched_responses = scratch.store(
            responses.join(broadcast_if_small(unmatched_ids), "request_id", "left_semi")
        )
        malformed_count = (
            malformed_table.replace(
                unreadable_responses(unmatched_responses).hint("rebalance")
            )
            .read()
            .count()
        )
    if malformed_count:
        logger.warning(
            "%d responses could not be read; they are in %s",
            malformed_count,
            malformed_table.name,
        )


def merge_new_responses(responses: DataFrame, tables: DocumentTables) -> None:
    """Upsert books from the responses after the watermark (the last loaded request ID).

    The watermark advances only after all tables are written, so an interrupted load can safely be rerun.
    """
    watermark = (
        tables.parent.properties().get(_LAST_REQUEST_PROPERTY)
        if tables.parent.exists()
        else None
    )
    if watermark is not None:
        responses = responses.filter(F.col("request_id") > int(watermark))
    max_request_id = responses.agg(F.max("request_id")).first()[0]
    if max_request_id is not None:
        tables.merge(
            get_latest_books(responses.filter(F.col("request_id") <= max_request_id)),
            load_id=max_request_id,
        )
        tables.parent.set_properties({_LAST_REQUEST_PROPERTY: str(max_request_id)})
    elif not tables.parent.exists():
        tables.replace(get_latest_books(responses))


def books_with_child_counts(tables: DocumentTables) -> DataFrame:
    """Return each stored book with its child table row counts."""
    child_dfs = [
        create_literal_df(tables.spark, [], {ROOT_ID: "string", "counted_as": "string"})
    ]
    child_dfs += [
        tables.table(table.name)
        .read()
        .select(ROOT_ID, F.lit(count_col).alias("counted_as"))
        for table in tables.stored()
        if (count_col := _get_count_column(table.path))
    ]
    count_exprs = [
        F.count_if(F.col("counted_as") == name).alias(name)
        for name in _CHILD_COUNT_COLUMNS
    ]
    return (
        tables.parent.read()
        .join(union_all(child_dfs).groupBy(ROOT_ID).agg(*count_exprs), ROOT_ID, "left")
        .select(
            "request_id",
            "bibkey",
            *("__".join(path) for path in BOOK_FIELDS),
            *_CHILD_COUNT_COLUMNS,
        )
        .fillna(0, _CHILD_COUNT_COLUMNS)
        .withColumnRenamed("key", "book_key")
    )


def _get_count_column(path: JsonPath) -> str | None:
    match path:
        case ("authors", None):
            return "author_rows"
        case ("subjects", None):
            return "subject_rows"
        case ("identifiers", str(), *_):
            return "identifier_rows"
        case ("ebooks", None, "formats", None):
            return "ebook_format_rows"
    return None


def list_child_values(tables: DocumentTables) -> DataFrame:
    """Return every scalar value in the child tables, with its book's ``request_id`` and ``bibkey``."""
    books = tables.parent.read().select(ROOT_ID, "request_id", "bibkey")
    return books.join(tables.child_values(), ROOT_ID).drop(ROOT_ID)


def top_authors(books: DataFrame, authors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors by distinct book count. Authors are keyed by URL because names are not unique."""
    book_authors = authors.selectExpr(PARENT_ID, "url AS author_url", "name").join(
        books.selectExpr(f"{ROW_ID} AS {PARENT_ID}", "key"), PARENT_ID
    )
    book_counts = (
        book_authors.dropna(subset=["author_url", "key"])
        .groupBy("author_url")
        .agg(
            F.min("name").alias("author_name"),
            F.count_distinct("key").alias("book_count"),
        )
    )
    return rank_top_k(book_counts, [F.desc("book_count"), F.asc("author_url")], k)
