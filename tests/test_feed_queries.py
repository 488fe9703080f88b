"""Test the feed queries against a pure Python reference implementation using the same responses."""

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.plain_json import (
    parse_timestamp,
    get_list,
    get_object,
    parse,
    iter_scalars,
    coerce_value,
)
from tripflow.plans.feeds import queries
from tripflow.plans.feeds.trips import TRIP_FIELDS

CENT = Decimal("0.01")


def assert_rows(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def recorded_pages(data_dir):
    rows = pq.read_table(f"{data_dir}/trip_api_pages.parquet").to_pylist()
    return {(row["feed_id"], row["page_no"]): parse(row["body"]) for row in rows}


@pytest.fixture(scope="module")
def pages(recorded_pages):
    """Map each page before the end of its feed to its records. Malformed pages map to an empty list."""
    records_by_page = {}
    for feed_id in {feed_id for feed_id, _ in recorded_pages}:
        for page_no in count(1):
            page = recorded_pages.get((feed_id, page_no), [])
            if page == []:
                break
            is_valid = isinstance(page, list) and all(
                isinstance(record, dict) for record in page
            )
            records_by_page[feed_id, page_no] = page if is_valid else []
    return records_by_page


@pytest.fixture(scope="module")
def records(pages):
    return {
        (*page_key, record_no): record
        for page_key, page in pages.items()
        for record_no, record in enumerate(page)
    }


@pytest.fixture(scope="module")
def books(data_dir):
    return {
        (row["request_id"], bibkey): book
        for row in pq.read_table(f"{data_dir}/book_api_responses.parquet").to_pylist()
        if isinstance(body := parse(row["body"]), dict)
        for bibkey, book in body.items()
        if isinstance(book, dict)
    }


def test_trip_table_contains_all_records_before_end_of_feed(spark, data_dir, records):
    expected = [
        (
            *record_key,
            *(
                coerce_value(record.get(key), type_name)
                for key, type_name in TRIP_FIELDS.items()
            ),
        )
        for record_key, record in records.items()
    ]
    assert_rows(queries.ingest_trip_api(spark, data_dir), expected)


def test_trip_summary(spark, data_dir, records):
    times = [
        time
        for record in records.values()
        if (time := parse_timestamp(record.get("Trip_Pickup_DateTime")))
    ]
    tips = [
        coerce_value(record.get("Tip_Amt"), "double") for record in records.values()
    ]
    tips = [Decimal(repr(tip)) for tip in tips if tip is not None]
    total = sum(tips).quantize(CENT, ROUND_HALF_UP) if tips else None
    expected = (len(records), min(times, default=None), max(times, default=None), total)
    assert_rows(queries.api_trip_summary(spark, data_dir), [expected])


def test_payment_share(spark, data_dir, records):
    counts = Counter(
        coerce_value(record.get("Payment_Type"), "string")
        for record in records.values()
    )
    ranked = sorted(counts, key=lambda name: (-counts[name], name is None, name))
    shares = {
        name: (Decimal(100 * n) / len(records)).quantize(CENT, ROUND_HALF_UP)
        for name, n in counts.items()
    }
    expected = [
        (name, counts[name], shares[name], rank) for rank, name in enumerate(ranked, 1)
    ]
    assert_rows(queries.api_payment_share(spark, data_dir), expected)


def test_inferred_schema(spark, data_dir, records):
    expected = []
    for key in {key for record in records.values() for key in record}:
        values = [
            record[key] for record in records.values() if record.get(key) is not None
        ]
        compatible_types = [
            type_name.removesuffix("_ntz")
            for type_name in ("bigint", "double", "boolean", "timestamp_ntz")
            if values
            and all(coerce_value(value, type_name) is not None for value in values)
        ]
        column_name = re.sub("([a-z0-9])([A-Z])", r"\1_\2", key).lower()
        expected.append(
            (key, column_name, [*compatible_types, "string"][0], len(values))
        )
    assert_rows(queries.api_inferred_schema(spark, data_dir), expected)


def test_feed_audit_accounts_for_every_page(spark, data_dir, recorded_pages, pages):
    counts_by_feed = defaultdict(Counter)
    for page_key in recorded_pages:
        status = (
            "stale"
            if page_key not in pages
            else "readable" if pages[page_key] else "unreadable"
        )
        counts_by_feed[page_key[0]].update(
            {status: 1, "records": len(pages.get(page_key, []))}
        )
    expected = [
        (
            feed_id,
            counts["records"],
            counts["readable"],
            counts["unreadable"],
            counts["stale"],
        )
        for feed_id, counts in counts_by_feed.items()
    ]
    assert_rows(queries.api_feed_audit(spark, data_dir), expected)


def test_book_fields_and_child_row_counts(spark, data_dir, books):
    expected = [
        (
            *record_key,
            *(
                coerce_value(book.get(key), "string")
                for key in ("key", "title", "subtitle")
            ),
            coerce_value(book.get("number_of_pages"), "bigint"),
            coerce_value(book.get("publish_date"), "string"),
            coerce_value(get_object(book, "cover").get("small"), "string"),
            len(get_list(book, "authors")),
            len(get_list(book, "subjects")),
            sum(
                len(get_list(book["identifiers"], key))
                for key in get_object(book, "identifiers")
            ),
            sum(len(get_list(ebook, "formats")) for ebook in get_list(book, "ebooks")),
        )
        for record_key, book in books.items()
    ]
    assert_rows(queries.ingest_book_api(spark, data_dir), expected)


def test_child_tables_contain_all_scalars_nested_in_arrays(spark, data_dir, books):
    expected = [
        (
            *record_key,
            "__".join(["books", *table_path]),
            ".".join(map(str, indices)),
            "__".join(keys) if keys else "value",
            value if isinstance(value, str) else json.dumps(value),
        )
        for record_key, book in books.items()
        for table_path, indices, keys, value in iter_scalars(book)
        if indices
    ]
    assert_rows(queries.book_child_rows(spark, data_dir), expected)


def test_merge_keeps_latest_version_of_each_book(spark, data_dir, books):
    expected = {
        book["key"]: (
            book["key"],
            *record_key,
            coerce_value(book.get("title"), "string"),
            len(get_list(book, "authors")),
            len(get_list(book, "subjects")),
        )
        for record_key, book in sorted(books.items())
        if isinstance(book.get("key"), str)
    }
    assert_rows(queries.merge_latest_books(spark, data_dir), expected.values())


def test_top_authors(spark, data_dir, books):
    books_by_author = defaultdict(set)
    names_by_author = defaultdict(set)
    for book in books.values():
        for author in get_list(book, "authors"):
            if (
                isinstance(author, dict)
                and isinstance(author.get("url"), str)
                and isinstance(book.get("key"), str)
            ):
                books_by_author[author["url"]].add(book["key"])
                names_by_author[author["url"]].add(
                    coerce_value(author.get("name"), "string")
                )
    top_authors = sorted(
        books_by_author, key=lambda url: (-len(books_by_author[url]), url)
    )[:10]
    expected = [
        (
            url,
            min(names_by_author[url] - {None}, default=None),
            len(books_by_author[url]),
            rank,
        )
        for rank, url in enumerate(top_authors, 1)
    ]
    assert_rows(queries.top_authors_by_books(spark, data_dir), expected)


def test_normalization_without_declared_schema_preserves_all_values(
    spark, data_dir, records, books
):
    actual = Counter()
    for column in (
        queries.normalize_unknown_json(spark, data_dir)
        .filter("column_name != '_row_id'")
        .collect()
    ):
        actual[
            column.table_name.partition("__")[0], column.json_path.replace("[*]", "")
        ] += column.filled_values
    expected = Counter(
        (root, ".".join(["$", *table_path, *keys]))
        for root, documents in {"trips": records, "books": books}.items()
        for document in documents.values()
        for table_path, _, keys, _ in iter_scalars(document)
    )
    assert actual == expected
