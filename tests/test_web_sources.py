"""Tests for the web sources, using ``file:`` URLs and synthetic responses."""

import json
from io import BytesIO
from urllib.error import HTTPError

import pytest

from tests.builders import make_df, write_lines
from tests.comparison import collect_sorted_rows
from tripflow.plans.feeds import books, trips
from tripflow.sources import web
from tripflow.sources.keyed import WebRecords, batch_keys
from tripflow.sources.paged import WebPages


def test_pagination_stops_at_first_empty_or_missing_page(spark, namespace, tmp_path):
    feeds = {
        1: [
            *(f'[{{"Tip_Amt": {tip}}}]' for tip in range(3)),
            '[{"Tip_Amt": 3',
            '[{"Tip_Amt": 4}]',
        ],
        2: ['[{"Tip_Amt": 10}, {"Tip_Amt": 10}]', "[]", '[{"Tip_Amt": 99}]'],
    }
    for feed_id, pages in feeds.items():
        for page_no, body in enumerate(pages):
            write_lines(tmp_path / f"{feed_id}-{page_no}.json", body)
    source = WebPages(
        spark,
        f"file://{tmp_path}/{{feed}}-{{page}}.json",
        [1, 2, 3],
        web.WebClient(connections=2),
    )
    trips_df = trips.load_trips(spark, source, namespace, first_page=0).read()
    assert collect_sorted_rows(trips_df, "feed_id", "tip_amt") == [
        (1, 0.0),
        (1, 1.0),
        (1, 2.0),
        (1, 4.0),
        (2, 10.0),
        (2, 10.0),
    ]
    assert collect_sorted_rows(
        spark.table(f"{namespace}.unreadable_pages"), "feed_id", "page_no"
    ) == [(1, 3)]
    assert collect_sorted_rows(
        trips.load_trips(spark, source, namespace, first_page=4).read(), "tip_amt"
    ) == [(4.0,)]


def test_books_are_requested_in_batches_of_keys(spark, namespace, tmp_path):
    write_lines(
        tmp_path / "a,b",
        json.dumps({"a": {"title": "First"}, "b": {"authors": [{}, {}]}}),
    )
    write_lines(tmp_path / "c", "<html>Try again</html>")
    tables = books.get_book_tables(spark, namespace)
    batches_df = batch_keys(
        make_df(spark, [("c",), ("a",), ("b",), ("a",), (None,)], key="string"),
        batch_size=2,
    )
    books.load_books(
        WebRecords(f"file://{tmp_path}/{{keys}}", web.WebClient(connections=2)),
        batches_df,
        tables,
    )
    assert collect_sorted_rows(
        books.books_with_child_counts(tables), "bibkey", "title", "author_rows"
    ) == [
        ("a", "First", 0),
        ("b", None, 2),
    ]
    assert collect_sorted_rows(
        spark.table(f"{namespace}.unreadable_responses"), "request_id"
    ) == [(2,)]


def test_every_key_is_in_exactly_one_batch(spark):
    batches = [
        keys for _, keys in batch_keys(spark.range(1000), batch_size=3).collect()
    ]
    assert sorted(key for keys in batches for key in keys) == list(range(1000))
    assert max(map(len, batches)) == 3


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [
        ([503, 429, 200], "answer"),
        ([404], None),
        ([403], HTTPError),
        ([500, 500, 500], HTTPError),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, statuses, outcome):
    remaining_statuses = list(statuses)

    def fake_urlopen(request, timeout):
        if (status := remaining_statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "", None, None)
        return BytesIO(b"answer")

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    client = web.WebClient(attempts=3, first_pause_seconds=0)
    if outcome is HTTPError:
        with pytest.raises(HTTPError):
            client.get("https://service.example/page")
    else:
        assert client.get("https://service.example/page") == outcome
    assert not remaining_statuses
