"""Test parent and child tables for JSON documents across multiple loads. All documents are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import at, list_data_files, make_df, write_parquet
from tests.comparison import collect_sorted_rows
from tests.faults import stopped_at
from tripflow.plans.feeds import books, queries
from tripflow.sinks.catalog import list_tables
from tripflow.sinks.documents import DocumentTables
from tripflow.sinks.tables import Table
from tripflow.sources.keyed import RecordedResponses


def documents(spark, **documents_by_id):
    json_df = make_df(
        spark,
        [
            (root_id, json.dumps(document))
            for root_id, document in documents_by_id.items()
        ],
        _root_id="string",
        text="string",
    )
    return json_df.select("_root_id", F.parse_json("text").alias("_document"))


@pytest.fixture
def orders(spark, namespace):
    return DocumentTables(spark, namespace, "orders")


def test_append_evolves_schema_without_rewriting_existing_files(spark, orders):
    orders.append(
        documents(
            spark, a={"itemCount": 1, "at": "2020-01-01 10:00:00", "later": None}
        ),
        load_id=1,
    )
    first_load_files = list_data_files(spark, orders.parent.name)
    second_load_df = documents(
        spark,
        b={"itemCount": 2.5, "at": "soon", "later": True, "tags": ["x"]},
        c={"itemCount": 3},
    )
    for _ in range(2):
        orders.append(second_load_df, load_id=2)
    assert collect_sorted_rows(
        orders.parent.read(),
        "item_count",
        "item_count__v_double",
        "at",
        "at__v_string",
        "later",
    ) == [
        (1, None, at("2020-01-01 10:00"), None, None),
        (3, None, None, None, None),
        (None, 2.5, None, "soon", True),
    ]
    assert collect_sorted_rows(
        orders.table("orders__tags").read(), "_root_id", "value"
    ) == [("b", "x")]
    assert first_load_files < list_data_files(spark, orders.parent.name)


def test_child_rows_reference_correct_parent_row(spark, orders):
    lines = [
        {"sku": "p", "parts": [{"n": 1}, {"n": 2}]},
        {"sku": "q", "parts": [{"n": 1}]},
    ]
    orders.replace(documents(spark, a={"lines": lines}))
    parents_df = (
        orders.table("orders__lines").read().selectExpr("_row_id AS _parent_id", "sku")
    )
    parts_df = orders.table("orders__lines__parts").read()
    assert collect_sorted_rows(
        parts_df.join(parents_df, "_parent_id"), "sku", "_list_index", "_list_path", "n"
    ) == [
        ("p", 0, "0.0", 1),
        ("p", 1, "0.1", 2),
        ("q", 0, "1.0", 1),
    ]
    assert parts_df.select("_row_id").distinct().count() == 3


def test_replace_drops_only_its_own_stale_child_tables(spark, namespace, orders):
    Table(spark, f"{namespace}.orders__by_hand").replace(spark.range(1))
    orders.replace(documents(spark, a={"tags": [1]}))
    orders.replace(documents(spark, a={"notes": [1]}))
    assert sorted(list_tables(spark, namespace)) == [
        "orders",
        "orders__by_hand",
        "orders__notes",
    ]


def test_flattening_wide_object_preserves_all_values(spark, orders):
    votes = {f"user{number}": number for number in range(5_001)}
    orders.replace(documents(spark, a={"votes": votes}, b={"title": "ordinary"}))
    wide_row, ordinary_row = (
        orders.parent.read().toArrow().sort_by("_root_id").to_pylist()
    )
    assert {user: wide_row[f"votes__{user}"] for user in votes} == votes
    assert ordinary_row["title"] == "ordinary"


def test_integers_exceeding_double_precision_are_preserved(spark, orders):
    orders.replace(documents(spark, a={"codes": [12345678901234567890123, 2.5]}))
    assert collect_sorted_rows(orders.child_values(), "list_path", "value_text") == [
        ("0", "12345678901234567890123"),
        ("1", "2.5"),
    ]


def test_parses_long_strings_and_numbers_but_rejects_truncated_bodies(
    spark, namespace, tmp_path
):
    note = "n" * 21_000_000
    long_book = json.dumps({"x": {"key": "long", "notes": note}})
    bodies = [
        '{"x": {"key": "short"}}',
        long_book,
        long_book[:-1],
        f'{{"x": {{"key": "exact", "n": 0.{"1" * 1100}}}}}',
    ]
    path = write_parquet(
        tmp_path / "responses.parquet",
        enumerate(bodies),
        {"request_id": "bigint", "body": "string"},
    )
    source = RecordedResponses(spark.read.parquet(path))
    tables = books.get_book_tables(spark, namespace)
    books.load_books(source, source.requests(), tables)
    note_lengths = collect_sorted_rows(tables.parent.read(), "key", F.length("notes"))
    assert note_lengths == [("exact", None), ("long", len(note)), ("short", None)]
    assert collect_sorted_rows(
        spark.table(f"{namespace}.unreadable_responses"), "request_id"
    ) == [(2,)]

    page = json.dumps(
        [
            {"Tip_Amt": 9007199254740993, "remark": note},
            {"Tip_Amt": 1e21},
            {"Tip_Amt": "3"},
        ]
    )
    page_columns = {"feed_id": "bigint", "page_no": "bigint", "body": "string"}
    write_parquet(tmp_path / "trip_api_pages.parquet", [(1, 1, page)], page_columns)
    inferred_schema_df = queries.api_inferred_schema(spark, str(tmp_path))
    assert collect_sorted_rows(inferred_schema_df, "json_key", "filled_values") == [
        ("Tip_Amt", 3),
        ("remark", 1),
    ]
    assert (
        queries.api_trip_summary(spark, str(tmp_path)).first().total_tips
        == 10**21 + 9007199254740993
    )


def test_merge_rewrites_only_affected_buckets_and_tables(spark, namespace):
    orders = DocumentTables(spark, namespace, "orders", bucket_documents=5)
    orders.merge(
        documents(
            spark,
            tagged={"tags": [1]},
            **{f"id{number}": {"n": 0} for number in range(39)},
        ),
        load_id=1,
    )
    parent_files, tag_files = (
        list_data_files(spark, orders.table(name).name)
        for name in ("orders", "orders__tags")
    )
    orders.merge(documents(spark, id7={"n": 1}), load_id=2)
    assert collect_sorted_rows(orders.parent.read(), "n") == [(0,)] * 38 + [
        (1,),
        (None,),
    ]
    assert (
        len(parent_files) > 4
        and len(parent_files - list_data_files(spark, orders.parent.name)) == 1
    )
    assert list_data_files(spark, orders.table("orders__tags").name) == tag_files


def test_interrupted_book_merge_resumes_without_orphaned_rows(spark, namespace):
    versions = [
        {"x": {"key": "k1", "title": "Old", "authors": [{"name": "A"}, {"name": "B"}]}},
        {"x": {"key": "k2", "title": "Other", "authors": [{"name": "C"}]}},
        {"x": {"key": "k1", "title": "Draft", "authors": [{"name": "D"}]}},
        {
            "x": {"key": "k1", "title": "Lower bibkey"},
            "y": {"key": "k1", "title": "New"},
        },
    ]
    responses_df = make_df(
        spark, enumerate(map(json.dumps, versions)), request_id="bigint", body="string"
    )
    tables = books.get_book_tables(spark, namespace)
    books.merge_new_responses(responses_df.filter("request_id < 2"), tables)
    with stopped_at(Table, "rewrite_partitions", call=2):
        books.merge_new_responses(responses_df.filter("request_id < 3"), tables)
    for available_df in (responses_df, responses_df.filter("request_id < 2")):
        books.merge_new_responses(available_df, tables)
    assert collect_sorted_rows(tables.parent.read(), "key", "title") == [
        ("k1", "New"),
        ("k2", "Other"),
    ]
    assert collect_sorted_rows(tables.table("books__authors").read(), "name") == [
        ("C",)
    ]
