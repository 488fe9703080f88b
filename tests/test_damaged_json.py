"""Compare Spark and Python parsing of malformed JSON, using deliberately corrupted synthetic data."""

import json
import math
import random

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.plain_json import parse, coerce_value
from tripflow.plans.feeds.trips import trip_documents, parse_trips

_JSON_FRAGMENTS = [
    *'{}[],:"\\ 0.-e\n',
    "null",
    "true",
    '"x"',
    "[]",
    "{}",
    '"a":1,',
    "1e999",
]


def generate_corrupted_copies(text, count):
    """Return copies of the text, each with one or two short random deletions, replacements or insertions."""
    rng = random.Random(len(text))
    copies = []
    for _ in range(count):
        copy = text
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.choice(
                [0, len(copy), *(rng.randrange(len(copy)) for _ in range(8))]
            )
            end = start + rng.choice([0, 0, 1, 3])
            copy = copy[:start] + rng.choice(["", *_JSON_FRAGMENTS]) + copy[end:]
        copies.append(copy)
    return copies


def finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_corrupted_pages_yield_same_records_with_and_without_declared_schema(spark):
    bodies = generate_corrupted_copies(
        json.dumps([{"Tip_Amt": 1.5, "Payment_Type": "Cash"}, {"Tip_Amt": 200}, {}]),
        4000,
    )
    expected = [
        (
            page_no,
            record_no,
            coerce_value(record.get("Payment_Type"), "string"),
            finite_or_none(coerce_value(record.get("Tip_Amt"), "double")),
        )
        for page_no, page in enumerate(map(parse, bodies))
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        for record_no, record in enumerate(page)
    ]
    pages_df = make_df(
        spark,
        [(1, *page) for page in enumerate(bodies)],
        feed_id="bigint",
        page_no="bigint",
        body="string",
    )
    assert (
        collect_sorted_rows(
            parse_trips(pages_df), "page_no", "record_no", "payment_type", "tip_amt"
        )
        == expected
    )
    assert collect_sorted_rows(trip_documents(pages_df), "page_no", "record_no") == [
        row[:2] for row in expected
    ]
