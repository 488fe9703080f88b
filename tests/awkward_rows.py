"""Edge-case rows appended to the sample tables. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import at, make_message, make_trip

EDGE_CASE_TRIPS = [
    make_trip(
        "2019-01-05 10:00",
        fare_amount=0.5005,
        tip_amount=-0.0005,
        total_amount=2.6745,
        trip_distance=1e-9,
    ),
    make_trip(
        "2019-01-05 10:01",
        fare_amount=nan,
        tip_amount=inf,
        total_amount=1e16,
        passenger_count=2**40,
    ),
    make_trip(
        "2019-01-05 10:02",
        total_amount=999999999999999.9,
        fare_amount=-0.0,
        ratecodeid=-(2**31) - 1,
    ),
    make_trip("2019-01-05 10:03:59.120000", minutes=0.02, vendorid=2**62),
    make_trip("2019-03-10 02:30", minutes=45),
    make_trip("2019-11-03 00:50", minutes=90),
    make_trip("1969-12-31 23:59:59.500000", minutes=1, month="2019-01"),
    make_trip("1582-10-10 12:00", month="2019-02"),
    make_trip(None, month="2019-01", pulocationid=None),
    make_trip(None, month="2025-11", pulocationid=None, total_amount=99.0),
    make_trip("2019-01-06 10:00", minutes=None, total_amount=500.0),
    make_trip("2019-01-06 10:00", minutes=-5, total_amount=None),
    make_trip("2019-01-07 10:00", payment_type=None),
    make_trip("2019-01-07 10:00", month="2025-11", payment_type=3),
    make_trip("2019-01-08 10:00", payment_type=0),
    make_trip("2019-01-08 10:00", month="2025-11", payment_type=2),
    make_trip("2019-01-09 10:00", store_and_fwd_flag="￮"),
    make_trip("2019-01-09 10:00", store_and_fwd_flag="\U0001f695"),
    make_trip("2019-12-20 10:00", minutes=30),
    make_trip("2019-12-20 10:00", minutes=20, month="2020-01"),
    make_trip("2024-03-14 23:50", vendorid=11),
    make_trip("2024-03-14 23:50:00.000001", vendorid=12),
    make_trip("2025-11-30 23:59:59.999999", trip_distance=1.0),
    make_trip("2025-12-01 00:00", month="2025-11", trip_distance=99.9),
    *(
        make_trip("2025-11-18 09:00", pulocationid=location, dolocationid=location)
        for location in range(9001, 9006)
    ),
]

REISSUED_TRIPS = [
    make_trip(
        "2019-01-05 10:00",
        month="2019-10",
        passenger_count=nan,
        tip_amount=nan,
        total_amount=None,
    ),
    make_trip("1999-05-05 10:00", month="2025-12", store_and_fwd_flag=" "),
    make_trip(None, month="2025-12"),
]

EDGE_CASE_ZONES = [
    (9001, "Unknown", "Unknown Zone", ""),
    (9002, " North ", 'Say "hi", \\ twice\\', "None"),
    (9003, "#1", "Two\nlines", "null "),
    (9004, None, "", None),
    (9005, "North", "Marrow Quay North", "Côte"),
]

CSV_FILES = {
    "green_tripdata_2021-09.csv.gz": [
        "Total_Amount,VendorID,lpep_pickup_datetime,store_and_fwd_flag,fare_amount,PULocationID,new fee",
        "10000000.50,1,2021-09-01 10:00:00,01,1e3,1234567890123456789,1",
        "Total_Amount,VendorID,lpep_pickup_datetime,store_and_fwd_flag,fare_amount,PULocationID,new fee",
        '5.,1.0,2021-03-14 02:30:00,"N", 1,1.5,',
        ".5,1.5,0000-01-01 00:00:00,é,NaN,-0,",
        "1 ,+1,2021-09-01 24:00:00,#,٣,007,",
        "1,2,2021-09-01 23:59:60,N,1,1,1",
        "1,2,2021-9-1 10:00:00,N,1,1,1",
        ",,,,,,",
        ",,,,,,,",
        " ",
        "",
    ],
    "fhv_tripdata_2020-01.csv.gz": [
        "dispatching_base_num,PUlocationID,pickup_datetime",
        "00123,123456789012345678,2020-01-01T10:00:00",
        "00124,2.00,2020-01-01 10:00:00",
        "00125,99999999999999999999,2020-01-01 10:00:00.5",
    ],
}

_VALID_MESSAGE = make_message(
    "2025-10-01 08:00:00", 7001, trip_distance=5.0, tip_amount=0.005
)

PAYLOADS = [
    _VALID_MESSAGE,
    f" {_VALID_MESSAGE}\n",
    *(
        f"{_VALID_MESSAGE}{suffix}"
        for suffix in (
            " x",
            _VALID_MESSAGE,
            f",{_VALID_MESSAGE}",
            "]",
            "}",
            '],"x":[1',
            "]}",
        )
    ),
    f"[{_VALID_MESSAGE}]",
    _VALID_MESSAGE.replace('"', "'"),
    "null",
    "5",
    '"text"',
    make_message(
        "2025-10-01 08:05:00", 7001, trip_distance=6, tip_amount="1", total_amount=True
    ),
    make_message(
        "2025-10-01 08:10:01",
        7001,
        trip_distance="9.5",
        tip_amount=[1],
        total_amount={"a": 1},
    ),
    make_message("2025-10-01 08:10:02", "7001", trip_distance="NaN"),
    make_message("2025-10-01 08:10:03", 7001.5, tip_amount=nan),
    make_message("2025-10-01 08:10:04", nan, total_amount=1e300),
    make_message("2025-10-01 08:10:05", 2**70),
    make_message("2025-03-09 02:30:00", 9001, tip_amount=1e8, total_amount=0.0005),
    make_message("1969-12-31 23:59:59", 9004, tip_amount=-0.125),
    make_message("2025-09-01 00:00:00", 9003, tip_amount=1e30),
    *(
        make_message(time, trip_distance=7.0)
        for time in ("2025-02-30 10:00:00", "2025-10-01", "2025-10-01 8:00:00")
    ),
    make_message(20251001, trip_distance=7.0),
]

_VALID_RECORD = '{"Tip_Amt": 0.005, "Payment_Type": "Cash"}'
_EDGE_CASE_RECORD = {
    "Tip_Amt": "1.0",
    "tip_amt": 2,
    "Payment_Type": 3,
    "Passenger_Count": 2.5,
    "Trip_Pickup_DateTime": "2009-06-31 10:00:00",
    "vendor_name": {"legal": ["A"]},
    "isShared2Way": True,
    "Big": 2**64,
}

PAGES = [
    *((-1, page_number, f"[{_VALID_RECORD}]") for page_number in (-1, 0, 1, 2, 4)),
    (-2, 2, f"[{_VALID_RECORD}]"),
    *(
        (-3, page_number, body)
        for page_number, body in enumerate(
            [
                *(
                    f"[{_VALID_RECORD}{suffix}"
                    for suffix in (", null]", ", 1]", ", []]", "] x", "],[]", "]]")
                ),
                *(_VALID_RECORD, "", "null", '[{"Tip_Amt": NaN}]'),
                json.dumps([_EDGE_CASE_RECORD, {}]),
                json.dumps([_EDGE_CASE_RECORD, None]),
                " [ \n] ",
                f"[{_VALID_RECORD}]",
            ],
            1,
        )
    ),
    *((-4, page_number, f"[{_VALID_RECORD}]") for page_number in range(1, 1003)),
]

_EDGE_CASE_BOOK = {
    "key": "/books/odd",
    "title": 7,
    "subtitle": "2020-01-01 10:00:00",
    "number_of_pages": "many",
    "cover": ["front"],
    "request_id": "shadow",
    "authors": [
        None,
        "anonymous",
        {
            "url": "/authors/odd",
            "name": 5,
            "Name": "x",
            "born": {"on": "2020-01-01 10:00:00"},
        },
    ],
    "identifiers": {"loose": "no list", 'it\'s "new".': [1, 2.5, True]},
    "subjects": {"name": "not a list"},
    "grid": [[1, 2], [], [[3]]],
    "deep": [{"a": {"b": {"c": [{"d": {"e": {"f": ["bottom"]}}}]}}}],
    "always_empty": [],
}

BOOK_BODIES = [
    json.dumps(
        {
            "A": _EDGE_CASE_BOOK,
            "B": {"key": "/books/odd", "title": "Second", "authors": [{}]},
            "C": [1],
            "D": None,
        }
    ),
    json.dumps({"E": {"key": 5}, "F": {}}),
    json.dumps({"G": {"key": "/books/B1"}}),
    json.dumps({"H": {"key": "/books/trailing"}}) + " x",
    json.dumps([{"key": "/books/listed"}]),
]

_CSV_LINES = [(name, line) for name, (_, *lines) in CSV_FILES.items() for line in lines]
_FIRST_ID = 10**12

EDGE_CASE_ROWS = {
    "yellow_tripdata": EDGE_CASE_TRIPS,
    "green_tripdata": EDGE_CASE_TRIPS,
    "green_tripdata_reissue": REISSUED_TRIPS,
    "fhv_tripdata": EDGE_CASE_TRIPS,
    "taxi_zone_lookup": EDGE_CASE_ZONES,
    "payment_type_lookup": [(90, None), (91, ""), (92, ' "a", b ')],
    "trip_csv_files": [(name, header) for name, (header, *_) in CSV_FILES.items()],
    "trip_csv_lines": [
        (line_id, *line) for line_id, line in enumerate(_CSV_LINES, _FIRST_ID)
    ],
    "trip_messages": [
        (
            _FIRST_ID - index,
            at("2025-10-01 08:10") + timedelta(seconds=index // 3),
            payload,
        )
        for index, payload in enumerate(PAYLOADS)
    ],
    "trip_api_pages": PAGES,
    "book_api_responses": list(enumerate(BOOK_BODIES, _FIRST_ID)),
}


def write_with_awkward_rows(sample_dir: Path, folder: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.column_names, row, strict=True))
            )
            for row in rows
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), folder / f"{name}.parquet"
        )


def write_without_rows(sample_dir: Path, folder: Path) -> None:
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
