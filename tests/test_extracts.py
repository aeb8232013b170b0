"""Tests for parsing branch CSV extracts. The malformed records below are synthetic."""

import csv
import datetime as dt
import re
from decimal import Decimal
from marginscope.operators.extracts import describe_headers, parse_records
from tests.comparison import assert_rows, collect_sorted_rows

FILE_SCHEMA = "file_id long, csv_text string"
HEADER = "InvoiceIDLine,BILL TO_CustomerName,InvoiceDate,ShipQty"
REJECTED_ROW = (None, None, None, None)


def test_parse_records_classifies_valid_and_malformed_records(frame):
    long_name = '""x,' * 20_000
    expected_by_line = {
        '-7,"A, ""B""",2024-02-29,1.5': (
            "ok",
            -7,
            'A, "B"',
            dt.date(2024, 2, 29),
            Decimal("1.5"),
        ),
        '007, 5" pipe ,,"-3"': ("ok", 7, ' 5" pipe ', None, -3),
        ',"",,': ("ok", None, None, None, None),
        f'1,"{long_name}",,': ("ok", 1, '"x,' * 20_000, None, None),
        '1,"open,2024-01-01,1': ("bad_shape", *REJECTED_ROW),
        '1,a,2024-01-01,"1': ("bad_shape", *REJECTED_ROW),
        '1,a,2024-01-01,"1""': ("bad_shape", *REJECTED_ROW),
        "1,a,2024-01-01": ("bad_shape", *REJECTED_ROW),
        "x,a,2024-01-01,1,": ("bad_shape", *REJECTED_ROW),
        " ": ("bad_shape", *REJECTED_ROW),
        "2147483648,a,,": ("bad_value", *REJECTED_ROW),
        "+1,a,,": ("bad_value", *REJECTED_ROW),
        "1 ,a,,": ("bad_value", *REJECTED_ROW),
        "1.0,a,,": ("bad_value", *REJECTED_ROW),
        "1,a,2023-02-29,": ("bad_value", *REJECTED_ROW),
        "1,a,2024-1-01,": ("bad_value", *REJECTED_ROW),
        "1,a,,1.005": ("bad_value", *REJECTED_ROW),
        "1,a,,1e3": ("bad_value", *REJECTED_ROW),
        "1,a,,10000000000000000": ("bad_value", *REJECTED_ROW),
    }
    records = parse_records(
        frame(FILE_SCHEMA, [(1, "\r\n".join([HEADER, *expected_by_line]))])
    )
    actual = records.select(
        "raw_line",
        "status",
        "order_line",
        "bill_to_customer_name",
        "invoice_date",
        "order_quantity",
    )
    assert_rows(
        actual, [(line, *expected) for line, expected in expected_by_line.items()]
    )


def test_parse_records_uses_first_matching_header_and_skips_blank_lines(frame):
    csv_texts = [
        'Other,"LedgerID",LedgerID\n\nx,1,oops\n\r\nx,2,3\n',
        "\n5",
        "LedgerID",
        "",
        None,
    ]
    records = parse_records(frame(FILE_SCHEMA, enumerate(csv_texts)))
    actual = records.select("file_id", "record_no", "status", "ledger_id")
    assert_rows(actual, [(0, 1, "ok", 1), (0, 2, "ok", 2), (1, 1, "ok", None)])


def test_describe_headers_flags_normalized_name_collisions(frame):
    files = frame(
        FILE_SCHEMA,
        [(1, 'Net Revenue,"a,B",,NetRevenue\r\n1,2'), (2, "NetRevenue"), (3, "")],
    )
    expected = [
        (1, 1, "Net Revenue", "net_revenue", True),
        (1, 2, "a,B", "a,b", False),
        (1, 3, "", "", False),
        (1, 4, "NetRevenue", "net_revenue", True),
        (2, 1, "NetRevenue", "net_revenue", False),
    ]
    assert_rows(describe_headers(files), expected)


def reference_parse_csv(text):
    header, *lines = re.split("\r?\n", text)
    return next(csv.reader([header])), [
        next(csv.reader([line])) for line in lines if line
    ]


def cast_field(field, data_type):
    if not field or data_type == "string":
        return field or None
    if data_type == "date":
        return dt.datetime.strptime(field, "%Y-%m-%d").date()
    if not re.fullmatch(r"-?\d+(\.\d\d?)?", field):
        raise ValueError(field)
    return Decimal(field) if data_type.startswith("decimal") else int(field)
