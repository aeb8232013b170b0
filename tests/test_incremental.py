"""Tests that incremental merges and refreshes are idempotent and write only affected rows."""

import datetime as dt

import pytest

from marginscope.jobs.incremental import merge_invoice_lines, refresh_monthly_totals
from marginscope.jobs.restatements import explain_changes
from tests.comparison import assert_rows

JANUARY = dt.date(2025, 1, 1)
FEBRUARY = dt.date(2025, 2, 1)


@pytest.fixture
def lines_of(frame):
    """Return a factory that builds invoice lines from (id, load hour, invoice date, profit)."""

    def build(*rows):
        schema = (
            "invoice_line_id long, hour int, invoice_date date, profit decimal(18,2)"
        )
        df = frame(schema, rows)
        return df.selectExpr(
            "invoice_line_id",
            "make_timestamp_ntz(2025, 3, 1, hour, 0, 0.000001) AS loaded_at",
            "invoice_date",
            *(f"'x' AS {c}" for c in ("l3_customer", "product_type")),
            *(
                f"profit AS {c}"
                for c in ("enterprise_profit", "cost_to_serve", "net_revenue")
            ),
            "profit AS order_qty_lbs",
        )

    return build


def read_latest_write(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.iterdir())))


def test_merge_keeps_latest_record_regardless_of_arrival_order(
    spark, lines_of, tmp_path
):
    merge_invoice_lines(
        lines_of(
            (1, 5, JANUARY, 1),
            (2, 5, JANUARY, 2),
            (3, 5, JANUARY, 3),
            (4, 5, JANUARY, 4),
        ),
        str(tmp_path),
    )
    changes = lines_of(
        (1, 6, None, None), (2, 4, JANUARY, 99), (3, 5, JANUARY, 30), (5, 1, None, 5)
    )
    for _ in range(2):
        table = merge_invoice_lines(changes, str(tmp_path))
        actual = table.read().select("invoice_line_id", "enterprise_profit")
        assert_rows(actual, [(1, None), (2, 2), (3, 30), (4, 4), (5, 5)])
    assert_rows(
        read_latest_write(spark, tmp_path).select("invoice_line_id"),
        [(1,), (2,), (3,), (5,)],
    )


def test_refresh_is_idempotent_and_rewrites_only_affected_months(
    spark, lines_of, tmp_path
):
    initial = [(1, 1, JANUARY, 1), (2, 1, FEBRUARY, 2), (3, 2, None, None)]
    refresh_monthly_totals(lines_of(*initial), str(tmp_path))
    # Simulate an interrupted refresh, which leaves a directory with no commit record.
    (tmp_path / "00000002").mkdir()
    all_lines = lines_of(
        *initial, (4, 3, JANUARY, 10), (4, 3, JANUARY, 10), (5, 3, None, None)
    )
    for _ in range(2):
        table = refresh_monthly_totals(all_lines, str(tmp_path))
        actual = table.read().select("invoice_month", "line_count", "net_revenue")
        assert_rows(actual, [(JANUARY, 3, 21), (FEBRUARY, 1, 2), (None, 2, None)])
    assert_rows(
        read_latest_write(spark, tmp_path).select("invoice_month"),
        [(JANUARY,), (None,)],
    )


def test_refresh_handles_partial_and_late_arriving_loads(lines_of, tmp_path):
    lines = [
        (1, 5, JANUARY, 1),
        (2, 5, JANUARY, 2),
        (3, 5, FEBRUARY, 4),
        (4, 1, JANUARY, 8),
    ]
    for num_loaded in (1, 3, 4):
        table = refresh_monthly_totals(lines_of(*lines[:num_loaded]), str(tmp_path))
    actual = table.read().select("invoice_month", "line_count", "net_revenue")
    assert_rows(actual, [(JANUARY, 3, 11), (FEBRUARY, 1, 4)])


def test_explain_changes_reconciles_added_restated_moved_and_deleted_lines(lines_of):
    old = lines_of(*((n, 1, JANUARY, 10**n) for n in range(4)))
    restated = (0, 2, JANUARY, 1), (1, 2, JANUARY, 12), (2, 2, FEBRUARY, 100)
    new = lines_of(*restated, (9, 2, None, None))
    actual = explain_changes(old, new, ["net_revenue"]).drop("l3_customer", "metric")
    assert_rows(
        actual,
        [
            (JANUARY, 1111, 0, 0, 3, -1098, 13),
            (FEBRUARY, 0, 0, 0, 1, 100, 100),
            (None, 0, 1, 0, 0, 0, 0),
        ],
    )
