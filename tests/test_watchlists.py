"""Test the watchlist store, which is keyed by owner. All owner names are fictional."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from marginscope.jobs.watchlist_store import store_edits, store_uploads
from marginscope.metrics import METRICS
from marginscope.operators import watchlists
from marginscope.operators.thresholds import evaluate_thresholds
from tests.comparison import assert_rows

STORE_SCHEMA = "user_cred string, remark string"
UPLOAD_SCHEMA = f"uploaded_at int, upload_id int, upload_owner string, {STORE_SCHEMA}"
EDIT_SCHEMA = "edited_at int, edit_id int, user_cred string, column_name string, column_value string"
STORED_ROWS = [("ann", "a"), ("ann", "a"), ("ANN", "b"), (None, "c")]


def test_upload_replaces_owner_rows_or_appends_without_owner(frame):
    stored_df = frame(STORE_SCHEMA, STORED_ROWS)
    upload_df = frame(STORE_SCHEMA, [("ann", "new")])
    assert_rows(
        watchlists.append_or_replace(stored_df, upload_df, "ann"),
        [*STORED_ROWS[2:], ("ann", "new")],
    )
    assert_rows(
        watchlists.append_or_replace(stored_df, upload_df),
        [*STORED_ROWS, ("ann", "new")],
    )


def test_single_edit_can_add_column(frame):
    edited_df = watchlists.initialize_journal(
        frame(STORE_SCHEMA, STORED_ROWS), "ANN", "remark", "x"
    )
    edited_df = watchlists.initialize_journal(edited_df, "ann", "team", "north")
    assert_rows(
        edited_df, [("ann", "a", "north")] * 2 + [("ANN", "x", None), (None, "c", None)]
    )


def test_bulk_uploads_match_sequential_uploads(frame, at_any_size):
    rng = random.Random(6)
    owners = ["ann", "ANN", "bo", "cy", "di", None]
    uploads = []
    for i in range(60):
        upload_owner = rng.choice([*owners[:4], *[None] * 12])
        upload_key = (rng.randrange(5), rng.randrange(4))
        uploads.append((*upload_key, upload_owner, rng.choice(owners), str(i)))
    expected = list(STORED_ROWS)
    for upload_key in sorted({row[:2] for row in uploads}):
        upload_rows = [row for row in uploads if row[:2] == upload_key]
        upload_owners = {row[2] for row in upload_rows} - {None}
        expected = [row for row in expected if row[0] not in upload_owners] + [
            row[3:] for row in upload_rows
        ]
    assert_rows(
        watchlists.apply_uploads(
            frame(STORE_SCHEMA, STORED_ROWS), frame(UPLOAD_SCHEMA, uploads)
        ),
        expected,
    )


def test_latest_edit_is_applied_even_when_value_is_null(frame):
    edits = [
        (2, 1, "ann", "remark", "earlier id"),
        (2, 2, "ann", "remark", None),
        (1, 3, "ann", "remark", "earlier time"),
        (1, 4, "ANN", "team", "north"),
        (1, 5, None, "remark", "nobody's"),
        (1, 6, "ANN", "user_cred", "not editable"),
    ]
    expected = [("ann", None, None)] * 2 + [("ANN", "b", "north"), (None, "c", None)]
    stored_df = frame(STORE_SCHEMA, STORED_ROWS)
    for _ in range(2):
        stored_df = watchlists.apply_edits(
            stored_df, frame(EDIT_SCHEMA, edits), ["remark", "team"]
        )
        assert_rows(stored_df, expected)


def test_store_resumes_from_last_complete_version_after_failed_write(
    spark, frame, tmp_path
):
    store_path = str(tmp_path)
    store_uploads(
        frame(UPLOAD_SCHEMA, [(1, 1, "ann", "ann", "new")]),
        store_path,
        frame(STORE_SCHEMA, STORED_ROWS),
    )
    failing_upload_df = spark.range(1).selectExpr(
        "2 uploaded_at", "2 upload_id", "'ann' upload_owner", "'ann' user_cred"
    )
    with pytest.raises(PySparkException, match="unreadable"):
        store_uploads(
            failing_upload_df.withColumn("remark", raise_error("unreadable")),
            store_path,
        )
    edited_df = store_edits(
        frame(EDIT_SCHEMA, [(1, 1, "ANN", "remark", "edited")]), store_path
    )
    expected = [("ann", "new"), ("ANN", "edited"), (None, "c")]
    assert_rows(edited_df.select("user_cred", "remark"), expected)


def test_value_equal_to_alert_level_is_not_a_breach(frame):
    dates = [dt.date(2025, 1, day) for day in (1, 2, 3, 4)]
    lines_df = frame(
        "invoice_date date, value double", zip(dates, [-5.0, -9.0, -5.0, None])
    )
    lines_df = lines_df.selectExpr(
        "'c' l3_customer",
        "'k' cohort",
        "'o' order_type",
        "*",
        *(f"value {metric}" for metric in METRICS),
    )
    expected = [
        ("ann", "c", "tier_2_k_o", -9, 4, 0, None),
        ("ann", "c", "tier_2_k_o", -5, 4, 1, dates[1]),
        (None, "c", "tier_2_k_o", 0, 4, 3, dates[2]),
        ("ann", "c", "net_revenue_pct_sales_k_o", 0, 4, 0, None),
        ("ann", "other", "tier_2_k_o", 0, 0, 0, None),
    ]
    invalid_rows = [
        ("ann", None, "tier_2_k_o", 0),
        ("ann", "c", "broken", 0),
        ("ann", "c", None, None),
    ]
    watchlist_df = frame(
        "user_cred string, l3_customer string, benchmark_key string, alert_level decimal(18,2)",
        [row[:4] for row in expected] * 2 + invalid_rows,
    )
    assert_rows(evaluate_thresholds(watchlist_df, lines_df.drop("value")), expected)
