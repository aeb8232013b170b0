"""Unit tests for the cleaning and preparation steps, with hand-computed expected values."""

import datetime as dt
from decimal import Decimal

import pytest

from marginscope.functions import dates, labels
from marginscope.operators import channels, cleaning
from marginscope.operators.measures import with_metrics
from marginscope.operators.reshape import (
    collect_pivot_values,
    label_metrics,
    replicate_by_weight,
)
from tests.comparison import assert_rows, collect_sorted_rows

BOOKING_SCHEMA = "l3_customer string, product_type string, distribution_channel string"


def test_select_required_deduplicates_columns_and_reports_missing(frame):
    df = frame("`a | b.c` int, d int, e int", [])
    assert cleaning.select_required(df, ["d", "a | b.c", "d"]).columns == [
        "d",
        "a | b.c",
    ]
    with pytest.raises(ValueError, match="D, f"):
        cleaning.select_required(df, ["D", "e", "f"])


def test_rename_columns_ignores_missing_columns(frame):
    renamed = cleaning.rename_columns(
        frame("a int, b int", []), {"a": "x", "absent": "y"}
    )
    assert renamed.columns == ["x", "b"]


def test_normalize_columns_converts_to_snake_case(frame):
    expected = {
        "Return?": "is_return",
        "Is Stocked?": "is_stocked",
        "1st Order?": "isfirst_order",
        "GrossProift": "gross_profit",
        "PriceBranchFTEs": "price_branch_ftes",
        "BILL TO_CustomerID": "bill_to_customer_id",
        "Rank1": "rank_1",
        "COGSAmount": "cogs_amount",
        " Dock  Labor - Night ": "dock_labor_night",
        "Travel & Ent": "travel_and_ent",
        "Freight + Handling": "freight_plus_handling",
        "Cost/Unit": "cost_per_unit",
        "Margin %": "margin_pct",
    }
    df = frame(", ".join(f"`{header}` int" for header in expected), [])
    assert cleaning.normalize_columns(df).columns == list(expected.values())


def test_normalize_columns_raises_on_name_collision(frame):
    with pytest.raises(ValueError, match="net_revenue"):
        cleaning.normalize_columns(frame("`Net Revenue` int, NetRevenue int", []))


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz", "timestamp"])
def test_trailing_window_includes_start_date(frame, kind):
    days = [
        ("2025-03-29 18:00:00",),
        ("2023-03-29 00:00:00",),
        ("2023-03-28 23:59:59",),
        (None,),
    ]
    lines = frame("day string", days).selectExpr(
        "day", f"cast(day AS {kind}) AS invoice_date"
    )
    assert_rows(cleaning.filter_trailing_months(lines).select("day"), days[:2])


def test_trailing_window_raises_when_all_dates_are_null(frame):
    with pytest.raises(ValueError, match="invoice_date"):
        cleaning.filter_trailing_months(frame("invoice_date date", [(None,)]))


def test_calendar_arithmetic():
    assert dates.subtract_months(dt.date(2024, 2, 29), 24) == dt.date(2022, 2, 28)
    assert dates.subtract_months(dt.date(2025, 2, 28), 3) == dt.date(2024, 11, 28)
    assert dates.quarter_start(dt.date(2024, 12, 31)) == dt.date(2024, 10, 1)


def test_quarter_label_and_number(frame):
    days = frame("day date", [(dt.date(2003, 6, 30),), (None,)])
    actual = days.select(dates.quarter_label("day"), dates.quarter_number("day"))
    assert_rows(actual, [("Q2'03", dates.parse_quarter_label("Q2'03")), (None, None)])


def test_exclusions_drop_rows_where_predicate_is_null(frame):
    rows = [
        ("Cheese", "Cream"),
        (None, "Cream"),
        (None, "Butter"),
        ("Dairy", "Cream"),
        ("x", None),
    ]
    lines = frame("order_type string, product string", rows)
    actual = cleaning.exclude_combinations(
        lines, ["order_type", "product"], [("Cheese", "Cream")]
    )
    assert_rows(actual, rows[2:])
    assert_rows(cleaning.exclude_value(lines, "product", "Cream"), [(None, "Butter")])


def test_ratios_default_to_zero_and_composites_propagate_nulls(frame):
    amounts = [
        (-20, -4, 200, 8),
        (-20, None, 0, None),
        (None, -4, 200, 8),
        (0, 0, -5, -5),
    ]
    lines = frame("tier_2 int, tier_3 int, net_revenue int, order_qty_lbs int", amounts)
    actual = collect_sorted_rows(
        with_metrics(lines, [], ["tier_2_3", "tier_2_pct_sales", "tier_2_per_lb"])
    )
    expected = [
        (None, None, None),
        (None, 0.0, 0.0),
        (-24.0, -10.0, -2.5),
        (0.0, 0.0, 0.0),
    ]
    assert repr(actual) == repr(expected)


def test_label_flags_maps_values_and_skips_missing_columns(frame):
    flags = frame("gmo_indicator int", [(1,), (0,), (9,), (None,)])
    assert_rows(
        cleaning.label_flags(flags), [("Non - GMO",), ("GMO",), ("Other",), ("Other",)]
    )


def test_null_fills_only_affect_target_columns(frame):
    nulls = frame("name string, a_recency int, a_segment string, n int", [(None,) * 4])
    assert_rows(cleaning.fill_unknown(nulls), [("UNKNOWN", None, "UNKNOWN", None)])
    fill_values = {"_recency": 0, "_segment": "NA"}
    assert_rows(cleaning.fill_by_suffix(nulls, fill_values), [(None, 0, "NA", None)])


def test_round_measures_rounds_half_away_from_zero(frame):
    df = frame("a double, b decimal(5,2)", [(-1.00005, Decimal("2.50"))])
    actual = cleaning.add_load_date(
        cleaning.round_measures(df, {"a": 4, "b": 0}), "now"
    )
    assert_rows(actual, [(-1.0001, 3, "now")])


def test_spend_bands_are_contiguous(frame):
    bands = {
        -1.0: "$0-$500k",
        500_000.0: "$0-$500k",
        999_999.5: "$501k-$999k",
        1_000_000.0: "$1M-$2.5M",
        2_500_000.0: "$1M-$2.5M",
        2_500_001.0: ">$2.5M",
        None: None,
    }
    totals = frame("net_revenue double", [(total,) for total in bands])
    assert_rows(totals.select("net_revenue", labels.spend_band()), list(bands.items()))


def test_cohort_key_skips_null_components(frame):
    lines = frame(
        BOOKING_SCHEMA,
        [("c", "Butter", "Retail"), ("c", "Butter", None), ("c", None, None)],
    )
    assert_rows(
        lines.select(labels.cohort_key()), [("Retail | Butter",), ("Butter",), ("",)]
    )


def test_metric_names_split_into_measure_and_format(frame):
    expected = [
        ("tier_2_3", "tier_2_3", "Actual $"),
        ("tier_2_per_lb", "tier_2", "$/lb"),
        ("plant_ops_pct_sales", "plant_ops", "% Sales"),
    ]
    assert_rows(
        label_metrics(frame("metric string", [row[:1] for row in expected])), expected
    )


def test_rows_are_replicated_by_weight(frame):
    weighted = frame(
        "value string, weight int", [("a", 3), ("b", 1), ("c", 0), ("d", None)]
    )
    assert_rows(replicate_by_weight(weighted), [("a",)] * 3 + [("b",)])


def test_collect_pivot_values_raises_above_cardinality_limit(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert collect_pivot_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="pivotMaxValues"):
        collect_pivot_values(spark.range(4), "id")


def test_dominant_channel_is_mode_with_ties_broken_ascending_nulls_first(
    frame, at_any_size
):
    bookings = {
        "tie": ["B", "B", "A", "A", "C"],
        None: ["B", None],
        "clear": ["Z", "Z", "A"],
    }
    dominant = {"tie": "A", None: None, "clear": "Z"}
    lines = frame(
        BOOKING_SCHEMA,
        [(cust, "p", channel) for cust in bookings for channel in bookings[cust]],
    )
    expected = [
        (cust, "p", dominant[cust]) for cust in bookings for _ in bookings[cust]
    ]
    actual = channels.apply_dominant_channel(lines)
    assert_rows(actual, expected)
    assert_rows(channels.apply_dominant_channel(actual), expected)

    counts = channels.count_channels(lines)
    assert_rows(channels.DominantChannelMapping(counts).audit(counts), [(2, 0, 10)])
    conflicts = [("tie", "p", 3, 5, "A", 3), ("clear", "p", 2, 3, "Z", 1)]
    assert_rows(channels.find_conflicts(counts), conflicts)
