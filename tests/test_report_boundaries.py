"""Boundary-case tests for each report, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from math import log

import pytest

from salesmart.catalog import REPORTS
from salesmart.functions.calendar import Period
from salesmart.pricing.effects import decompose_price_volume
from tests.builders import lines, create_received_lines, collect_sorted_rows, table

ALWAYS_VALID_INTERVAL = ("2024-01-01", "9999-12-31")
MASTERS = {
    "stores": [("S01", "First"), ("S02", "Second")],
    "product_categories": [(7, "Seventh")],
    "products": [(1, "P1", 7, *ALWAYS_VALID_INTERVAL)],
    "price_revisions": [(1, "10", *ALWAYS_VALID_INTERVAL)],
}


def day(offset: int) -> str:
    return str(date(2024, 10, 1) + timedelta(offset))


def make_line_on_day(offset: int, **overrides) -> dict:
    return {"business_date": day(offset), **overrides}


@pytest.fixture
def report(spark):
    def run_report(name: str, loaded=(), incoming=(), columns=(), **master_overrides):
        report_fn, *input_names = REPORTS[name]
        line_dfs = {
            "lake_lines": lines(spark, *loaded),
            "incoming_lines": create_received_lines(spark, *incoming),
        }
        master_rows = MASTERS | master_overrides
        inputs = [
            line_dfs[key] if key in line_dfs else table(spark, key, *master_rows[key])
            for key in input_names
        ]
        return collect_sorted_rows(report_fn(*inputs), *columns)

    return run_report


def test_rolling_7d_revenue_spans_months_and_month_to_date_resets(report):
    columns = ("business_date", "lines", "revenue_7d", "month_to_date")
    actual = report(
        "daily_store_sales",
        [make_line_on_day(-1), make_line_on_day(6, qty="2")],
        columns=columns,
    )
    assert len(actual) == 8
    assert actual[-2:] == [(day(5), 0, "10.00", "0.00"), (day(6), 1, "20.00", "20.00")]


def test_scorecard_ranks_on_rounded_revenue_and_change_is_null_after_missing_month(
    report,
):
    loaded = [
        make_line_on_day(-61),
        make_line_on_day(0),
        make_line_on_day(0, store_id="S02", unit_price="10.004"),
        make_line_on_day(-1, store_id="S02"),
    ]
    columns = ("month", "store_id", "revenue_rank", "revenue_change")
    actual = report("store_monthly_scorecard", loaded, columns=columns)
    assert actual[-2:] == [("2024-10", "S01", 1, None), ("2024-10", "S02", 1, "0.00")]


def test_hourly_traffic_assigns_bill_spanning_midnight_to_start_hour(report):
    loaded = [
        {"ts": "2024-10-06 23:59:59"},
        {"ts": "2024-10-07 00:00:01"},
        {"ts": None},
    ]
    null_ts_bill = {"bill_no": "B2", "ts": None}
    assert report("hourly_store_traffic", [*loaded, null_ts_bill]) == [
        ("S01", 7, 23, 1, 3, "30.00")
    ]


def test_top_ten_products_break_ties_by_code_point_order(report):
    codes = "aBCDEFGHIJK"
    products = [(sk, code, 7, *ALWAYS_VALID_INTERVAL) for sk, code in enumerate(codes)]
    loaded = [{"product_code": code} for code in codes]
    columns = ("position", "product_code")
    actual = report(
        "top_products_by_category", loaded, columns=columns, products=products
    )
    assert actual == list(enumerate(codes[1:], 1))


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(report):
    loaded = [
        {"product_code": str(price), "unit_price": price} for price in (80, 15, 5, 0)
    ]
    actual = report(
        "product_abc_classes", loaded, columns=("abc_class", "cumulative_revenue")
    )
    assert actual == [("A", "80.00"), ("B", "95.00"), ("C", "100.00")]


def test_unsold_products_are_flagged_from_day_90_ignoring_returns(report):
    products = [(sk, f"P{sk}", 7, *ALWAYS_VALID_INTERVAL) for sk in (1, 2, 3)] + [
        (4, "P4", 7, day(-9), day(0))
    ]
    loaded = [
        make_line_on_day(-90),
        make_line_on_day(0, line_type="RETURN"),
        make_line_on_day(-89, product_code="P2"),
    ]
    actual = report("unsold_products", loaded, products=products)
    assert actual == [("P1", day(-90), 90), ("P3", None, None)]


def test_return_matches_only_strictly_earlier_sale_within_30_days(report):
    def make_return_line(bill_no, ts, price="10"):
        return {
            "bill_no": bill_no,
            "ts": ts,
            "unit_price": price,
            "line_type": "RETURN",
        }

    loaded = [
        {},
        make_return_line("at once", "2024-10-01 10:00:00"),
        make_return_line("just in time", "2024-10-31 10:00:00", "10.0001"),
        make_return_line("late", "2024-10-31 10:00:01"),
    ]
    actual = report("match_returns_to_sales", loaded, columns=("bill_no", "status"))
    assert actual == [
        ("at once", "NO_SALE"),
        ("just in time", "OVERPAID"),
        ("late", "NO_SALE"),
    ]


def test_cube_level_distinguishes_subtotal_from_null_category(report):
    columns = ("level", "category_id", "lines")
    actual = report("revenue_cube", [{}, {"product_code": "unknown"}], columns=columns)
    assert actual[-3:] == [(6, 7, 1), (6, None, 1), (7, None, 2)]


def test_day_with_overlapping_price_revisions_has_no_list_price(report):
    revisions = [(1, "10", *ALWAYS_VALID_INTERVAL), (1, "10", day(1), day(2))]
    loaded = [
        make_line_on_day(0, unit_price="9", qty="3"),
        make_line_on_day(0),
        make_line_on_day(1, unit_price="1"),
        make_line_on_day(2, unit_price="12"),
    ]
    actual = report("billed_vs_list_price", loaded, price_revisions=revisions)
    assert actual == [("2024-10", "S01", 3, 1, 1, "3.00", "2.00")]


def test_volume_effect_uses_base_price_and_new_product_has_no_price_effect(spark):
    loaded = [
        {"business_date": "2024-03-31", "qty": "2"},
        {"business_date": "2024-11-01", "qty": "3", "unit_price": "12"},
        {"business_date": "2024-11-30", "product_code": "P2"},
        {"business_date": "2024-12-01"},
    ]
    columns = ("product_code", "volume_effect", "price_effect")
    effects_df = decompose_price_volume(
        lines(spark, *loaded), Period.month(2024, 3), Period.month(2024, 11)
    )
    assert collect_sorted_rows(effects_df, *columns) == [
        ("P1", "10.00", "6.00"),
        ("P2", "10.00", "0.00"),
    ]


def test_price_change_impact_requires_full_14_day_windows(report):
    revisions = [
        (1, "10", day(-99), day(0)),
        (1, "11", day(0), day(1)),
        (1, "9", day(1), day(99)),
    ]
    loaded = [
        make_line_on_day(-15, qty="100"),
        make_line_on_day(-14, qty="1"),
        make_line_on_day(0, qty="2"),
        make_line_on_day(13, qty="4"),
    ]
    columns = ("change_date", "units_before", "units_after")
    actual = report(
        "price_change_impact", loaded, columns=columns, price_revisions=revisions
    )
    assert actual == [(day(0), "1.000", "6.000")]


def test_elasticity_is_minus_one_when_price_doubles_and_units_halve(report):
    weekly_lines = [
        make_line_on_day(7 * n, qty=2 - n % 2, unit_price=10 + 10 * (n % 2))
        for n in range(8)
    ]
    insufficient_history = [line | {"product_code": "P2"} for line in weekly_lines[:7]]
    actual = report("price_elasticity", weekly_lines + insufficient_history)
    assert actual == [("P1", 8, pytest.approx(-1), pytest.approx(log(20)))]


def test_delivery_report_counts_loaded_new_and_duplicate_lines(report):
    incoming = [
        {"source_file": "B", "line_no": None},
        {"source_file": "B", "line_no": 2},
        {"source_file": "a", "line_no": 2, "received_at": "2024-09-30 23:59:59"},
    ]
    columns = (
        "source_file",
        "days_late",
        "already_loaded",
        "new_lines",
        "repeated_lines",
    )
    actual = report("delivery_report", [{"line_no": None}], incoming, columns)
    assert actual == [("B", 92, 1, 0, 1), ("a", -1, 0, 1, 0)]


def test_resend_conflicts_detect_null_and_case_changes_but_ignore_file_name(report):
    incoming = [
        {"source_file": "same"},
        {"source_file": "other", "qty": None, "line_type": "sale"},
    ]
    actual = report(
        "resend_conflicts", [{}], incoming, ("source_file", "changed_columns")
    )
    assert actual == [("other", "qty,line_type")]


def test_reused_bill_number_loses_only_lines_with_colliding_keys(report):
    incoming = [
        make_line_on_day(0),
        make_line_on_day(5, line_no=None),
        make_line_on_day(5, line_no=2),
        make_line_on_day(9, store_id="S02"),
    ]
    actual = report(
        "reused_bill_numbers",
        [make_line_on_day(0), make_line_on_day(0, line_no=None)],
        incoming,
    )
    assert actual == [("S01", "B1", 2, day(0), day(5), 1)]


def test_missing_store_days_cover_global_date_range(report):
    assert report(
        "missing_store_days",
        [make_line_on_day(0), make_line_on_day(2), make_line_on_day(4, store_id="S99")],
    ) == [
        ("S01", day(1), day(1), 1),
        ("S01", day(3), day(4), 2),
        ("S02", day(0), day(4), 5),
    ]


def test_flags_high_anomaly_at_exactly_three_times_median_of_four_peers(report):
    counts = {-28: 1, -7: 1, 0: 6, 7: 3, 28: 3}
    loaded = [
        make_line_on_day(offset)
        for offset, count in counts.items()
        for _ in range(count)
    ]
    assert report("store_day_anomalies", loaded) == [
        ("S01", day(0), 6, 4, "2.0", "HIGH")
    ]


def test_bill_with_missing_or_invalid_line_number_is_incomplete(report):
    loaded = [
        *({"line_no": line_no} for line_no in (1, 4, 0, None)),
        {"bill_no": "whole"},
    ]
    assert report("incomplete_bills", loaded) == [("S01", "B1", day(0), 4, 2, 4, 2, 2)]


def test_reports_every_rule_violation_and_skips_sign_check_for_null_amount(report):
    loaded = [
        {"line_no": 1, "ts": "2024-10-02 23:59:59"},
        {"line_no": 2, "ts": "2024-10-03 00:00:00", "qty": "0"},
        {"line_no": 3, "line_type": "return", "qty": None},
        {"line_no": 4, "line_type": "SALE "},
    ]
    assert report("line_rule_violations", loaded, columns=("line_no", "rule")) == [
        (2, "clock_off"),
        (2, "nonpositive_sale"),
        (3, "missing_amount"),
        (4, "unknown_type"),
    ]


def test_column_profile_counts_empty_string_as_non_null(report):
    actual = report(
        "lake_column_profile",
        [{"bill_no": bill_no} for bill_no in ("", "", "a", "A", None)],
    )
    assert len(actual) == 10 and ("2024-10", "bill_no", 5, 1, 3, 2) in actual


def test_interval_audit_accepts_adjacent_intervals_and_flags_duplicates_as_overlaps(
    report,
):
    intervals = [(0, 2), (2, 4), (2, 4), (5, 6), (6, 6)]
    revisions = [(1, "10", day(start), day(end)) for start, end in intervals]
    columns = ("issue", "from_date", "to_date")
    assert report(
        "master_interval_audit", columns=columns, price_revisions=revisions
    ) == [
        ("GAP", day(4), day(5)),
        ("INVALID", day(6), day(6)),
        ("OVERLAP", day(2), day(4)),
    ]


def test_unmatched_sales_report_only_first_applicable_reason(report):
    loaded = [
        make_line_on_day(0, store_id="S99", product_code=None),
        make_line_on_day(0, product_code="p1"),
        make_line_on_day(-300),
        make_line_on_day(0),
    ]
    revisions = [(1, None, *ALWAYS_VALID_INTERVAL), (1, "10", day(1), day(2))]
    actual = report(
        "unmatched_sales",
        [*loaded, make_line_on_day(1)],
        columns=["reason"],
        price_revisions=revisions,
    )
    assert actual == [
        ("no_price",),
        ("no_version",),
        ("unknown_product",),
        ("unknown_store",),
    ]


def test_revenue_bridge_reconciles_net_to_reported_revenue(report):
    products = [(1, "P1", 7, *ALWAYS_VALID_INTERVAL), (2, "P1", 7, day(1), day(2))]
    loaded = [
        make_line_on_day(1, unit_price="100"),
        make_line_on_day(0, line_type="DISCOUNT"),
        make_line_on_day(0, line_type="TAX", unit_price="1", store_id="S99"),
    ]
    assert report("revenue_measure_bridge", loaded, products=products) == [
        ("2024-10", "90.00", "20.00", "1.00", "111.00", "1.00", "100.00", "210.00")
    ]


def test_restatement_uses_category_as_of_latest_business_date(report):
    products = [(1, "P1", 7, day(0), day(1)), (2, "P1", 8, day(1), day(2))]
    columns = ("category_then", "category_now", "lines")
    actual = report(
        "category_restatement",
        [make_line_on_day(-1), make_line_on_day(0), make_line_on_day(1)],
        columns=columns,
        products=products,
    )
    assert actual == [(7, 8, 1), (8, 8, 1), (None, 8, 1)]


def test_correction_moves_revenue_between_months_and_late_line_adds_revenue(report):
    incoming = [
        make_line_on_day(31, qty="2"),
        make_line_on_day(0, bill_no="late", qty="5"),
    ]
    columns = ("month", "loaded_revenue", "late_effect", "correction_effect")
    assert report(
        "late_line_restatement", [make_line_on_day(0)], incoming, columns
    ) == [
        ("2024-10", "10.00", "50.00", "-10.00"),
        ("2024-11", "0.00", "0.00", "20.00"),
    ]
