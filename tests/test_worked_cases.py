"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

from math import sqrt

import pytest

from salesmart.marts.bills import bill_totals
from salesmart.pricing.price_index import chained_price_index
from salesmart.sketches.estimates import bill_value_quantiles
from salesmart.star.repair import repaired_products
from tests.builders import lines, collect_sorted_rows, table


def test_product_mix_shift_does_not_change_price_index(spark):
    def make_sale_line(month, code, qty, price):
        day = f"2024-0{month}-01"
        return {
            "business_date": day,
            "product_code": code,
            "qty": qty,
            "unit_price": price,
        }

    always_valid = ("2024-01-01", "9999-12-31")
    products_df = table(
        spark, "products", (1, "A", 7, *always_valid), (2, "B", 7, *always_valid)
    )
    sales = [(1, "A", 9, 10), (1, "B", 1, 100), (2, "A", 1, 10), (2, "B", 9, 100)]
    sales += [(3, "A", 2, 20), (3, "B", 1, 100), (5, "A", 1, 99)]

    index_df = chained_price_index(
        lines(spark, *(make_sale_line(*row) for row in sales)), products_df
    )

    fisher_index = sqrt(920 / 910 * 140 / 120)
    assert collect_sorted_rows(
        index_df, "month", "matched_products", "price_index"
    ) == [
        ("2024-01", 0, 100),
        ("2024-02", 2, 100),
        ("2024-03", 2, pytest.approx(100 * fisher_index)),
        ("2024-05", 0, pytest.approx(100 * fisher_index)),
    ]


def test_product_repair_splits_overlapping_versions_and_fills_gaps_with_placeholders(
    spark,
):
    products_df = table(
        spark,
        "products",
        (9, "P1", 1, "2024-01-01", "2024-09-01"),
        (2, "P1", 2, "2024-03-01", "2024-04-01"),
        (3, "P1", 3, "2024-03-01", "2024-03-10"),
        (4, "never", 1, "2024-03-01", None),
    )
    sales_df = lines(spark, {}, {"business_date": "2024-04-01"}, {"product_code": "p1"})

    assert collect_sorted_rows(repaired_products(products_df, sales_df)) == [
        ("P1", "2024-01-01", "2024-03-01", 9, 1, 0),
        ("P1", "2024-03-01", "2024-03-10", 3, 3, 0),
        ("P1", "2024-03-10", "2024-04-01", 2, 2, 0),
        ("P1", "2024-04-01", "2024-09-01", 9, 1, 1),
        ("P1", "2024-09-01", "2024-10-02", None, None, 1),
        ("p1", "2024-10-01", "2024-10-02", None, None, 1),
    ]


def test_bill_totals_round_after_aggregation_and_count_distinct_products(spark):
    sales_df = lines(
        spark,
        {"unit_price": "0.0025"},
        {"unit_price": "0.0025", "line_type": "sale", "ts": None},
        {"unit_price": "2", "line_type": "DISCOUNT", "product_code": None},
        {"line_type": " SALE", "product_code": "P2", "business_date": "2024-09-30"},
        {"bill_no": None},
    )
    assert collect_sorted_rows(bill_totals(sales_df)) == [
        (
            "S01",
            "B1",
            "2024-09-30",
            "2024-10-01 10:00:00",
            4,
            2,
            "0.01",
            "0.00",
            "-2.00",
            "-2.00",
        )
    ]


def test_quantiles_preserve_precision_for_large_bill_values(spark):
    large_bill_df = lines(spark, {"qty": "987654321", "unit_price": "1234567.89"})
    assert (
        collect_sorted_rows(bill_value_quantiles(large_bill_df), "p50")
        == [("1219326311126352.69",)] * 2
    )
