"""Invariant tests for discount allocation, price history merges and revenue reconciliation."""

from collections import Counter
from fractions import Fraction

import pytest

from salesmart.marts.bills import allocate_discounts
from salesmart.pricing import history
from salesmart.revenue.gaps import explain_gaps
from salesmart.revenue.queries import explain_reconciliation_gaps
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from tests import brute_force as exact
from tests.builders import (
    read_snapshot_rows,
    lines,
    create_received_lines,
    collect_sorted_rows,
    table,
)


def assert_fair_allocation(allocated_rows, source_rows):
    expected = {}
    for bill_lines in exact.bills(source_rows).values():
        discount = exact.round_amount(
            sum(
                -exact.net(line)
                for line in bill_lines
                if exact.kind(line) == "DISCOUNT"
            )
        )
        sale_lines = [
            line
            for line in bill_lines
            if exact.kind(line) == "SALE" and exact.billed(line) > 0
        ]
        expected |= {
            exact.line_key(line): (exact.billed(line), discount)
            for line in sale_lines
            if discount
        }

    assert Counter(map(exact.line_key, allocated_rows)) == Counter(list(expected))
    for bill_lines in exact.bills(allocated_rows).values():
        bill_total = sum(Fraction(row.line_amount) for row in bill_lines)
        assert (
            sum(row.allocated_discount for row in bill_lines)
            == bill_lines[0].bill_discount
        )
        for row in bill_lines:
            assert (row.line_amount, row.bill_discount) == expected[exact.line_key(row)]
            pro_rata_share = (
                Fraction(row.bill_discount) * Fraction(row.line_amount) / bill_total
            )
            assert abs(Fraction(row.allocated_discount) - pro_rata_share) < Fraction(
                1, 100
            )


@pytest.mark.parametrize("block_lines", [3, 4096])
def test_allocations_sum_to_bill_discount_and_are_pro_rata_within_one_paisa(
    spark, data_dir, block_lines
):
    allocated_df = allocate_discounts(
        Snapshot(spark, data_dir).table("lake_lines"), block_lines
    )
    assert_fair_allocation(
        allocated_df.collect(), read_snapshot_rows(data_dir, "lake_lines")
    )


def test_discount_allocation_is_exact_at_decimal_limits(spark):
    max_values = {"qty": "999999999.999", "unit_price": "9999999999.9999"}
    bill_df = lines(
        spark,
        max_values,
        max_values | {"line_no": 2, "line_type": "DISCOUNT"},
        {"line_no": 3, "qty": "0.001", "unit_price": "0.0001"},
        max_values | {"line_no": 4, "qty": "333333333.331"},
    )
    assert_fair_allocation(allocate_discounts(bill_df).collect(), bill_df.collect())


def test_price_feed_merge_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    revisions_df = table(
        spark,
        "price_revisions",
        (1, "10", "2024-01-01", "2024-06-01"),
        (2, None, "2024-01-01", None),
    )
    changes_df = table(
        spark,
        "price_changes",
        (1, 1, "11", "2024-03-01"),
        (2, 1, "12", "2024-03-01"),
        (3, 1, None, "2024-03-01"),
        (4, 1, "9", "2024-02-01"),
        (5, 1, "8", "2024-06-01"),
    )
    expected = [
        (1, "10.0000", "2024-01-01", "2024-02-01", None),
        (1, "12.0000", "2024-03-01", "2024-06-01", 2),
        (1, "9.0000", "2024-02-01", "2024-03-01", 4),
        (2, None, "2024-01-01", None, None),
    ]

    for _ in range(2):
        assert (
            collect_sorted_rows(
                history.apply_price_changes(warehouse, revisions_df, changes_df)
            )
            == expected
        )
    rejected_rows = collect_sorted_rows(
        warehouse.table(history.REJECTED_CHANGES), "change_id", "reason"
    )
    assert rejected_rows == [(1, "superseded"), (3, "incomplete"), (5, "no_revision")]

    assert (
        collect_sorted_rows(
            history.apply_price_changes(
                warehouse, revisions_df, changes_df.filter("change_id = 1")
            )
        )
        == expected
    )


def test_small_price_feed_rewrites_few_history_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    revisions_df = table(
        spark,
        "price_revisions",
        *((sk, "10", "2024-01-01", "2025-01-01") for sk in range(2000)),
    )
    changes_df = table(
        spark, "price_changes", *((sk, sk, "11", "2024-03-01") for sk in range(20))
    )
    history.apply_price_changes(
        warehouse, revisions_df, changes_df.limit(0), rows_per_shard=20
    )
    files_before = set(warehouse.files(history.PRICE_HISTORY).read().inputFiles())

    merged_df = history.apply_price_changes(warehouse, revisions_df, changes_df)

    assert (merged_df.count(), merged_df.filter("selling_price = 11").count()) == (
        2020,
        20,
    )
    files_after = set(warehouse.files(history.PRICE_HISTORY).read().inputFiles())
    assert len(files_before) == 100 and len(files_before - files_after) <= 20


def test_explain_gaps_identifies_injected_causes(spark):
    def build_month_lines(business_date):
        line_specs = [
            ("SALE", "1000"),
            ("RETURN", "-37"),
            ("DISCOUNT", "11"),
            ("TAX", "53"),
        ]
        return [
            {
                "business_date": business_date,
                "bill_no": business_date,
                "line_no": line_no,
                "line_type": line_type,
                "unit_price": unit_price,
            }
            for line_no, (line_type, unit_price) in enumerate(line_specs)
        ]

    def build_received_line(source_file, received_at, unit_price, **key_fields):
        return {
            "business_date": "2024-02-01",
            "source_file": source_file,
            "received_at": received_at,
            "unit_price": unit_price,
            **key_fields,
        }

    lines_df = lines(
        spark,
        *(
            line
            for month in range(1, 6)
            for line in build_month_lines(f"2024-0{month}-01")
        ),
    )
    incoming_df = create_received_lines(
        spark,
        build_received_line(
            "in time.csv", "2024-03-02 08:00:00", "205", bill_no="late"
        ),
        build_received_line(
            "fixed.csv", "2024-03-03 08:00:00", "1019", bill_no="2024-02-01", line_no=0
        ),
        build_received_line(
            "after the close.csv", "2024-03-20 08:00:00", "77", bill_no="later"
        ),
    )
    finance_rows = [
        ("2024-01", "952"),
        ("2024-02", "1213"),
        ("2024-03", "1027"),
        ("2024-04", "5"),
        ("2024-05", None),
    ]

    gaps_df = explain_gaps(
        lines_df,
        incoming_df,
        table(spark, "finance_monthly", *finance_rows, finance_rows[2]),
    )

    assert collect_sorted_rows(
        gaps_df, "month", "status", "cause", "source_file", "amount", "unexplained"
    ) == [
        ("2024-02", "EXPLAINED", "correction", "fixed.csv", "19.00", "0.00"),
        ("2024-02", "EXPLAINED", "late_file", "in time.csv", "205.00", "0.00"),
        ("2024-02", "EXPLAINED", "returns_left_out", None, "37.00", "0.00"),
        ("2024-03", "EXPLAINED", "discounts_signed_as_stored", None, "22.00", "0.00"),
        ("2024-03", "EXPLAINED", "other_types_counted", None, "53.00", "0.00"),
        ("2024-04", "UNEXPLAINED", None, None, None, "-947.00"),
        ("2024-05", "UNEXPLAINED", None, None, None, None),
    ]


def test_explained_and_unexplained_amounts_sum_to_each_gap(spark, data_dir):
    gap_rows = (
        explain_reconciliation_gaps(spark, data_dir).dropna(subset="gap").collect()
    )
    assert gap_rows
    for causes in exact.group_rows(
        gap_rows, lambda row: (row.month, row.finance_revenue)
    ).values():
        explained = sum(row.amount or 0 for row in causes)
        assert abs(explained + causes[0].unexplained - causes[0].gap) <= Fraction(
            len(causes) + 2, 200
        )
        assert abs(causes[0].unexplained) <= abs(causes[0].gap)
