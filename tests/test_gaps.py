"""Tests for attributing reconciliation gaps to known causes injected among many files."""

import random
from decimal import Decimal

from salesmart.revenue.gaps import explain_gaps, explain_store_gaps
from tests import brute_force as exact
from tests.builders import lines, create_received_lines, collect_sorted_rows, table


def build_single_line_files(amounts: dict, **overrides) -> list[dict]:
    return [
        {
            "source_file": file_name,
            "bill_no": file_name,
            "unit_price": amount,
            "received_at": f"2025-01-01 {index // 60:02d}:{index % 60:02d}:00",
            **overrides,
        }
        for index, (file_name, amount) in enumerate(amounts.items())
    ]


def get_attributed_files(spark, loaded_lines, incoming_lines, gaps) -> dict:
    """Map each gap to the files it is attributed to, or None if it is unexplained."""
    total = sum(Decimal(line["unit_price"]) for line in loaded_lines)
    finance_df = table(
        spark, "finance_monthly", *(("2024-10", total + gap) for gap in gaps)
    )
    explanations = explain_gaps(
        lines(spark, *loaded_lines),
        create_received_lines(spark, *incoming_lines),
        finance_df,
    ).collect()
    return {
        gap: (
            {row.source_file for row in rows} if rows[0].status == "EXPLAINED" else None
        )
        for gap, rows in exact.group_rows(explanations, lambda row: row.gap).items()
    }


def test_attributes_gap_to_matching_files_rather_than_earlier_arrivals(spark):
    late_lines = build_single_line_files({"a": 90, "b": 100, "c": 700})
    files_by_gap = get_attributed_files(
        spark,
        build_single_line_files({"old": 5000}),
        late_lines,
        [100, 700, 790, 890, 95],
    )
    assert files_by_gap == {
        100: {"b"},
        700: {"c"},
        790: {"a", "c"},
        890: {"a", "b", "c"},
        95: None,
    }


def test_finds_injected_file_sets_at_scale_and_leaves_random_gaps_unexplained(spark):
    rng = random.Random(1)

    def generate_amounts(prefix: str, count: int) -> dict:
        return {
            f"{prefix}{n:03d}": Decimal(rng.randrange(10**8)) / 100
            for n in range(count)
        }

    late_files = generate_amounts("late", 300)
    s01_files = generate_amounts("one", 30)
    s02_files = generate_amounts("two", 30)
    gap_by_file = late_files | {
        name: -amount for name, amount in (s01_files | s02_files).items()
    }
    injected_file_sets = [
        {"late123"},
        {"late017", "late251"},
        {"one007", "late299"},
        set(s02_files),
        set(list(late_files)[:100]) - {"late042"},
    ]
    expected = {
        sum(gap_by_file[name] for name in names): names for names in injected_file_sets
    }
    expected |= dict.fromkeys(generate_amounts("random", 10).values())

    loaded_lines = build_single_line_files(s01_files) + build_single_line_files(
        s02_files, store_id="S02"
    )
    assert (
        get_attributed_files(
            spark, loaded_lines, build_single_line_files(late_files), expected
        )
        == expected
    )


def test_gap_is_unexplained_when_match_could_be_coincidental(spark):
    late_lines = build_single_line_files(
        {f"late{amount}": amount for amount in range(1, 200)}
    )
    assert get_attributed_files(
        spark, build_single_line_files({"old": 50_000}), late_lines, [250]
    ) == {250: None}


def test_explains_finance_posting_gaps_per_store(spark):
    return_line = {
        "line_no": 2,
        "qty": "-1",
        "unit_price": "3.33",
        "line_type": "RETURN",
    }
    unposted_line = {"store_id": "S02", "source_file": "x"}
    loaded_df = lines(spark, {}, return_line, unposted_line, {"store_id": "S03"})
    advance = ("2024-10", "4", "S01", 1)
    closing = ("2024-10", "6", "S01", 2)
    reconciled = ("2024-10", "10", "S03", 3)
    postings_df = table(
        spark, "finance_postings", advance, advance, closing, reconciled
    )

    explanations_df = explain_store_gaps(
        loaded_df, create_received_lines(spark), postings_df
    )

    assert collect_sorted_rows(
        explanations_df, "store_id", "cause", "source_file", "amount"
    ) == [
        ("S01", "returns_left_out", None, "3.33"),
        ("S02", "missed_file", "x", "-10.00"),
    ]
