"""Tests for detecting point-of-sale clock offsets from store trading hours."""

from datetime import datetime, timedelta

from salesmart.quality.clocks import clock_offsets
from tests.builders import lines, collect_sorted_rows


def test_detects_injected_offsets_including_across_midnight(spark):
    offset_minutes = {"a": 0, "b": 0, "c": 0, "ahead": 480, "utc": -330}
    opening_time = datetime(2024, 10, 1, 9)
    sale_lines = [
        {
            "store_id": store,
            "bill_no": str(n),
            "ts": opening_time + timedelta(minutes=15 * n + offset),
        }
        for store, offset in offset_minutes.items()
        for n in range(50)
    ]
    edge_cases = [
        {"store_id": "quiet", "ts": "2024-10-01 20:07:00"},
        {"ts": None},
        {"bill_no": None},
    ]

    actual = collect_sorted_rows(
        clock_offsets(lines(spark, *sale_lines, *edge_cases)).drop("month")
    )

    assert [(*row[:2], round(row[2], -1), row[3]) for row in actual] == [
        ("a", 50, 0, False),
        ("ahead", 50, 480, True),
        ("b", 50, 0, False),
        ("c", 50, 0, False),
        ("quiet", 1, 300, False),
        ("utc", 50, -330, True),
    ]
