"""Tests for line versioning, file withdrawals and releases, with hand-computed expected results."""

from datetime import datetime
from pathlib import Path

import pytest

from salesmart.maintenance import updates
from salesmart.maintenance.releases import PublishedLake, ReleaseError
from salesmart.maintenance.versions import known_at, line_versions
from salesmart.maintenance.withdrawals import REMOVED_LINES, withdraw_files
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetTable
from tests.builders import (
    data_files,
    create_df,
    lines,
    create_received_lines,
    collect_sorted_rows,
)


@pytest.mark.parametrize("block_rows", [1, 2, 4096])
def test_new_version_is_created_only_when_values_change(spark, block_rows):
    qty_updates = [(2, "1"), (2, "2"), (2, "2"), (2, "3"), (3, "3"), (4, "1"), (4, "1")]
    incoming = create_received_lines(
        spark,
        *(
            {"received_at": f"2025-01-0{day} 00:00:00", "qty": qty}
            for day, qty in qty_updates
        ),
    )

    history = line_versions(lines(spark, {}), incoming.union(incoming), block_rows)

    jan_2 = "2025-01-02 00:00:00"
    jan_4 = "2025-01-04 00:00:00"
    assert collect_sorted_rows(
        history, "version_no", "qty", "known_from", "known_to"
    ) == [
        (1, "1.000", None, jan_2),
        (2, "2.000", jan_2, jan_2),
        (3, "3.000", jan_2, jan_4),
        (4, "1.000", jan_4, None),
    ]
    assert collect_sorted_rows(known_at(history, datetime(2025, 1, 2)), "qty") == [
        ("3.000",)
    ]


def test_interrupted_withdrawal_recovers_and_withdrawn_file_stays_excluded(
    spark, tmp_path, monkeypatch
):
    incoming = create_received_lines(
        spark,
        {"source_file": "a"},
        {"source_file": "a", "bill_no": "only here"},
        {"source_file": "b", "business_date": "2024-11-01"},
        {"source_file": "c", "store_id": "S02"},
    )
    lake = Lake(spark, tmp_path / "lake")
    audit_path = str(tmp_path / "audit")
    updates.reload_lake(lake, incoming)
    unaffected_files = {name for name in data_files(lake.root) if "S02" in name}

    def withdraw(name):
        withdraw_files(
            lake,
            create_df(spark, "source_file string", [(name,)]),
            incoming,
            audit_path,
        )
        return collect_sorted_rows(lake.read(), "month", "source_file")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetTable, "_apply", lambda *_: 1 / 0)
        withdraw("a")

    assert withdraw("a") == [(10, "c"), (11, "b")]
    assert withdraw("b") == [(10, "c")]
    assert data_files(lake.root) == unaffected_files
    removed_lines = spark.read.parquet(f"{audit_path}/{REMOVED_LINES}")
    assert collect_sorted_rows(removed_lines, "source_file") == [("a",), ("a",), ("b",)]


def test_release_is_incremental_and_committed_only_after_validation(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path / "lake")
    lake.replace(lines(spark, {}, {"store_id": "S,0}2"}))
    target = PublishedLake(spark, (tmp_path / "published").as_uri())
    assert target.publish(lake) == 1
    updates.merge_late_lines(lake, create_received_lines(spark, {"bill_no": "late"}))

    original_replace = Lake.replace
    with monkeypatch.context() as patch, pytest.raises(ReleaseError, match="differs"):
        patch.setattr(
            Lake, "replace", lambda self, df: original_replace(self, df.limit(1))
        )
        target.publish(lake)
    first_release_rows = [("S,0}2", 1), ("S01", 1)]
    assert collect_sorted_rows(target.read(), "store", "sent_in") == first_release_rows

    assert target.publish(lake) == 2
    assert collect_sorted_rows(target.read(), "store", "sent_in") == [
        ("S,0}2", 1),
        ("S01", 2),
        ("S01", 2),
    ]
    assert len(data_files(Path(tmp_path, "published", "parcels"))) == 3
    target.roll_back(1)
    assert collect_sorted_rows(target.read(), "store", "sent_in") == first_release_rows
    assert target.read(2).count() == 3
