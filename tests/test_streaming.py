"""Tests for the streaming jobs, replaying each micro-batch to simulate crash recovery."""

from collections import Counter
from pathlib import Path

import pytest

from salesmart.schema import NUMBERED_LINE_SCHEMA
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.streaming.base import read_line_stream
from salesmart.streaming.landing import LandingStream, watch_landing
from salesmart.streaming.lines import NewLineStream, PriceAlertStream
from salesmart.streaming.queries import stream_dedup_lines
from salesmart.streaming.revenue import DailyRevenueStream, ReconciliationStream
from salesmart.streaming.sessions import TradingSessionStream
from tests import brute_force as exact
from tests.builders import (
    read_snapshot_rows,
    data_files,
    lines,
    create_received_lines,
    collect_sorted_rows,
    table,
)
from tests.worked_example import HEADER, MASTERS, write_csv, write_corrupt_parquet


def run_with_crash_and_resume(job, stream_df) -> None:
    """Run a batch, delete its commit log entry to simulate a pre-commit crash, then resume."""
    job.catch_up(stream_df)
    commits_dir = Path(job.home, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up(stream_df)


@pytest.fixture
def deliver(spark, tmp_path):
    def deliver_batch(job, *row_overrides):
        source_dir = str(tmp_path / "feed")
        create_received_lines(spark, *row_overrides).write.mode("append").parquet(
            source_dir
        )
        run_with_crash_and_resume(job, read_line_stream(spark, source_dir))
        return job.result()

    return deliver_batch


def test_line_is_emitted_exactly_once_and_never_updated(spark, tmp_path, deliver):
    job = NewLineStream(spark, tmp_path / "home", lines(spark, {"bill_no": None}))
    first_df = deliver(
        job, {"source_file": "C.csv"}, {"source_file": "b.csv"}, {"bill_no": None}
    )
    assert collect_sorted_rows(first_df, "bill_no", "source_file") == [("B1", "b.csv")]

    second_df = deliver(
        job, {"source_file": "a.csv"}, {"bill_no": "B2", "source_file": "a.csv"}
    )
    assert collect_sorted_rows(second_df, "bill_no", "source_file") == [
        ("B1", "b.csv"),
        ("B2", "a.csv"),
    ]


def test_deduplication_emits_one_input_row_per_new_key(spark, awkward_dir):
    incoming = read_snapshot_rows(awkward_dir, "incoming_lines")
    loaded = read_snapshot_rows(awkward_dir, "lake_lines")
    new_keys = set(map(exact.line_key, incoming)) - set(map(exact.line_key, loaded))

    emitted = stream_dedup_lines(spark, awkward_dir).collect()

    assert Counter(map(exact.line_key, emitted)) == Counter(new_keys)
    assert set(map(tuple, emitted)) <= {
        tuple(row[name] for name in NUMBERED_LINE_SCHEMA.names) for row in incoming
    }


def test_correction_retracts_line_from_original_business_date(spark, tmp_path, deliver):
    job = DailyRevenueStream(spark, tmp_path / "home")
    assert collect_sorted_rows(deliver(job, {})) == [
        ("S01", "2024-10-01", 1, 1, "10.00")
    ]

    expected = [("S01", "2024-11-02", 1, 1, "30.00")]
    assert (
        collect_sorted_rows(
            deliver(
                job,
                {
                    "business_date": "2024-11-02",
                    "qty": "3",
                    "received_at": "2025-01-09 00:00:00",
                },
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            deliver(job, {"qty": "7", "received_at": "2025-01-05 00:00:00"})
        )
        == expected
    )


def test_late_arriving_original_replaces_resend_in_reconciliation(
    spark, tmp_path, deliver
):
    finance_df = table(spark, "finance_monthly", ("2024-10", "30"), ("2024-11", "50"))
    job = ReconciliationStream(spark, tmp_path / "home", lines(spark, {}), finance_df)
    columns = ("month", "calculated_revenue", "status", "late_lines")
    assert collect_sorted_rows(job.result(), *columns) == [
        ("2024-10", "10.00", "MISMATCH", 0),
        ("2024-11", None, "MISMATCH", 0),
    ]

    report_df = deliver(
        job,
        {"qty": "99"},
        {
            "bill_no": "B2",
            "qty": "5",
            "business_date": "2024-11-01",
            "source_file": "x_r1.csv",
        },
    )
    assert collect_sorted_rows(report_df, *columns) == [
        ("2024-10", "10.00", "MISMATCH", 0),
        ("2024-11", "50.00", "MATCH", 1),
    ]

    report_df = deliver(job, {"bill_no": "B2", "qty": "2", "source_file": "x.csv"})
    assert collect_sorted_rows(report_df, *columns) == [
        ("2024-10", "30.00", "MATCH", 1),
        ("2024-11", None, "MISMATCH", 0),
    ]


def test_price_alerts_fire_above_twenty_percent_deviation_and_deduplicate_per_file(
    spark, tmp_path, deliver
):
    master_dfs = [
        table(spark, name, *MASTERS[name]) for name in ("products", "price_revisions")
    ]
    job = PriceAlertStream(spark, tmp_path / "home", *master_dfs)
    deliver(
        job,
        {"unit_price": "15.9999", "source_file": "a"},
        {"unit_price": "16"},
        {"unit_price": "24"},
    )
    alerts_df = deliver(
        job,
        {"unit_price": "15.9999", "source_file": "a"},
        {"unit_price": "25", "source_file": "b"},
    )
    assert collect_sorted_rows(alerts_df, "source_file", "list_price", "direction") == [
        ("a", "20.0000", "UNDER"),
        ("b", "20.0000", "OVER"),
    ]


def test_late_line_merges_sessions_across_month_boundary(spark, tmp_path, deliver):
    job = TradingSessionStream(spark, tmp_path / "home")
    unmerged_df = deliver(
        job,
        {"ts": "2024-09-30 23:40:00"},
        {"ts": "2024-10-01 00:40:00"},
        {"ts": None, "bill_no": "B9"},
    )
    assert unmerged_df.count() == 2
    merged_df = deliver(job, {"ts": "2024-10-01 00:10:00", "bill_no": None})
    assert collect_sorted_rows(merged_df) == [
        ("S01", "2024-09-30 23:40:00", "2024-10-01 00:40:00", 1, 2)
    ]


def test_original_file_replaces_resend_across_partitions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir, "SALES_S01_20241101_r1.csv", HEADER, "B1,1,P1,9,10,SALE,")
    write_csv(landing_dir, "SALES_S01_20241102.csv")
    folder = LandingFolder(spark, landing_dir)
    job = LandingStream(folder, Lake(spark, tmp_path / "lake"), tmp_path / "home")
    run_with_crash_and_resume(job, watch_landing(folder))

    # Corrupt an already processed file to verify that it is not read again.
    write_csv(landing_dir, "SALES_S01_20241101_r1.csv", "corrupted")
    write_csv(landing_dir, "SALES_S01_20241031.csv", HEADER, "B1,1,P1,2,10,SALE,")
    run_with_crash_and_resume(job, watch_landing(folder))

    assert collect_sorted_rows(job.result(), "business_date", "qty") == [
        ("2024-10-31", "2.000")
    ]
    assert collect_sorted_rows(job.quarantined()) == [
        ("SALES_S01_20241102.csv", "empty_file", 0)
    ]


def test_stream_quarantines_corrupt_file_and_loads_batch_with_only_hidden_file(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir, "SALES_S01_20240101.csv", HEADER, "B1,1,P1,1,10,SALE,")
    corrupt_file = write_corrupt_parquet(landing_dir, "last")
    folder = LandingFolder(spark, landing_dir)
    job = LandingStream(folder, Lake(spark, tmp_path / "lake"), tmp_path / "home")
    job.catch_up(watch_landing(folder))

    write_csv(landing_dir, "_S02_20240101.csv", HEADER, "B1,1,P1,1,10,SALE,")
    run_with_crash_and_resume(job, watch_landing(folder))

    assert collect_sorted_rows(job.result(), "store_id") == [("S01",), ("S02",)]
    assert collect_sorted_rows(job.quarantined()) == [
        (corrupt_file, "unreadable_file", 0)
    ]


@pytest.mark.parametrize("job_type", [DailyRevenueStream, TradingSessionStream])
def test_state_is_compacted_and_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job_type
):
    monkeypatch.setattr("salesmart.streaming.memory.BATCHES_PER_GENERATION", 2)
    job = job_type(spark, tmp_path)
    for batch_id in range(2):
        batch_rows = [
            {"store_id": store, "line_no": batch_id} for store in ("S01", "S02")
        ]
        job.update(create_received_lines(spark, *batch_rows), batch_id)
    (other_store_file,) = (name for name in data_files(tmp_path) if "store=S02" in name)
    Path(tmp_path, other_store_file).write_bytes(b"corrupted for the test")

    job.update(create_received_lines(spark, {"line_no": 9}), 2)

    assert collect_sorted_rows(job.result(), "store_id", "bills", "lines") == [
        ("S01", 1, 3),
        ("S02", 1, 2),
    ]
