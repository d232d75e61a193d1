"""Tests for lake storage, updates and statistics, including recovery from interrupted runs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period
from salesmart.maintenance import changes, footprint, updates
from salesmart.maintenance.export import export_period
from salesmart.operators.fingerprint import fingerprint
from salesmart.schema import LINE_COLUMNS, LINE_ORDER, LINE_SCHEMA, LINE_VALUE_COLUMNS
from salesmart.session import session_settings
from salesmart.sources.lake import PARTITION_KEY, Lake, Partition, partition_columns
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.tables import ParquetTable, UnfinishedWriteError
from salesmart.sources.warehouse import Warehouse
from tests import brute_force as exact
from tests.builders import (
    read_snapshot_rows,
    data_files,
    create_df,
    lines,
    create_received_lines,
    collect_sorted_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
OVERLONG_PARTITION_VALUE = "S" * 300


class SimulatedCrash(Exception):
    """Simulates the process being killed."""


def sort_lines(rows: list[dict]) -> list[dict]:
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in LINE_ORDER]
    )


@pytest.fixture
def lake(spark, tmp_path):
    seeded_lake = Lake(spark, tmp_path / "lake")
    seeded_lake.replace(
        lines(
            spark,
            {"bill_no": "alone", "business_date": "2024-09-30"},
            {"bill_no": "B1"},
            {"bill_no": None, "line_no": None},
            {"bill_no": "B1", "store_id": "007"},
        )
    )
    return seeded_lake


@pytest.fixture(scope="module")
def awkward_lake(spark, awkward_dir):
    return Snapshot(spark, awkward_dir).restore_lake()


def test_lines_round_trip_through_sorted_partitioned_files(
    spark, awkward_lake, awkward_dir
):
    source_lines = Snapshot(spark, awkward_dir).table("lake_lines")
    assert collect_sorted_rows(awkward_lake.read()) == collect_sorted_rows(
        source_lines.withColumns(partition_columns())
    )
    for path in Path(awkward_lake.root.removeprefix("file:")).rglob("*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        assert rows == sort_lines(rows)
        assert list(rows[0]) == list(LINE_COLUMNS)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_lake = Lake(spark, tmp_path)
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        skewed_lake.replace(
            lines(spark, *({"line_no": line_no} for line_no in range(800))).repartition(
                8
            )
        )
    assert (
        max(pq.read_metadata(tmp_path / name).num_rows for name in data_files(tmp_path))
        < 200
    )


def test_period_and_partition_reads_prune_other_partitions(lake):
    for name in data_files(lake.root):
        if "month=09" in name:
            Path(lake.root, name).write_bytes(b"corrupted for the test")

    assert lake.lines(Period(date(2024, 10, 1), date(2024, 10, 2))).count() == 3
    assert collect_sorted_rows(
        lake.read_partition(Partition(2024, 10, "007")), *PARTITION_KEY
    ) == [(2024, 10, "007")]
    assert lake.read_partition(Partition(2024, 10, "7")).isEmpty()


def test_footprint_matches_files_on_disk(awkward_lake, awkward_dir):
    root = Path(awkward_lake.root.removeprefix("file:"))
    file_sizes = {name: (root / name).stat().st_size for name in data_files(root)}
    partition_file_sizes = [
        size
        for name, size in file_sizes.items()
        if name.startswith("year=2024/month=10/store=S01/")
    ]
    partitions = exact.group_rows(
        read_snapshot_rows(awkward_dir, "lake_lines"),
        lambda line: (
            line["business_date"].year,
            line["business_date"].month,
            line["store_id"],
        ),
    )
    total_bytes = sum(file_sizes.values())

    savings = footprint.compute_pruning_savings(
        awkward_lake, Partition(2024, 10, "S01")
    ).first()
    stats = footprint.compute_partition_stats(awkward_lake).collect()

    assert savings == (
        len(partitions),
        1,
        len(file_sizes),
        total_bytes,
        len(partition_file_sizes),
        sum(partition_file_sizes),
        total_bytes - sum(partition_file_sizes),
    )
    assert (len(stats), sum(row.data_bytes for row in stats)) == (
        len(partitions),
        total_bytes,
    )
    for row in stats:
        dates = [line["business_date"] for line in partitions[row[:3]]]
        source_files = {line["source_file"] for line in partitions[row[:3]]}
        assert row[3:7] == (len(dates), min(dates), max(dates), len(source_files))


def test_replace_refuses_to_overwrite_non_lake_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Lake(spark, tmp_path).replace(lines(spark, {}))
    assert (tmp_path / "notes.txt").exists()


def test_failed_initial_load_leaves_lake_unreadable_until_reloaded(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    with pytest.raises(Exception, match="SSS"):
        lake.replace(lines(spark, {"store_id": OVERLONG_PARTITION_VALUE}))
    with pytest.raises(UnfinishedWriteError):
        updates.merge_late_lines(lake, create_received_lines(spark, {}))

    lake.replace(lines(spark, {}))
    assert lake.read().count() == 1


def test_failed_replace_preserves_existing_lake_data(spark, lake):
    rows_before = collect_sorted_rows(lake.read())
    with pytest.raises(Exception, match="SSS"):
        lake.replace(
            lines(spark, {"bill_no": "new"}, {"store_id": OVERLONG_PARTITION_VALUE})
        )
    assert collect_sorted_rows(lake.read()) == rows_before


@pytest.mark.parametrize("partition_by", [[], ["store_id"]])
def test_failed_save_preserves_existing_warehouse_table(spark, tmp_path, partition_by):
    warehouse = Warehouse(spark, tmp_path / "ware house")
    warehouse.save("sales", lines(spark, {}, {"store_id": "S 0%2"}), partition_by)
    error_expr = F.raise_error("lost").cast("string")
    with pytest.raises(Exception, match="lost"):
        failing_df = lines(spark, {}).repartition(1).withColumn("bill_no", error_expr)
        warehouse.save("sales", failing_df, partition_by)
    assert warehouse.table("sales").count() == 2

    projected_df = lines(spark, {"bill_no": "new"}).select("bill_no", "store_id")
    assert collect_sorted_rows(warehouse.save("sales", projected_df, partition_by)) == [
        ("new", "S01")
    ]


def test_reload_reads_input_before_deleting_files(spark, lake):
    files_before = data_files(lake.root)
    failing_df = (
        create_received_lines(spark, {})
        .repartition(1)
        .withColumn("bill_no", F.raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        updates.reload_lake(lake, failing_df)
    assert data_files(lake.root) == files_before

    updates.reload_lake(
        lake, create_received_lines(spark, {"bill_no": "new"}, {"bill_no": "new"})
    )
    assert collect_sorted_rows(lake.lines(), "bill_no") == [("new",)]
    assert len(list(Path(lake.root).rglob("*.parquet"))) == 1


def test_merge_appends_files_and_ignores_uncommitted_output(spark, lake):
    files_before = data_files(lake.root)
    batch = create_received_lines(
        spark,
        {"bill_no": "new"},
        {"bill_no": None, "line_no": None, "business_date": "2025-01-01"},
    )
    lines(spark, {"bill_no": "new"}).write.parquet(
        f"{lake.root}/_temporary/0/task_1/year=2024/month=10/store=S01"
    )

    assert collect_sorted_rows(updates.merge_late_lines(lake, batch), "bill_no") == [
        ("new",)
    ]
    assert updates.merge_late_lines(lake, batch).isEmpty()

    assert lake.read().count() == 5
    assert len(data_files(lake.root) - files_before) == 1 and files_before < data_files(
        lake.root
    )


def test_merge_prunes_stores_absent_from_batch(spark, lake):
    for name in data_files(lake.root):
        if "store=007" in name:
            Path(lake.root, name).write_bytes(b"corrupted for the test")
    batch = create_received_lines(spark, {"bill_no": "B1"}, {"bill_no": "B2"})
    assert collect_sorted_rows(updates.merge_late_lines(lake, batch), "bill_no") == [
        ("B2",)
    ]


def test_upsert_moves_line_across_partitions_without_rewriting_others(spark, lake):
    unaffected_files = {name for name in data_files(lake.root) if "store=007" in name}
    batch = create_received_lines(
        spark,
        {"bill_no": "alone", "qty": None, "received_at": "2025-01-02 00:00:00"},
        {"bill_no": "alone", "qty": "5"},
        {"bill_no": "B1", "store_id": "007", "source_file": "same_again.csv"},
        {"bill_no": "new", "store_id": "007"},
    )

    actions = updates.upsert_corrected_lines(lake, batch)

    assert collect_sorted_rows(actions, "bill_no", "action") == [
        ("alone", "UPDATED"),
        ("new", "INSERTED"),
    ]
    assert collect_sorted_rows(lake.row_counts()) == [
        (2024, 10, "007", 2),
        (2024, 10, "S01", 3),
    ]
    assert collect_sorted_rows(lake.lines().filter("bill_no = 'alone'"), "qty") == [
        (None,)
    ]
    files_after = data_files(lake.root)
    assert unaffected_files < files_after and len(
        list(Path(lake.root).rglob("*.parquet"))
    ) == len(files_after)
    assert updates.upsert_corrected_lines(lake, batch).isEmpty()
    assert data_files(lake.root) == files_after


def test_next_run_recovers_rewrite_interrupted_between_delete_and_publish(
    spark, lake, monkeypatch
):
    def crash_after_delete(table, *_):
        for name in data_files(table.root):
            if "month=10/store=S01" in name:
                Path(table.root, name).unlink()
        raise SimulatedCrash

    batch = create_received_lines(spark, {"bill_no": "alone"})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "_apply", crash_after_delete)
        updates.upsert_corrected_lines(lake, batch)
    with pytest.raises(UnfinishedWriteError):
        lake.read()

    updates.upsert_corrected_lines(lake, batch)
    updates.merge_late_lines(lake, create_received_lines(spark, {"bill_no": "later"}))
    lake.recover()

    assert collect_sorted_rows(
        lake.read().filter("store = 'S01'"), "month", "bill_no"
    ) == [(10, "B1"), (10, "alone"), (10, "later"), (10, None)]


def test_compaction_merges_only_fragmented_partitions_and_preserves_rows(spark, lake):
    for line_no in (9, 3, 6):
        lake.append(lines(spark, {"line_no": line_no}))
    rows_before = collect_sorted_rows(lake.read())
    unaffected_files = {
        name for name in data_files(lake.root) if "month=10/store=S01" not in name
    }

    assert updates.compact_lake(lake) == [(2024, 10, "S01")]
    assert updates.compact_lake(lake) == []

    assert collect_sorted_rows(lake.read()) == rows_before
    (compacted_file,) = data_files(lake.root) - unaffected_files
    rows = pq.ParquetFile(Path(lake.root, compacted_file)).read().to_pylist()
    assert len(rows) == 5 and rows == sort_lines(rows)


def test_large_partition_compaction_writes_multiple_files_and_is_idempotent(
    spark, tmp_path
):
    large_lake = Lake(spark, tmp_path, rows_per_file=100)
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        large_lake.replace(
            lines(spark, *({"line_no": line_no} for line_no in range(399))).repartition(
                8
            )
        )
        assert updates.compact_lake(large_lake) == [(2024, 10, "S01")]
    assert 1 < len(data_files(tmp_path)) < 8
    assert updates.compact_lake(large_lake) == []
    assert large_lake.read().count() == 399


@pytest.mark.parametrize("exports", [1, 2])
def test_export_is_globally_sorted_across_files(spark, awkward_lake, tmp_path, exports):
    with session_settings(spark, NO_COALESCE_CONF):
        for _ in range(exports):
            export_period(awkward_lake, Period.month(2024, 10), str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 1
    assert [row["row_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sort_lines(rows)


def test_partition_changes_match_brute_force_diff(spark, data_dir):
    old_state = {
        exact.line_key(line): line
        for line in read_snapshot_rows(data_dir, "lake_lines")
    }
    incoming = sorted(
        read_snapshot_rows(data_dir, "incoming_lines"),
        key=lambda row: (
            row["received_at"],
            row["source_file"].lower(),
            row["source_file"],
            row["source_row"],
        ),
    )
    new_state = old_state | {exact.line_key(line): line for line in incoming}

    def get_partition_key(line):
        return line and (
            line["business_date"].year,
            line["business_date"].month,
            line["store_id"],
        )

    def compute_fingerprints(state):
        df = create_df(
            spark,
            LINE_SCHEMA,
            [[line[name] for name in LINE_COLUMNS] for line in state.values()],
        )
        return {
            row[:3]: row[3:]
            for row in fingerprint(
                df.withColumns(partition_columns()), PARTITION_KEY
            ).collect()
        }

    change_counts = Counter()
    for key, line in new_state.items():
        if get_partition_key(old_state.get(key)) != get_partition_key(line):
            change_counts.update(
                [
                    (get_partition_key(line), "added"),
                    (get_partition_key(old_state.get(key)), "removed"),
                ]
            )
        elif any(old_state[key][name] != line[name] for name in LINE_VALUE_COLUMNS):
            change_counts[get_partition_key(line), "changed"] += 1
    old_fingerprints = compute_fingerprints(old_state)
    new_fingerprints = compute_fingerprints(new_state)

    actual = changes.partition_changes(
        *Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    ).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        {*old_fingerprints, *new_fingerprints}
    )
    for row in actual:
        assert (row.rows_old, row.checksum_old) == old_fingerprints.get(
            row[:3], (0, None)
        )
        assert (row.rows_new, row.checksum_new) == new_fingerprints.get(
            row[:3], (0, None)
        )
        assert row[5:8] == tuple(
            change_counts[row[:3], change_type]
            for change_type in ("added", "removed", "changed")
        )
        assert (row.checksum_old == row.checksum_new) == (row[5:8] == (0, 0, 0))
