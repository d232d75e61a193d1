"""Tests for landing folder ingestion, using synthetic and deliberately corrupted files."""

import logging
import re
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.ingest import file_reports, load, quarantine, queries, row_readers
from salesmart.ingest.normalize import read_landing_batch
from salesmart.ingest.profile import profile_csv_files
from salesmart.operators.fingerprint import fingerprint
from salesmart.session import session_settings
from salesmart.sources.lake import Lake, Partition
from salesmart.sources.landing import FileRules, LandingFolder
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize
from tests import brute_force as exact
from tests.builders import read_snapshot_rows, data_files, lines, collect_sorted_rows
from tests.worked_example import (
    CORRUPT_PARTS,
    HEADER,
    PARQUET_ROW,
    write_csv,
    write_corrupt_parquet,
    write_landing,
)

VALID_ROW = "B9,1,P1,1,1.00,SALE,2024-10-01 10:00:00"
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def inbox(tmp_path):
    return write_landing(tmp_path / "in box")


@pytest.fixture
def folder(spark, inbox):
    return LandingFolder(spark, inbox)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "the lake")


def test_load_keeps_original_lines_and_adds_new_resent_line(
    spark, folder, lake, tmp_path
):
    audit = load.LoadAudit(spark, tmp_path / "audit")

    report = load.load_landing(folder, lake, audit=audit, run="night")

    assert report == load.LoadReport(
        5, 0, 11, 1, 10, 4, 10, fingerprint(lake.lines()).first().checksum
    )
    assert collect_sorted_rows(audit.runs()) == [
        ("night", 5, 0, 11, 1, 10, 4, 10, report.checksum)
    ]
    assert collect_sorted_rows(
        lake.read_partition(Partition(2024, 3, "S01")), "bill_no", "line_no", "qty"
    ) == [
        ("B1", 1, "2.000"),
        ("B1", 2, "1.000"),
        ("B2", 1, "-1.000"),
        ("B3", 1, "1.000"),
    ]


def test_lake_is_readable_by_duckdb(folder, lake):
    load.load_landing(folder, lake)
    parquet_scan = (
        f"read_parquet('{lake.root}/*/*/*/*.parquet', hive_partitioning = true)"
    )
    counts = duckdb.sql(
        f"SELECT month::VARCHAR, store, count(*) FROM {parquet_scan} GROUP BY ALL ORDER BY ALL"
    )
    assert counts.fetchall() == [
        ("03", "S01", 4),
        ("10", "S06", 3),
        ("10", "S10", 2),
        ("11", "S12", 1),
    ]


def test_reload_removes_stale_files_from_interrupted_load(spark, folder, lake):
    first_report = load.load_landing(folder, lake)
    for stale_path in (
        "year=2020/month=01/store=X",
        "_temporary/0/task_1/year=2024/month=03/store=S01",
    ):
        lines(spark, {}).write.parquet(f"{lake.root}/{stale_path}")

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert load.load_landing(folder, lake) == first_report


def test_bad_files_are_rejected_with_first_failure_reason(
    spark, inbox, folder, lake, tmp_path
):
    bad_files = {
        "SALES_S02.csv": ("bad_name", []),
        "SALES_S02_20241001.csv": ("empty_file", []),
        "SALES_S02_20241002.parquet": ("empty_file", []),
        "SALES_S02_20241003.parquet": ("unreadable_file", [HEADER]),
        "SALES_S02_20241004.csv": (
            "missing_column",
            [HEADER.replace("qty", "quantity"), '"'],
        ),
        "SALES_S02_20241005.csv": (
            "malformed_row",
            [HEADER, "B9,x", VALID_ROW + ",extra"],
        ),
        "SALES_S02_20241006.csv": ("malformed_row", [HEADER, '"B9', 'still open",1']),
        "SALES_S02_20241007.csv": ("bad_value", [HEADER, VALID_ROW, HEADER]),
    }
    for name, (_, content) in bad_files.items():
        write_csv(inbox, name, *content)
    (inbox / "SALES_S02_20241008.csv").write_bytes(
        f"{HEADER}\nCafé\n".encode("latin-1")
    )
    audit = load.LoadAudit(spark, tmp_path / "audit")

    report = load.load_landing(folder, lake, audit=audit)

    expected = [(name, reason) for name, (reason, _) in bad_files.items()]
    assert collect_sorted_rows(audit.set_aside(), "source_file", "reason") == [
        *expected,
        ("SALES_S02_20241008.csv", "malformed_row"),
    ]
    assert (report.files_found, report.files_set_aside, report.lake_rows) == (14, 9, 10)


def test_strict_load_reports_first_bad_file_and_leaves_lake_unchanged(
    inbox, folder, lake
):
    load.load_landing(folder, lake, strict=True)
    files_before = data_files(lake.root)
    write_csv(inbox, "SALES_Z_20241001.csv")
    write_csv(inbox, "sales_a_20241001.csv", HEADER, "B1,one")

    with pytest.raises(load.BadFileError, match="sales_a_20241001.csv: bad_value"):
        load.load_landing(folder, lake, strict=True)

    assert data_files(lake.root) == files_before


def test_load_fails_without_source_files(spark, lake, tmp_path):
    write_csv(tmp_path / "idle", "notes.txt", HEADER)
    write_csv(
        tmp_path / "idle" / "day=1.csv", "SALES_S01_20241001.csv", HEADER, VALID_ROW
    )
    with pytest.raises(load.NoSourceFilesError):
        load.load_landing(LandingFolder(spark, tmp_path / "idle"), lake)


def test_header_only_file_is_valid_and_loads_empty_lake(spark, lake, tmp_path):
    write_csv(tmp_path / "quiet", "SALES_S01_20241001.csv", HEADER)
    report = load.load_landing(
        LandingFolder(spark, tmp_path / "quiet"), lake, strict=True
    )
    assert report == load.LoadReport(
        1, 0, 0, 0, 0, 0, 0, fingerprint(lines(spark)).first().checksum
    )


def test_source_row_numbers_are_preserved_across_file_splits(spark, tmp_path):
    row_count = 3000
    rows = [
        f"B{n},{n},P1,1,1,SALE,\r" + "\n" * (n % 3) for n in range(1, row_count + 1)
    ]
    write_csv(tmp_path, "SALES_S01_20241001.csv", "\n" * 9000 + HEADER, *rows)
    arrow_table = pa.Table.from_pylist(
        [{**PARQUET_ROW, "line_no": n} for n in range(1, row_count + 1)]
    )
    pq.write_table(
        arrow_table, tmp_path / "SALES_S01_20241002.parquet", row_group_size=200
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        batch = read_landing_batch(LandingFolder(spark, tmp_path))
        preview = file_reports.file_preview(LandingFolder(spark, tmp_path), 2)

    assert collect_sorted_rows(preview, "line_no", "source_row") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(batch.lines(), "line_no", "source_row") == [
        (n, n) for n in range(1, row_count + 1) for _ in "ab"
    ]
    assert collect_sorted_rows(batch.files, "data_rows") == [(row_count,), (row_count,)]


def test_parquet_timestamp_and_numeric_types_are_normalized(spark, tmp_path):
    variants = {
        "epoch": {"txn_time": [1710037800]},
        "floats": {
            "txn_time": [1710037800.0],
            "line_no": [1.0],
            "quantity": pa.array([2], pa.float32()),
        },
        "text": {
            "txn_time": ["2024-03-10T02:30:00"],
            "line_no": ["1"],
            "quantity": [" 2 "],
        },
        "millis": {
            "txn_time": pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ms")),
            "quantity": [Decimal("2.00004")],
        },
        "nanos": {
            "txn_time": pa.array([SAMPLE_TIMESTAMP], pa.timestamp("ns")),
            "line_no": pa.array([1], pa.uint8()),
        },
        "zoned": {
            "txn_time": [SAMPLE_TIMESTAMP.replace(tzinfo=UTC)],
            "type": pa.array(["SALE"]).dictionary_encode(),
        },
        "int96": {
            "txn_time": [SAMPLE_TIMESTAMP],
            "bill_no": [8],
            "rate": [None],
            "remarks": [["nested"]],
        },
    }
    for name, overrides in variants.items():
        columns = {column: [value] for column, value in PARQUET_ROW.items()} | overrides
        path = tmp_path / f"SALES_{name}_20240310.parquet"
        pq.write_table(
            pa.table(columns), path, use_deprecated_int96_timestamps=name == "int96"
        )

    actual = collect_sorted_rows(
        read_landing_batch(LandingFolder(spark, tmp_path)).lines(),
        "store_id",
        "ts",
        "line_no",
        "qty",
        "line_type",
    )

    assert actual == [
        (name, str(SAMPLE_TIMESTAMP), 1, "2.000", "SALE") for name in sorted(variants)
    ]


def test_custom_file_rules_are_applied(spark, tmp_path):
    write_csv(
        tmp_path, "SALES_A_20240310.csv", HEADER, "NA,1,P1,-,1,SALE,2024/03/10 02:30"
    )
    write_csv(
        tmp_path,
        "SALES_B_20240310.csv",
        HEADER.replace(",", ";").replace("bill_no", "ticket"),
        "T1",
    )
    rules = FileRules(
        {"ticket": "bill_no"}, ["", "-"], ["dd.MM.yyyy", "yyyy/MM/dd HH:mm"]
    )

    actual = read_landing_batch(LandingFolder(spark, tmp_path, rules)).lines()

    assert collect_sorted_rows(actual, "bill_no", "qty", "ts") == [
        ("NA", None, str(SAMPLE_TIMESTAMP)),
        ("T1", None, None),
    ]


def test_zone_offsets_and_quoted_line_breaks_are_opt_in(spark, tmp_path):
    write_csv(
        tmp_path,
        "SALES_A_20240310.csv",
        HEADER,
        'B1,1,"two ""long""\r\n\nlines",1,1,SALE,2024-03-10T08:00:00+05:30\r',
        "",
        'B1,2,6" nail,1,1,SALE,2024-03-10 02:00:00-00:30',
    )
    write_csv(tmp_path, "SALES_B_20240310.csv", HEADER, 'B1,1,"never closed', VALID_ROW)
    utc_table = pa.Table.from_pylist(
        [PARQUET_ROW | {"txn_time": "2024-03-10T02:30:00Z"}]
    )
    pq.write_table(utc_table, tmp_path / "SALES_C_20240310.parquet")
    assert read_landing_batch(LandingFolder(spark, tmp_path)).lines().isEmpty()

    rules = FileRules(zone_offsets=True, quoted_line_breaks=True)
    batch = read_landing_batch(LandingFolder(spark, tmp_path, rules))

    assert collect_sorted_rows(batch.bad_files()) == [
        ("SALES_B_20240310.csv", "malformed_row")
    ]
    assert collect_sorted_rows(
        batch.lines(), "store_id", "source_row", "product_code", "ts"
    ) == [
        ("A", 1, 'two "long"\r\n\nlines', str(SAMPLE_TIMESTAMP)),
        ("A", 2, '6" nail', str(SAMPLE_TIMESTAMP)),
        ("C", 1, PARQUET_ROW["item_code"], str(SAMPLE_TIMESTAMP)),
    ]


def test_corrupt_parquet_files_are_reported_and_fully_rejected(spark, tmp_path):
    inbox = tmp_path / "landing"
    write_csv(inbox, "SALES_Z_20241001.csv", HEADER, VALID_ROW)
    corrupt_files = [
        (write_corrupt_parquet(inbox, part), "unreadable_file")
        for part in CORRUPT_PARTS
    ]
    folder = LandingFolder(spark, inbox)
    lake = Lake(spark, tmp_path / "lake")

    report = file_reports.normalization_report(folder).filter("status = 'FAILED'")
    assert collect_sorted_rows(report, "source_file", "reason") == corrupt_files
    assert collect_sorted_rows(file_reports.file_preview(folder), "store_id") == [
        ("Z",)
    ]
    with pytest.raises(load.BadFileError, match=corrupt_files[0][0]):
        load.load_landing(folder, lake, strict=True)
    assert load.load_landing(folder, lake).files_set_aside == len(corrupt_files)
    assert collect_sorted_rows(lake.lines(), "store_id") == [("Z",)]


def test_corruption_check_raises_for_valid_file(folder):
    with pytest.raises(Exception, match="is sound"):
        folder.confirm_damage(
            folder.source_files().filter("format = 'parquet'")
        ).count()


def test_csv_parser_codegen_stays_within_jit_limit(spark, folder, capsys):
    """HotSpot does not JIT-compile methods over 8000 bytes, which halves load throughput."""
    files = materialize(folder.inspect(folder.source_files().filter("format = 'csv'")))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        row_readers.read_csv_rows(folder, files).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_profile_resolves_column_aliases_only_when_enabled(folder, caplog):
    raw_profile = profile_csv_files(folder)
    with caplog.at_level(logging.WARNING):
        raw_profile.log_first_errors()

    assert caplog.messages == ["SALES_S06_20241001.csv: missing_line_type"]
    assert dict(collect_sorted_rows(raw_profile.line_type_counts())) == {
        "DISCOUNT": 1,
        "OTHER": 1,
        "RETURN": 1,
        "SALE": 3,
        "sale": 1,
    }
    totals = dict(
        collect_sorted_rows(
            raw_profile.metrics().filter("line_type IS NULL"), "metric", "value"
        )
    )
    assert totals == {"csv_files": 4, "total_rows": 10, "files_with_errors": 1}

    resolved_profile = profile_csv_files(folder, resolve_aliases=True)
    assert resolved_profile.errors().isEmpty()
    assert dict(collect_sorted_rows(resolved_profile.line_type_counts()))["SALE"] == 5


def test_quarantine_keeps_valid_rows_from_partially_invalid_file(spark, tmp_path):
    write_csv(
        tmp_path / "in",
        "SALES_S01_20241001.csv",
        HEADER,
        VALID_ROW,
        "",
        "B2,1,P1,two,x\r",
        '"B3',
        "B4",
    )
    write_csv(tmp_path / "in", "SALES_S01_20241002.csv", "bill_no", "B1")
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    quarantine.quarantine_bad_rows(
        read_landing_batch(LandingFolder(spark, tmp_path / "in")), warehouse
    )

    assert collect_sorted_rows(
        warehouse.table(quarantine.USABLE_LINES), "source_row", "bill_no"
    ) == [(1, "B9"), (4, "B4")]
    assert collect_sorted_rows(
        warehouse.table(quarantine.QUARANTINED_ROWS).drop("source_file")
    ) == [
        (2, "bad_value", "qty", "B2,1,P1,two,x"),
        (3, "malformed_row", None, '"B3'),
    ]
    assert collect_sorted_rows(warehouse.table(quarantine.QUARANTINED_FILES)) == [
        ("SALES_S01_20241002.csv", "missing_column")
    ]


def test_backfill_overwrites_only_partitions_with_incoming_lines(
    spark, inbox, folder, lake
):
    lake.replace(
        lines(
            spark,
            {"store_id": "S01"},
            {"store_id": "S06"},
            {"store_id": "S10", "business_date": "2024-09-30"},
        )
    )
    unaffected_files = {name for name in data_files(lake.root) if "S06" not in name}
    write_csv(inbox, "SALES_S01_20241002.csv")
    write_csv(inbox, "SALES_S01_20241102.csv")

    for _ in range(2):
        replaced_partitions, bad_files = load.backfill_month(folder, lake, 2024, 10)

        assert sorted(replaced_partitions) == [(2024, 10, "S06"), (2024, 10, "S10")]
        assert collect_sorted_rows(bad_files) == [
            ("SALES_S01_20241002.csv", "empty_file")
        ]
        assert collect_sorted_rows(lake.row_counts().drop("year")) == [
            (9, "S10", 1),
            (10, "S01", 1),
            (10, "S06", 3),
            (10, "S10", 2),
        ]
        assert unaffected_files <= data_files(lake.root)


def test_manifest_matches_worked_example(folder):
    manifest = file_reports.source_manifest(folder)
    assert collect_sorted_rows(
        manifest, "file_no", "store_id", "business_date", "format", "dialect"
    ) == [
        (1, "S01", "2024-03-31", "csv", "standard"),
        (2, "S01", "2024-03-31", "csv", "standard"),
        (3, "S06", "2024-10-01", "csv", "semicolon"),
        (4, "S10", "2024-10-31", "csv", "epoch"),
        (5, "S12", "2024-11-01", "parquet", None),
    ]


def test_manifest_lists_every_archived_source_file_with_its_size(spark, data_dir):
    rows_by_file = exact.group_rows(
        read_snapshot_rows(data_dir, "landing_csv"), lambda row: row["file_name"]
    )
    csv_sizes = {
        name: sum(
            len(row["line_text"].encode()) + 1
            for row in rows
            if row["line_text"] is not None
        )
        for name, rows in rows_by_file.items()
        if name.lower().endswith(".csv")
    }
    parquet_files = {
        row["file_name"]
        for kind in ("plain", "alias")
        for row in read_snapshot_rows(data_dir, f"landing_parquet_{kind}")
    }

    manifest = queries.source_manifest(spark, data_dir).orderBy("file_no").collect()

    names = sorted([*csv_sizes, *parquet_files], key=lambda name: (name.lower(), name))
    assert [(row.file_no, row.source_file) for row in manifest] == list(
        enumerate(names, 1)
    )
    assert {
        row.source_file: row.size_bytes for row in manifest if row.format == "csv"
    } == csv_sizes
