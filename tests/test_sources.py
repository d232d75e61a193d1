"""Tests for source connections, the finance sheet and scratch storage. All credentials are fake."""

from pathlib import Path

import pytest

from salesmart import workspace
from salesmart.session import run_concurrently, session_settings
from salesmart.sources.finance import read_finance_sheet, find_unparseable_amounts
from salesmart.sources.lake import Lake
from salesmart.sources.masters import MasterDatabase
from salesmart.sources.object_store import ObjectStore, resolve_task_folder
from salesmart.sources.snapshot import Snapshot
from tests import snapshots
from tests.builders import read_snapshot_rows, collect_sorted_rows


def test_object_store_settings_are_scoped_to_bucket(spark):
    store = ObjectStore(
        "store.example:9000",
        "made-up-key",
        "made-up-secret",
        use_tls=False,
        path_style=True,
    )

    assert Lake(spark, "s3://sales/lake", store).root == "s3a://sales/lake"

    hadoop_conf = spark._jsc.hadoopConfiguration()
    keys = [
        "endpoint",
        "access.key",
        "secret.key",
        "connection.ssl.enabled",
        "path.style.access",
    ]
    actual = [hadoop_conf.get(f"fs.s3a.bucket.sales.{key}") for key in keys]
    assert actual == [
        "store.example:9000",
        "made-up-key",
        "made-up-secret",
        "false",
        "true",
    ]
    assert hadoop_conf.get("fs.s3a.secret.key") is None
    assert "made-up" not in repr(store)
    folder = resolve_task_folder(spark, "s3a://sales/in box")
    assert "made-up" not in folder.uri + repr(folder)
    assert folder.s3_options == {
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
        "endpoint_override": "store.example:9000",
        "scheme": "http",
    }


def test_postgres_connection_is_always_read_only(spark):
    database = MasterDatabase(
        spark,
        "jdbc:postgresql://db.example/masters",
        {"password": "made-up", "readOnly": "false"},
    )
    assert database.options()["readOnly"] == "true"
    assert "made-up" not in repr(database)


def test_finance_sheet_is_read_by_header_with_months_as_strings(spark, tmp_path):
    sheet = tmp_path / "finance.csv"
    sheet.write_text(
        'note,revenue_inr,month\r\n"a, b",10.005,2024-01\r\n,tbc,05/2024\r\ntotal,7,\r\n'
    )
    assert collect_sorted_rows(read_finance_sheet(spark, sheet)) == [
        ("05/2024", None),
        ("2024-01", "10.0050"),
        (None, "7.0000"),
    ]


def test_unparseable_amount_is_reported(spark, tmp_path, caplog):
    sheet = tmp_path / "finance.csv"
    sheet.write_text('month,revenue_inr\n2024-01,"1,23,456.00"\n2024-02,\n2024-03,5\n')
    read_finance_sheet(spark, sheet)
    assert "1,23,456.00" in caplog.text
    assert collect_sorted_rows(find_unparseable_amounts(spark, sheet)) == [
        ("2024-01", "1,23,456.00")
    ]


def test_files_restored_in_chunks_preserve_row_order(spark, tmp_path):
    positions = [step * 40_000 for step in range(-20, 20)]
    folder = snapshots.write_snapshot(
        tmp_path,
        landing_csv=[
            ("a.csv", position, str(position)) for position in reversed(positions)
        ],
        landing_parquet_alias=[
            ("b.parquet", position, None, position, *[None] * 5)
            for position in reversed(positions)
        ],
    )

    landing_dir = Path(
        Snapshot(spark, folder).restore_landing().location.removeprefix("file:")
    )

    assert sorted(path.name for path in landing_dir.iterdir()) == ["a.csv", "b.parquet"]
    assert (landing_dir / "a.csv").read_text() == "".join(
        f"{position}\n" for position in positions
    )
    assert [row["line_no"] for row in read_snapshot_rows(landing_dir, "b")] == positions


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "someone else's").write_text("")
    checkpoint_settings = session_settings(spark, {"spark.checkpoint.dir": tmp_path})
    with checkpoint_settings, workspace.scratch_scope(spark):
        run_concurrently(spark, [lambda: workspace.materialize(spark.range(3))])
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "someone else's"
    ]


def test_shared_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with session_settings(spark, {"spark.checkpoint.dir": ""}), pytest.raises(
        RuntimeError, match="share"
    ):
        workspace.get_shared_folder(spark)
