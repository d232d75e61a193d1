"""End-to-end pipeline tests on the worked example, with master tables read over JDBC."""

import dataclasses
import logging
import uuid
from datetime import date

import pytest

from salesmart.functions.calendar import Period
from salesmart.ingest.load import BadFileError
from salesmart.plans import warehouse_run
from salesmart.pricing.price_lists import get_price_list_as_of
from salesmart.revenue import queries, reports
from salesmart.schema import MASTER_SCHEMAS
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.star import tables as star
from tests import snapshots, worked_example
from tests.builders import (
    data_files,
    lines,
    get_physical_plan,
    create_received_lines,
    collect_sorted_rows,
    table,
)

OCTOBER = Period.month(2024, 10)
PRICE_PERIODS = {
    "March": Period.month(2024, 3),
    "November": Period.month(2024, 11),
    "December": Period.month(2024, 12),
}


class ExtendedMasters:
    """The worked example's master tables with extra rows appended."""

    def __init__(self, spark, **extra_rows):
        self.spark, self.more = spark, extra_rows

    def table(self, name):
        return table(
            self.spark, name, *worked_example.MASTERS[name], *self.more.get(name, [])
        )


@pytest.fixture(scope="module")
def masters(spark, tmp_path_factory):
    folder = worked_example.write_masters(spark, tmp_path_factory.mktemp("masters"))
    return Snapshot(spark, folder).restore_masters(*MASTER_SCHEMAS)


def create_warehouse_run(spark, masters, folder) -> warehouse_run.WarehouseRun:
    (folder / "finance.csv").write_text(worked_example.FINANCE_SHEET)
    return warehouse_run.WarehouseRun(
        "night",
        LandingFolder(spark, worked_example.write_landing(folder / "landing")),
        Lake(spark, (folder / "lake").as_uri()),
        Warehouse(spark, folder / "the owner's warehouse"),
        masters,
        str(folder / "finance.csv"),
        OCTOBER,
        PRICE_PERIODS,
    )


@pytest.fixture(scope="module")
def finished(spark, masters, tmp_path_factory):
    run = create_warehouse_run(spark, masters, tmp_path_factory.mktemp("run"))
    assert run.run(stop_after="star") == ["ingest", "star"]
    assert run.run() == ["historical_price", "store_category", "reconcile"]
    assert run.run() == []
    return run


def test_summary_metrics(finished):
    assert {row.item: row.value for row in finished.summary().collect()} == {
        "rows_before": 11,
        "duplicates_removed": 1,
        "rows_after": 10,
        "dim_store": 4,
        "dim_product": 3,
        "dim_category": 2,
        "dim_date": 216,
        "fact_sales": 10,
        "March": 26,
        "November": 42,
        "December": None,
        "report_rows": 3,
        "revenue": 79,
        "months_checked": 3,
        "matches": 1,
        "mismatches": 2,
    }


def test_store_and_category_report(finished):
    assert collect_sorted_rows(
        finished.warehouse.table(warehouse_run.STORE_CATEGORY_REPORT)
    ) == [
        ("S06", "East", "Grocery", "-4.00"),
        ("S06", "East", "Snacks", "60.00"),
        ("S10", "South", "Grocery", "23.00"),
    ]


def test_reconciliation_flags_one_paisa_difference_and_excludes_sales_only_months(
    finished,
):
    assert collect_sorted_rows(
        finished.warehouse.table(warehouse_run.RECONCILIATION_REPORT)
    ) == [
        ("2024-03", "15.00", "15.00", "0.00", "MATCH"),
        ("2024-10", "83.01", "83.00", "-0.01", "MISMATCH"),
        ("2024-12", "50.00", None, None, "MISMATCH"),
    ]


def test_new_catalog_database_resolves_existing_tables_by_name(spark, finished):
    database = f"later_{uuid.uuid4().hex}"
    reopened_warehouse = Warehouse(
        spark.newSession(), finished.warehouse.root, database
    )
    assert reopened_warehouse.table("fact_sales").count() == 10
    assert reopened_warehouse.spark.sql(
        f"SELECT count(*) FROM {database}.fact_sales WHERE month_key = 202403"
    ).first() == (4,)
    with pytest.raises(LookupError):
        reopened_warehouse.table("no_such_table")


def test_historical_price_report_supports_overlapping_periods(finished, masters):
    periods = {
        "March": Period.month(2024, 3),
        "year": Period(date(2024, 1, 1), date(2025, 1, 1)),
    }
    report_df = reports.revenue_at_historical_price(
        star.read_facts_for_periods(finished.warehouse, periods.values()),
        masters,
        periods,
    )
    assert collect_sorted_rows(report_df) == [("March", "26.00"), ("year", "158.00")]


def test_report_uses_partition_pruning_and_jdbc_predicate_pushdown(finished, masters):
    plan = get_physical_plan(
        reports.revenue_by_store_category(
            finished.lake.lines(OCTOBER), masters, OCTOBER
        )
    )
    assert "PartitionFilters: []" not in plan
    assert "LessThan(valid_from,2024-11-01)" in plan


def test_partitioned_jdbc_read_returns_same_rows(masters):
    partitioned_masters = dataclasses.replace(masters, connections=2)
    assert partitioned_masters.table("price_revisions").rdd.getNumPartitions() == 2
    assert collect_sorted_rows(
        get_price_list_as_of(partitioned_masters, date(2024, 10, 1))
    ) == [
        (2, "P1", "Snacks", 1, "20.0000", "20.0000"),
        (3, "P2", "Grocery", 1, "5.0000", "5.0000"),
    ]


def test_stage_failure_stops_downstream_stages(spark, masters, tmp_path):
    run = dataclasses.replace(
        create_warehouse_run(spark, masters, tmp_path), strict=True
    )
    worked_example.write_csv(tmp_path / "landing", "SALES_S01_20241001.csv")
    with pytest.raises(BadFileError):
        run.run()
    assert not any(map(run.warehouse.has, star.STAR_TABLES))


def test_overlapping_versions_are_reported_and_do_not_duplicate_facts(
    spark, tmp_path, caplog
):
    overlapping_masters = ExtendedMasters(
        spark, products=[(9, "P1", 1, "2024-09-20", "2024-10-05")]
    )
    warehouse = Warehouse(spark, tmp_path)
    sales_df = lines(spark, {}, {"line_no": 2, "business_date": "2024-10-05"})

    with caplog.at_level(logging.WARNING):
        star.build_star_schema(
            warehouse,
            lines(spark, {"business_date": "2023-01-01"}),
            overlapping_masters,
        )
        build_result = star.build_star_schema(warehouse, sales_df, overlapping_masters)

    assert collect_sorted_rows(build_result.overlaps) == [
        ("P1", "2024-09-20", "2024-10-05")
    ]
    assert "overlap" in caplog.text
    assert collect_sorted_rows(
        warehouse.table(star.FACT_SALES), "line_no", "product_sk"
    ) == [(1, None), (2, 2)]


def test_duplicate_dimension_key_fails_build(spark, tmp_path):
    with pytest.raises(star.StarSchemaError, match="dim_store has the key S01"):
        star.build_star_schema(
            Warehouse(spark, tmp_path),
            lines(spark, {}),
            ExtendedMasters(spark, stores=[("S01", "Again")]),
        )


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    products_df = ExtendedMasters(spark).table("products")
    late_lines = [
        {"bill_no": "early", "business_date": "2024-09-28"},
        {"bill_no": None, "business_date": "2024-11-02"},
    ]
    refreshed = Warehouse(spark, tmp_path / "refreshed")
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    star.save_facts(refreshed, lines(spark, {}), products_df)
    star.save_facts(rebuilt, lines(spark, {}, *late_lines), products_df)

    inserted_counts = [
        star.refresh_facts(
            refreshed,
            create_received_lines(spark, {"qty": "9"}, *late_lines),
            products_df,
        ).count()
        for _ in range(2)
    ]

    assert inserted_counts == [2, 0]
    for name in (star.FACT_SALES, star.DIM_DATE):
        assert collect_sorted_rows(refreshed.table(name)) == collect_sorted_rows(
            rebuilt.table(name)
        )


def test_query_uses_provided_database_and_lake_and_warns_without_database(
    spark, masters, tmp_path, monkeypatch, caplog
):
    folder = snapshots.write_snapshot(tmp_path, lake_lines=lines(spark, {}).collect())
    lake_options = {
        "lake_uri": (tmp_path / "lake").as_uri(),
        "object_store": ObjectStore(),
    }

    report_df = queries.revenue_by_store_category(
        spark, folder, masters=masters, **lake_options
    )

    assert collect_sorted_rows(report_df, "store_id", "revenue") == [("S01", "10.00")]
    assert len(data_files(tmp_path / "lake")) == 1
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    Snapshot(spark, folder).restore_masters("stores")
    assert "no master database was given" in caplog.text
