"""Tests for the physical plan properties that reports need to scale to large datasets."""

from functools import partial

import pytest

from salesmart.catalog import REPORTS, discover_snapshot_queries
from salesmart.maintenance.changes import late_lines
from salesmart.marts import products, stores
from salesmart.operators.dedup import keep_first
from salesmart.operators.fingerprint import fingerprint
from salesmart.portable_sql import has_portable_sql
from salesmart.session import run_concurrently
from salesmart.sketches.sampling import sample_bills
from salesmart.sources.snapshot import Snapshot
from tests.builders import get_physical_plan


@pytest.fixture
def snapshot(spark, small_dir):
    return Snapshot(spark, small_dir)


def test_reports_avoid_cross_joins_and_python_udfs(spark, snapshot):
    def make_plan_task(report, *table_names):
        return lambda: get_physical_plan(report(*snapshot.tables(*table_names)))

    plans = run_concurrently(
        spark, [make_plan_task(*entry) for entry in REPORTS.values()]
    )

    for name, plan in zip(REPORTS, plans):
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        ), name


def test_every_live_report_has_a_snapshot_query():
    assert set(REPORTS) <= set(discover_snapshot_queries())


def test_dedup_partially_aggregates_before_single_shuffle(snapshot):
    plan = get_physical_plan(keep_first(snapshot.table("incoming_lines")))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_checksum_shuffles_only_partial_sums(snapshot):
    plan = get_physical_plan(fingerprint(snapshot.table("lake_lines")))
    assert "Sort" not in plan
    assert plan.rindex("Exchange") < plan.index("partial_sum")


def test_small_batch_prefilters_lake_scan_with_semi_join(snapshot):
    plan = get_physical_plan(
        late_lines(*snapshot.tables("lake_lines", "incoming_lines"))
    )
    assert "LeftSemi, BuildRight" in plan
    assert "ReadSchema: struct<store_id:string,bill_no:string,line_no:int>" in plan


def test_top_n_queries_apply_partial_limit_before_shuffle(snapshot):
    lines_df, products_df = snapshot.tables("lake_lines", "products")
    for result_df in (
        products.top_products_by_category(lines_df, products_df),
        sample_bills(lines_df),
    ):
        assert "row_number(), 10, Partial" in get_physical_plan(result_df)


def test_unused_columns_are_pruned(snapshot):
    plan = get_physical_plan(stores.hourly_traffic(snapshot.table("lake_lines")))
    assert "source_file" not in plan and "product_code" not in plan


def test_queries_without_portable_sql_run_on_empty_tables(spark, empty_dir):
    queries_without_sql = [
        query
        for query in discover_snapshot_queries().values()
        if not has_portable_sql(query)
    ]
    results = run_concurrently(
        spark, [partial(query, spark, empty_dir) for query in queries_without_sql]
    )
    non_empty_queries = [
        query.__name__
        for query, result_df in zip(queries_without_sql, results)
        if result_df.collect()
    ]
    assert non_empty_queries == ["partition_pruning_savings"]
