"""Entry points that run the revenue reports against a snapshot directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.amounts import round_money
from salesmart.functions.calendar import Period
from salesmart.revenue import reconcile, reports, restatements
from salesmart.revenue.gaps import explain_gaps, explain_store_gaps
from salesmart.session import run_concurrently
from salesmart.sources.finance import read_finance_sheet
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.star.tables import read_facts_for_periods, save_fact_table
from salesmart.workspace import create_scratch_folder

DEFAULT_PERIOD = Period.month(2024, 10)
DEFAULT_PRICE_PERIODS = {
    "MARCH 2024": Period.month(2024, 3),
    "NOVEMBER 2024": Period.month(2024, 11),
}


def revenue_by_store_category(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    masters: MasterDataSource | None = None,
    lake_uri: str | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Compute billed revenue per store and category by joining the lake to the master database.

    If ``lake_uri`` is given, the lake is restored there using the ``object_store`` settings.
    """
    snapshot = Snapshot(spark, data_dir)
    table_names = ("stores", "products", "product_categories")
    restore_lake = partial(snapshot.restore_lake, lake_uri, object_store)
    restore_masters = partial(snapshot.restore_masters, *table_names, live=masters)
    lake, masters = run_concurrently(spark, [restore_lake, restore_masters])
    return reports.revenue_by_store_category(lake.lines(period), masters, period)


def revenue_at_historical_price(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, Period] = DEFAULT_PRICE_PERIODS,
    masters: MasterDataSource | None = None,
) -> DataFrame:
    """Compute revenue per period from the fact table, at the list price on each sale date."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    save_facts = partial(
        save_fact_table, warehouse, *snapshot.tables("lake_lines", "products")
    )
    restore_masters = partial(
        snapshot.restore_masters, "products", "price_revisions", live=masters
    )
    _, masters = run_concurrently(spark, [save_facts, restore_masters])
    return reports.revenue_at_historical_price(
        read_facts_for_periods(warehouse, periods.values()), masters, periods
    )


def reconcile_monthly(
    spark: SparkSession,
    data_dir: str,
    lake_uri: str | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Reconcile the lake's monthly net revenue with the finance sheet and log the match counts."""
    snapshot = Snapshot(spark, data_dir)
    restore_lake = partial(snapshot.restore_lake, lake_uri, object_store)
    lake, sheet_path = run_concurrently(
        spark, [restore_lake, snapshot.restore_finance_sheet]
    )
    return reconcile.reconcile_lines(
        lake.lines(), read_finance_sheet(spark, sheet_path)
    )


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue for every month with sales lines, even if the finance sheet omits it."""
    monthly_revenue = reconcile.monthly_net_revenue(
        Snapshot(spark, data_dir).table("lake_lines")
    )
    return monthly_revenue.select(
        "month", round_money("net_revenue").alias("calculated_revenue")
    ).orderBy("month")


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finance sheet rows that were checked, matched and mismatched."""
    lines, finance = Snapshot(spark, data_dir).tables("lake_lines", "finance_monthly")
    return reconcile.summarize_reconciliation(
        reconcile.reconcile(reconcile.monthly_net_revenue(lines), finance)
    )


def explain_reconciliation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and accounting rules that explain each monthly mismatch to the paisa."""
    tables = Snapshot(spark, data_dir).tables(
        "lake_lines", "incoming_lines", "finance_monthly"
    )
    return explain_gaps(*tables)


def explain_posting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and rules that explain finance journal mismatches per store and month."""
    tables = Snapshot(spark, data_dir).tables(
        "lake_lines", "incoming_lines", "finance_postings"
    )
    return explain_store_gaps(*tables)


def revenue_measure_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly gap between the store and category report and the reconciliation."""
    snapshot = Snapshot(spark, data_dir)
    return restatements.measure_bridge(
        *snapshot.tables("lake_lines", "stores", "products", "product_categories")
    )


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue reclassified when history is restated using current categories."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "products")
    return restatements.category_restatement(*tables)


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each store's monthly net revenue for late-arriving lines and resent corrections."""
    snapshot = Snapshot(spark, data_dir)
    return restatements.late_line_restatement(
        *snapshot.tables("lake_lines", "incoming_lines")
    )
