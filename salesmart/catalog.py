"""Registry of the reports and snapshot queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from salesmart.baskets import affinity, itemsets
from salesmart.maintenance import changes, versions
from salesmart.marts import bills, products, stores
from salesmart.models import categories, forecasts, suspects
from salesmart.pricing import effects, lookups, price_index, price_lists
from salesmart.quality import (
    clocks,
    completeness,
    file_families,
    lines,
    masters,
    resends,
)
from salesmart.revenue import gaps, restatements
from salesmart.sketches import estimates, sampling
from salesmart.star import repair

LAKE = "lake_lines"
INCOMING = "incoming_lines"
FINANCE = "finance_monthly"
STORES = "stores"
PRODUCTS = "products"
CATEGORIES = "product_categories"
PRICES = "price_revisions"

# Maps each report name to its function, followed by its input tables in argument order.
REPORTS = {
    "allocate_bill_discounts": (bills.allocate_discounts, LAKE),
    "approx_bill_value_quantiles": (estimates.bill_value_quantiles, LAKE),
    "approx_heavy_products": (estimates.heavy_products, LAKE),
    "audit_sample_bills": (sampling.sample_bills, LAKE),
    "bill_totals": (bills.bill_totals, LAKE),
    "billed_vs_list_price": (effects.billed_vs_list_price, LAKE, PRODUCTS, PRICES),
    "category_price_index": (price_index.chained_price_index, LAKE, PRODUCTS),
    "category_restatement": (restatements.category_restatement, LAKE, PRODUCTS),
    "changed_partitions": (changes.partition_changes, LAKE, INCOMING),
    "daily_store_sales": (stores.daily_store_sales, LAKE),
    "delivery_report": (resends.delivery_report, LAKE, INCOMING),
    "explain_reconciliation_gaps": (gaps.explain_gaps, LAKE, INCOMING, FINANCE),
    "flag_suspect_bills": (suspects.score_bills, LAKE, PRODUCTS, PRICES),
    "forecast_product_demand": (
        lambda lake: forecasts.product_demand_backtest(lake).forecasts,
        LAKE,
    ),
    "forecast_store_revenue": (
        lambda lake: forecasts.store_revenue_backtest(lake).forecasts,
        LAKE,
    ),
    "frequent_itemsets": (itemsets.frequent_itemsets, LAKE),
    "hourly_store_traffic": (stores.hourly_traffic, LAKE),
    "incomplete_bills": (completeness.incomplete_bills, LAKE),
    "infer_product_category": (categories.infer_categories, LAKE, PRODUCTS),
    "lake_column_profile": (lines.column_profile, LAKE),
    "late_line_restatement": (restatements.late_line_restatement, LAKE, INCOMING),
    "line_rule_violations": (lines.rule_violations, LAKE),
    "line_version_history": (versions.line_versions, LAKE, INCOMING),
    "master_interval_audit": (masters.master_interval_audit, PRODUCTS, PRICES),
    "match_returns_to_sales": (bills.match_returns, LAKE),
    "missing_store_days": (completeness.missing_store_days, LAKE, STORES),
    "price_change_impact": (effects.price_change_impact, LAKE, PRODUCTS, PRICES),
    "price_elasticity": (effects.price_elasticity, LAKE),
    "price_timeline": (price_lists.price_timeline, PRODUCTS, PRICES),
    "priced_lines": (lookups.priced_lines, LAKE, PRODUCTS, PRICES, CATEGORIES),
    "product_abc_classes": (products.abc_classes, LAKE),
    "product_affinity_groups": (affinity.affinity_groups, LAKE),
    "product_basket_rank": (affinity.basket_rank, LAKE),
    "product_pair_affinity": (affinity.pair_affinity, LAKE),
    "repair_product_history": (repair.repaired_products, PRODUCTS, LAKE),
    "resend_conflicts": (resends.resend_conflicts, LAKE, INCOMING),
    "resend_file_families": (file_families.file_families, LAKE, INCOMING),
    "reused_bill_numbers": (resends.reused_bill_numbers, LAKE, INCOMING),
    "revenue_cube": (products.revenue_cube, LAKE, PRODUCTS),
    "revenue_measure_bridge": (
        restatements.measure_bridge,
        LAKE,
        STORES,
        PRODUCTS,
        CATEGORIES,
    ),
    "store_day_anomalies": (completeness.store_day_anomalies, LAKE),
    "store_monthly_scorecard": (stores.monthly_scorecard, LAKE),
    "till_clock_offsets": (clocks.clock_offsets, LAKE),
    "top_products_by_category": (products.top_products_by_category, LAKE, PRODUCTS),
    "unmatched_sales": (
        masters.unmatched_sales,
        LAKE,
        STORES,
        PRODUCTS,
        CATEGORIES,
        PRICES,
    ),
    "unsold_products": (products.unsold_products, LAKE, PRODUCTS),
}

PACKAGES = (
    "ingest",
    "maintenance",
    "star",
    "revenue",
    "plans",
    "pricing",
    "quality",
    "marts",
    "baskets",
    "sketches",
    "models",
    "streaming",
)


def discover_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the ``(spark, data_dir)`` functions from each ``queries`` module, keyed by name."""
    return {
        name: member
        for package in PACKAGES
        for name, member in vars(import_module(f"salesmart.{package}.queries")).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }
