"""Build the sales marts from the tables in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.marts import bills, products, stores
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import create_scratch_folder


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sales per store to the warehouse and return the saved table."""
    mart = stores.daily_store_sales(Snapshot(spark, data_dir).table("lake_lines"))
    return Warehouse(spark, create_scratch_folder(spark, "warehouse")).save(
        "daily_store_sales", mart
    )


def store_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly sales, returns, discounts, rank and month-over-month change."""
    return stores.monthly_scorecard(Snapshot(spark, data_dir).table("lake_lines"))


def hourly_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill counts and revenue by store, weekday and hour, for checkout staffing."""
    return stores.hourly_traffic(Snapshot(spark, data_dir).table("lake_lines"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net revenue by month, store and category, including all subtotals."""
    return products.revenue_cube(
        *Snapshot(spark, data_dir).tables("lake_lines", "products")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue for each month and category."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "products")
    return products.top_products_by_category(*tables)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net revenue and classify them as A, B or C."""
    return products.abc_classes(Snapshot(spark, data_dir).table("lake_lines"))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products with no sales in any store for 90 days."""
    return products.unsold_products(
        *Snapshot(spark, data_dir).tables("lake_lines", "products")
    )


def bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bill-level fact table to the warehouse and return the saved table."""
    totals = bills.bill_totals(Snapshot(spark, data_dir).table("lake_lines"))
    return Warehouse(spark, create_scratch_folder(spark, "warehouse")).save(
        "bill_totals", totals
    )


def allocate_bill_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each bill's discount to its sale lines with no rounding loss."""
    return bills.allocate_discounts(Snapshot(spark, data_dir).table("lake_lines"))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest prior sale to detect unmatched and overpaid refunds."""
    return bills.match_returns(Snapshot(spark, data_dir).table("lake_lines"))
