"""Star schema jobs that run against a snapshot folder and write to a scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import run_concurrently
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.star import repair, tables
from salesmart.workspace import create_scratch_folder


def build_star_schema(
    spark: SparkSession, data_dir: str, masters: MasterDataSource | None = None
) -> DataFrame:
    """Build the five tables from the lake and the master database and return their row counts."""
    snapshot = Snapshot(spark, data_dir)
    source_tables = tables.DIMENSION_SOURCES.values()
    restore_masters = partial(snapshot.restore_masters, *source_tables, live=masters)
    lake, masters = run_concurrently(spark, [snapshot.restore_lake, restore_masters])
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return tables.build_star_schema(warehouse, lake.lines(), masters).row_counts


def fact_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and the date dimension, then return the two joined."""
    return tables.read_facts_with_calendar(
        build_scratch_warehouse(Snapshot(spark, data_dir))
    )


def refresh_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new lines to the fact table and count total, new and null-product rows per day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = build_scratch_warehouse(snapshot)
    new_facts = tables.refresh_facts(
        warehouse, *snapshot.tables("incoming_lines", "products")
    )
    daily_counts = (
        warehouse.table(tables.FACT_SALES)
        .groupBy("date_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("product_sk").isNull()).alias("unkeyed_rows"),
        )
    )
    return (
        warehouse.table(tables.DIM_DATE)
        .join(daily_counts, "date_key", "left")
        .join(
            new_facts.groupBy("date_key").agg(F.count("*").alias("new_rows")),
            "date_key",
            "left",
        )
        .select("date_key", "calendar_date", "fact_rows", "new_rows", "unkeyed_rows")
        .fillna(0)
    )


def repair_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps and overlaps in the product dimension, and save it with per-row line counts."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    products, lines = Snapshot(spark, data_dir).tables("products", "lake_lines")
    return repair.save_repaired_products(warehouse, products, lines)


def build_scratch_warehouse(snapshot: Snapshot) -> Warehouse:
    """Build a scratch warehouse with the fact and date tables for the snapshot's lake lines."""
    warehouse = Warehouse(
        snapshot.spark, create_scratch_folder(snapshot.spark, "warehouse")
    )
    tables.save_facts(warehouse, *snapshot.tables("lake_lines", "products"))
    return warehouse
