"""Entry points that run the approximate queries against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sketches import estimates
from salesmart.sketches.key_filter import build_key_filter, probe_key_filter
from salesmart.sketches.sampling import sample_bills
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import create_scratch_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bills and products at each rollup level from saved store-month sketches."""
    summaries = estimates.store_month_summaries(
        Snapshot(spark, data_dir).table("lake_lines")
    )
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return estimates.estimate_distinct_counts(
        warehouse.save("store_month_summaries", summaries)
    )


def approx_bill_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of bill value per store and month."""
    return estimates.bill_value_quantiles(Snapshot(spark, data_dir).table("lake_lines"))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent product codes (heavy hitters) in each month's lines."""
    return estimates.heavy_products(Snapshot(spark, data_dir).table("lake_lines"))


def approx_resend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming line keys that may already be in the lake, using a saved Bloom filter."""
    loaded, incoming = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return probe_key_filter(
        incoming, warehouse.save("loaded_key_filter", build_key_filter(loaded))
    )


def audit_sample_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to ten bills per store and month."""
    return sample_bills(Snapshot(spark, data_dir).table("lake_lines"))
