"""Data quality checks that run on the tables in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.quality import clocks, completeness, lines, masters, resends
from salesmart.quality.file_families import file_families
from salesmart.sources.snapshot import Snapshot


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay and number of new lines for each received file."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    return resends.delivery_report(*tables)


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent lines that deduplication drops although they differ from the retained line."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    return resends.resend_conflicts(*tables)


def reused_bill_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bill numbers that a store used on multiple days, across loaded and incoming lines."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    return resends.reused_bill_numbers(*tables)


def resend_file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share lines and should therefore be reviewed and reloaded together."""
    return file_families(
        *Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    )


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a store has no data in the lake."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", "stores")
    return completeness.missing_store_days(*tables)


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag store-days with anomalous line counts, which suggest partial or duplicated files."""
    return completeness.store_day_anomalies(
        Snapshot(spark, data_dir).table("lake_lines")
    )


def incomplete_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills with gaps in their line numbers, which suggest missing lines."""
    return completeness.incomplete_bills(Snapshot(spark, data_dir).table("lake_lines"))


def line_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded lines that violate the rules the revenue reports rely on."""
    return lines.rule_violations(Snapshot(spark, data_dir).table("lake_lines"))


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each canonical column by month: null count, distinct count and top value frequency."""
    return lines.column_profile(Snapshot(spark, data_dir).table("lake_lines"))


def till_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's till clock offset from the chain median. Offsets distort hourly reports."""
    return clocks.clock_offsets(Snapshot(spark, data_dir).table("lake_lines"))


def master_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and invalid date ranges in the product and price histories."""
    tables = Snapshot(spark, data_dir).tables("products", "price_revisions")
    return masters.master_interval_audit(*tables)


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales that master data joins drop or duplicate in the revenue reports."""
    table_names = (
        "lake_lines",
        "stores",
        "products",
        "product_categories",
        "price_revisions",
    )
    return masters.unmatched_sales(*Snapshot(spark, data_dir).tables(*table_names))
