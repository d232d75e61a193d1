"""Pricing jobs that run on the tables in a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.calendar import Period
from salesmart.pricing import effects, history, lookups, price_lists
from salesmart.pricing.price_index import chained_price_index
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import create_scratch_folder

DEFAULT_DAY = date(2024, 10, 1)
DEFAULT_BEFORE = Period.month(2024, 3)
DEFAULT_AFTER = Period.month(2024, 11)

PRICE_MASTERS = ("products", "price_revisions")


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with the product version, category and list price as of its business date."""
    snapshot = Snapshot(spark, data_dir)
    return lookups.priced_lines(
        *snapshot.tables("lake_lines", *PRICE_MASTERS, "product_categories")
    )


def price_list_on_date(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    masters: MasterDataSource | None = None,
) -> DataFrame:
    """Read the products and prices valid on ``day`` from the master database."""
    table_names = (*PRICE_MASTERS, "product_categories")
    masters = Snapshot(spark, data_dir).restore_masters(*table_names, live=masters)
    return price_lists.get_price_list_as_of(masters, day)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of billed prices per category, controlling for product mix."""
    return chained_price_index(
        *Snapshot(spark, data_dir).tables("lake_lines", "products")
    )


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten versions and revisions into one effective-dated price list per product code."""
    return price_lists.price_timeline(*Snapshot(spark, data_dir).tables(*PRICE_MASTERS))


def apply_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending price changes into the price history and return the result."""
    revisions, changes = Snapshot(spark, data_dir).tables(
        "price_revisions", "price_changes"
    )
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return history.apply_price_changes(warehouse, revisions, changes)


def rejected_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending price changes that a merge would reject, with the rejection reason."""
    tables = Snapshot(spark, data_dir).tables("price_revisions", "price_changes")
    validated_changes = history.validate_price_changes(*tables)
    return validated_changes.dropna(subset="reason")


def billed_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed prices with list prices per store and month."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", *PRICE_MASTERS)
    return effects.billed_vs_list_price(*tables)


def price_volume_split(
    spark: SparkSession,
    data_dir: str,
    before: Period = DEFAULT_BEFORE,
    after: Period = DEFAULT_AFTER,
) -> DataFrame:
    """Decompose each product's revenue change between two periods into volume and price effects."""
    return effects.decompose_price_volume(
        Snapshot(spark, data_dir).table("lake_lines"), before, after
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold in the two weeks before and after each list price change."""
    tables = Snapshot(spark, data_dir).tables("lake_lines", *PRICE_MASTERS)
    return effects.price_change_impact(*tables)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from its weekly units and billed prices."""
    return effects.price_elasticity(Snapshot(spark, data_dir).table("lake_lines"))
