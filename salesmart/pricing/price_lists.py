"""Price lists built from the master tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.operators.intervals import (
    REVISION_BOUNDS,
    SPAN_BOUNDS,
    VERSION_BOUNDS,
    compute_coverage,
    merge_spans,
)
from salesmart.pricing.lookups import join_versions_to_revisions
from salesmart.sources.masters import MasterDataSource


def get_price_list_as_of(masters: MasterDataSource, day: date) -> DataFrame:
    """Return each product version valid on ``day``, with its revision count and price range.

    Consistent master data has exactly one active revision per version. The date filters are pushed
    down to the master database.
    """
    prices = (
        masters.table("price_revisions")
        .filter(REVISION_BOUNDS.cover(day))
        .groupBy("product_sk")
        .agg(
            F.count("*").alias("revisions"),
            F.min("selling_price").alias("lowest_price"),
            F.max("selling_price").alias("highest_price"),
        )
    )
    return (
        masters.table("products")
        .filter(VERSION_BOUNDS.cover(day))
        .join(prices, "product_sk", "left")
        .join(masters.table("product_categories"), "category_id", "left")
        .select(
            "product_sk",
            "product_code",
            "category_name",
            zero_if_null("revisions").alias("revisions"),
            "lowest_price",
            "highest_price",
        )
    )


def price_timeline(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge versions and revisions into maximal date ranges per product code, category and price."""
    keys = ["product_code", "category_id", "selling_price"]
    spans = compute_coverage(
        join_versions_to_revisions(products, revisions.dropna(subset="selling_price")),
        keys,
        SPAN_BOUNDS,
    )
    return merge_spans(spans, keys, F.col("depth") > 0).filter("state").drop("state")
