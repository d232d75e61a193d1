"""Enrich sales lines with the master data in effect on their business date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.intervals import (
    REVISION_BOUNDS,
    SPAN_BOUNDS,
    VERSION_BOUNDS,
    compute_coverage,
    join_point_in_time,
)
from salesmart.operators.joins import join_lookup


def build_version_spans(products: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Split each product code's timeline into spans, with the active version count as ``depth``."""
    return compute_coverage(products, ["product_code"], VERSION_BOUNDS, columns)


def get_unambiguous_versions(products: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the spans where a product code has exactly one version, with its ``columns``."""
    return build_version_spans(products, columns).filter("depth = 1").drop("depth")


def with_product_version(
    lines: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from each line's product version, or nulls unless exactly one matches.

    No lines are dropped or duplicated.
    """
    return join_point_in_time(
        lines, get_unambiguous_versions(products, columns), "product_code", how="left"
    )


def join_versions_to_revisions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join each product version to its price revisions, intersecting their date ranges."""
    versions = products.filter(VERSION_BOUNDS.are_valid())
    return (
        join_lookup(
            revisions.filter(REVISION_BOUNDS.are_valid()), versions, ["product_sk"]
        )
        .withColumns(
            {
                SPAN_BOUNDS.start: F.greatest(
                    VERSION_BOUNDS.start, REVISION_BOUNDS.start
                ),
                SPAN_BOUNDS.end: F.least(VERSION_BOUNDS.end, REVISION_BOUNDS.end),
            }
        )
        .filter(SPAN_BOUNDS.are_valid())
        .drop(*VERSION_BOUNDS, *REVISION_BOUNDS)
    )


def build_list_price_spans(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the ``list_price`` for spans where a product code has exactly one version and revision."""
    spans = compute_coverage(
        join_versions_to_revisions(products, revisions),
        ["product_code"],
        SPAN_BOUNDS,
        ["selling_price"],
    )
    return spans.dropna(subset="selling_price").select(
        "product_code", *SPAN_BOUNDS, F.col("selling_price").alias("list_price")
    )


def priced_lines(
    lines: DataFrame, products: DataFrame, revisions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join lines to every version and price in effect. Gaps drop lines and overlaps duplicate them."""
    line_cols = [
        "store_id",
        "bill_no",
        "line_no",
        "business_date",
        "product_code",
        "qty",
        "unit_price",
    ]
    prices = join_lookup(
        join_versions_to_revisions(products, revisions),
        categories,
        ["category_id"],
        "left",
    )
    return join_point_in_time(lines.select(*line_cols), prices, "product_code").select(
        *line_cols,
        "product_sk",
        "category_name",
        "selling_price",
        (F.col("qty") * F.col("selling_price")).alias("list_amount"),
    )
