"""Repair the product dimension so that every sales line joins to exactly one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.intervals import (
    SPAN_BOUNDS,
    VERSION_BOUNDS,
    compute_coverage,
    join_point_in_time,
    merge_spans,
)
from salesmart.sources.warehouse import Warehouse
from salesmart.star.tables import StarSchemaError
from salesmart.workspace import materialize

REPAIRED_PRODUCT_TABLE = "dim_product_repaired"
PRODUCT_CODE_COLUMN = "product_code"


def repaired_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's history without gaps or overlaps, with a count of ``lines`` per row.

    The history spans all dates on which the product code has a version or a sale. Overlaps are
    resolved by latest start date, then highest ``product_sk``; a superseded version may resume
    afterwards. Gaps are filled with placeholder rows that have a null ``product_sk`` and category.
    """
    daily_counts = materialize(
        lines.dropna(subset=PRODUCT_CODE_COLUMN)
        .groupBy(PRODUCT_CODE_COLUMN, "business_date")
        .count()
    )
    spans = materialize(
        _runs(products.filter(VERSION_BOUNDS.are_valid()), daily_counts)
    )
    history = spans.select(
        PRODUCT_CODE_COLUMN, *SPAN_BOUNDS, F.col(SPAN_BOUNDS.start).alias("run")
    )
    joined = materialize(
        join_point_in_time(daily_counts, history, PRODUCT_CODE_COLUMN, how="left")
    )

    match_counts = joined.groupBy(PRODUCT_CODE_COLUMN, "business_date").agg(
        F.count("run").alias("rows")
    )
    if violation := match_counts.filter("rows != 1").first():
        raise StarSchemaError(
            f"the repaired products do not match these sales once: {violation}"
        )
    line_counts = joined.groupBy(
        PRODUCT_CODE_COLUMN, F.col("run").alias(SPAN_BOUNDS.start)
    ).agg(F.sum("count").alias("lines"))
    return (
        spans.join(line_counts, [PRODUCT_CODE_COLUMN, SPAN_BOUNDS.start], "left")
        .withColumnsRenamed(dict(zip(SPAN_BOUNDS, VERSION_BOUNDS)))
        .select(PRODUCT_CODE_COLUMN, *VERSION_BOUNDS, "state.*", "lines")
        .fillna({"lines": 0})
    )


def save_repaired_products(
    warehouse: Warehouse, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Overwrite the repaired dimension in the warehouse. The master table is not modified."""
    return warehouse.save(REPAIRED_PRODUCT_TABLE, repaired_products(products, lines))


def _runs(versions: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return maximal date spans whose ``state`` is the effective version, or nulls for a gap."""
    version = F.struct("product_sk", "category_id")
    # Only one version per date range can be selected, so deduplicate first. The number of
    # candidates per product is then bounded by the number of distinct date ranges.
    candidates = versions.groupBy(PRODUCT_CODE_COLUMN, *VERSION_BOUNDS).agg(
        F.max(version).alias("version")
    )
    sales_ranges = daily_counts.groupBy(PRODUCT_CODE_COLUMN).agg(
        F.min("business_date"), F.date_add(F.max("business_date"), 1)
    )
    spans = materialize(
        compute_coverage(
            candidates.drop("version").union(sales_ranges),
            [PRODUCT_CODE_COLUMN],
            VERSION_BOUNDS,
        )
    )
    ranked = candidates.select(
        PRODUCT_CODE_COLUMN,
        *VERSION_BOUNDS,
        F.struct(VERSION_BOUNDS.start, "version").alias("rank"),
    )
    resolved_spans = (
        join_point_in_time(
            spans,
            ranked,
            PRODUCT_CODE_COLUMN,
            VERSION_BOUNDS,
            "left",
            day=SPAN_BOUNDS.start,
        )
        .groupBy(PRODUCT_CODE_COLUMN, *SPAN_BOUNDS)
        .agg(F.max("rank")["version"].alias("winner"))
    )
    return merge_spans(
        resolved_spans,
        [PRODUCT_CODE_COLUMN],
        F.struct("winner.product_sk", "winner.category_id"),
    )
