"""Sales by product and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import is_sale, round_money, net_amount
from salesmart.functions.calendar import month_label
from salesmart.operators.intervals import VERSION_BOUNDS
from salesmart.operators.ordering import number_rows
from salesmart.pricing.lookups import with_product_version

# A product gets the first class whose threshold exceeds the revenue share (%) ranked above it.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def revenue_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate net revenue by month, store and category, including all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for store, 1 for category.
    """
    dimensions = ["month", "store_id", "category_id"]
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    base_totals = (
        _with_category_and_month(lines, products, "store_id")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("lines"), F.sum("net").alias("net"))
    )
    return (
        base_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("lines").alias("lines"),
            round_money(F.sum("net")).alias("net_revenue"),
        )
        .withColumn("month", month_label("month"))
        .select("level", *dimensions, "lines", "net_revenue")
    )


def top_products_by_category(
    lines: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    """Return the best sellers per month and category. Each task emits only its local ``top``."""
    rank_window = Window.partitionBy("month", "category_id").orderBy(
        F.desc("net_revenue"), "product_code"
    )
    return (
        _with_category_and_month(lines, products)
        .filter(F.col("category_id").isNotNull())
        .groupBy("month", "category_id", "product_code")
        .agg(
            F.count("*").alias("lines"), round_money(F.sum("net")).alias("net_revenue")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .withColumn("month", month_label("month"))
        .select(
            "month", "category_id", "position", "product_code", "lines", "net_revenue"
        )
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by cumulative share."""
    product_revenue = (
        lines.dropna(subset="product_code")
        .groupBy("product_code")
        .agg(round_money(F.sum(net_amount())).alias("net_revenue"))
        .filter(F.col("net_revenue") > 0)
    )
    order_cols = [F.desc("net_revenue"), F.asc("product_code")]
    ranked = number_rows(
        product_revenue, order_cols, "position", {"cumulative_revenue": "net_revenue"}
    )
    total_revenue = ranked.agg(F.sum("net_revenue")).scalar()
    preceding_revenue = F.col("cumulative_revenue") - F.col("net_revenue")
    class_exprs = [
        F.when(preceding_revenue * 100 < total_revenue * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.withColumn("abc_class", F.coalesce(*class_exprs, F.lit("C")))


def unsold_products(
    lines: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return products active on the latest business date, never sold or idle for ``idle_days``."""
    latest_date = lines.agg(F.max("business_date")).scalar()
    last_sales = (
        lines.filter(is_sale())
        .groupBy("product_code")
        .agg(F.max("business_date").alias("last_sold"))
    )
    return (
        products.filter(VERSION_BOUNDS.cover(latest_date))
        .select("product_code")
        .distinct()
        .join(last_sales, "product_code", "left")
        .withColumn("days_idle", F.datediff(latest_date, "last_sold"))
        .filter(F.col("last_sold").isNull() | (F.col("days_idle") >= idle_days))
    )


def _with_category_and_month(
    lines: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    amounts = lines.select(
        "product_code", "business_date", net_amount().alias("net"), *extra_cols
    )
    return with_product_version(amounts, products, "category_id").withColumn(
        "month", F.trunc("business_date", "month")
    )
