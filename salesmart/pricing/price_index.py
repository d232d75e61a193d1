"""A per-category price index that separates inflation from changes in product mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import billed_amount, is_sale
from salesmart.functions.calendar import month_label
from salesmart.pricing.lookups import with_product_version


def chained_price_index(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``matched_products``, ``link`` and ``price_index`` per category and month with sales.

    The link is the Fisher index of mean billed prices for the category's products sold in both the
    current and previous month, or 1 if there are none. The index is 100 times the cumulative product
    of the links. Lines are excluded unless they match exactly one version and it has a category.
    """
    sales = lines.filter(is_sale() & (F.col("unit_price") > 0)).select(
        "product_code", "business_date", "qty", billed_amount().alias("billed")
    )
    units, revenue = (F.sum(name).cast("double") for name in ("qty", "billed"))
    product_window = Window.partitionBy("category_id", "product_code").orderBy("month")
    is_consecutive_month = F.add_months(
        F.lag("month").over(product_window), 1
    ) == F.col("month")
    monthly_sales = (
        with_product_version(sales, products, "category_id")
        .dropna(subset="category_id")
        .groupBy(
            "category_id",
            "product_code",
            F.trunc("business_date", "month").alias("month"),
        )
        .agg(
            F.struct(units.alias("units"), (revenue / units).alias("price")).alias(
                "now"
            )
        )
        .withColumn(
            "before", F.when(is_consecutive_month, F.lag("now").over(product_window))
        )
    )

    def compute_cost_ratio(basket: str) -> Column:
        matched_units = F.when(F.isnotnull("before"), F.col(f"{basket}.units"))
        current_cost, previous_cost = (
            F.sum(matched_units * F.col(f"{period}.price"))
            for period in ("now", "before")
        )
        return current_cost / previous_cost

    link = F.coalesce(
        F.sqrt(compute_cost_ratio("before") * compute_cost_ratio("now")), F.lit(1.0)
    )
    cumulative_window = Window.partitionBy("category_id").orderBy("month")
    return (
        monthly_sales.groupBy("category_id", "month")
        .agg(F.count("before").alias("matched_products"), link.alias("link"))
        .withColumn("price_index", 100 * F.product("link").over(cumulative_window))
        .withColumn("month", month_label("month"))
    )
