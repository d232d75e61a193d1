"""Analysis of billed prices and their impact on sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    PAISA,
    billed_amount,
    is_sale,
    round_money,
    sum_where,
    units,
)
from salesmart.functions.calendar import Period, month_label
from salesmart.functions.exact import to_minor_units, round_divide
from salesmart.operators.intervals import REVISION_BOUNDS, join_point_in_time
from salesmart.operators.joins import join_on
from salesmart.pricing.lookups import build_list_price_spans
from salesmart.workspace import materialize


def billed_vs_list_price(
    lines: DataFrame, products: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Report how often and by how much billed prices differ from list prices, per month and store."""
    sales = lines.filter(is_sale() & F.col("unit_price").isNotNull()).select(
        "store_id", "business_date", "product_code", "qty", "unit_price"
    )
    price_diff = F.col("unit_price") - F.col("list_price")
    amount_diff = F.col("qty") * F.abs(price_diff)
    return (
        join_point_in_time(
            sales, build_list_price_spans(products, revisions), "product_code"
        )
        .groupBy(month_label().alias("month"), "store_id")
        .agg(
            F.count("*").alias("lines_compared"),
            F.count_if(price_diff < 0).alias("lines_below"),
            F.count_if(price_diff > 0).alias("lines_above"),
            round_money(sum_where(price_diff < 0, amount_diff)).alias("undercharged"),
            round_money(sum_where(price_diff > 0, amount_diff)).alias("overcharged"),
        )
    )


def decompose_price_volume(
    lines: DataFrame, base_period: Period, current_period: Period
) -> DataFrame:
    """Split each product's change in revenue into a volume effect and a price effect.

    The volume effect is the change in units at the base period's average price; the price effect is
    the remainder. For products with no base period sales, all revenue is attributed to volume.
    """
    in_base_period = base_period.contains()
    in_current_period = current_period.contains()
    totals = (
        lines.filter(
            is_sale()
            & F.col("unit_price").isNotNull()
            & (in_base_period | in_current_period)
        )
        .groupBy("product_code")
        .agg(
            units(sum_where(in_base_period, F.col("qty"))).alias("units_before"),
            units(sum_where(in_current_period, F.col("qty"))).alias("units_after"),
            round_money(sum_where(in_base_period, billed_amount())).alias(
                "revenue_before"
            ),
            round_money(sum_where(in_current_period, billed_amount())).alias(
                "revenue_after"
            ),
        )
    )
    base_units = F.col("units_before")
    base_revenue = F.col("revenue_before")
    volume_paise = round_divide(
        to_minor_units(base_revenue, 2)
        * to_minor_units(F.col("units_after") - base_units, 3),
        to_minor_units(base_units, 3),
    )
    volume_effect = F.when(base_units == 0, F.col("revenue_after")).otherwise(
        round_money(volume_paise * PAISA)
    )
    return totals.withColumn("volume_effect", volume_effect).withColumn(
        "price_effect",
        round_money(F.col("revenue_after") - base_revenue - F.col("volume_effect")),
    )


def price_change_impact(
    lines: DataFrame, products: DataFrame, revisions: DataFrame, days: int = 14
) -> DataFrame:
    """Return the units sold in the ``days`` before and after each list price change.

    The change date falls in the "after" window. Changes are excluded if either window extends
    beyond the sales history.
    """
    valid_revisions = revisions.filter(REVISION_BOUNDS.are_valid()).dropna(
        subset="selling_price"
    )
    old_prices = valid_revisions.select(
        "product_sk", REVISION_BOUNDS.end, "selling_price"
    ).distinct()
    new_prices = valid_revisions.select(
        "product_sk", REVISION_BOUNDS.start, "selling_price"
    ).distinct()
    first_day = lines.agg(F.min("business_date")).scalar()
    last_day = lines.agg(F.max("business_date")).scalar()
    changes = materialize(
        old_prices.toDF("product_sk", "change_date", "old_price")
        .join(
            new_prices.toDF("product_sk", "change_date", "new_price"),
            ["product_sk", "change_date"],
        )
        .filter(F.col("old_price") != F.col("new_price"))
        .filter(
            F.col("change_date").between(
                F.date_add(first_day, days), F.date_sub(last_day, days - 1)
            )
        )
        .join(products.select("product_sk", "product_code"), "product_sk")
    )

    # Both sides of the join have at most one row per product code and day, regardless of sales volume.
    change_keys = ["product_code", "change_date"]
    daily_sales = (
        lines.filter(is_sale())
        .groupBy("product_code", "business_date")
        .agg(F.sum("qty").alias("qty"))
    )
    day_offset = F.datediff("business_date", "change_date")
    in_window = day_offset.between(-days, days - 1)
    units_sold = (
        join_on(
            changes.select(*change_keys).distinct(),
            daily_sales,
            ["product_code"],
            where=in_window,
        )
        .groupBy(*change_keys)
        .agg(
            sum_where(day_offset < 0, F.col("qty")).alias("units_before"),
            sum_where(day_offset >= 0, F.col("qty")).alias("units_after"),
        )
    )
    return changes.join(units_sold, change_keys, "left").select(
        *changes.columns,
        units("units_before").alias("units_before"),
        units("units_after").alias("units_after"),
    )


def price_elasticity(
    lines: DataFrame, min_weeks: int = 8, min_price_ratio: Decimal = Decimal("1.02")
) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log weekly billed price per product.

    Products with too few weeks of sales or too little price variation are excluded.
    """
    weekly_sales = (
        lines.filter(is_sale() & (F.col("unit_price") > 0))
        .groupBy("product_code", F.trunc("business_date", "week"))
        .agg(F.sum("qty").alias("units"), F.sum(billed_amount()).alias("revenue"))
        .withColumn(
            "price", F.col("revenue").cast("double") / F.col("units").cast("double")
        )
    )
    log_units = F.ln("units")
    log_price = F.ln("price")
    # Round so that floating-point error does not exclude a ratio of exactly min_price_ratio.
    price_ratio = F.round(F.max("price") / F.min("price"), 13)
    return (
        weekly_sales.groupBy("product_code")
        .agg(
            F.count("*").alias("weeks"),
            F.regr_slope(log_units, log_price).alias("elasticity"),
            F.regr_intercept(log_units, log_price).alias("intercept"),
            price_ratio.alias("price_ratio"),
        )
        .filter(
            (F.col("weeks") >= min_weeks)
            & (F.col("price_ratio") >= float(min_price_ratio))
        )
        .drop("price_ratio")
    )
