"""Revenue reports built on point-in-time joins to master data as of the sale date.

Lines are pre-aggregated by product and day before joining the master tables, so best sellers do not
skew the joins. The master tables grow with the business and have no broadcast hint; Spark chooses
a broadcast join when their measured size allows it.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import billed_amount, round_money
from salesmart.functions.calendar import Period
from salesmart.operators.intervals import (
    REVISION_BOUNDS,
    VERSION_BOUNDS,
    IntervalBounds,
)
from salesmart.operators.joins import join_on
from salesmart.operators.ordering import nulls_last
from salesmart.sources.masters import MasterDataSource


def revenue_by_store_category(
    lines: DataFrame, masters: MasterDataSource, period: Period
) -> DataFrame:
    """Return billed revenue for a period, grouped and sorted by store and category name.

    Lines with no matching store, product version or category are dropped. A line that matches
    overlapping versions is counted once per version.
    """
    product_versions = masters.table("products").filter(VERSION_BOUNDS.overlap(period))
    daily_revenue = (
        lines.filter(period.contains())
        .groupBy("product_code", "business_date", "store_id")
        .agg(F.sum(billed_amount()).alias("amount"))
    )
    category_revenue = (
        join_on(
            daily_revenue,
            product_versions,
            ["product_code"],
            where=VERSION_BOUNDS.cover(F.col("business_date")),
        )
        .groupBy("store_id", "category_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        category_revenue.join(masters.table("product_categories"), "category_id")
        .join(masters.table("stores"), "store_id")
        .groupBy("store_id", "store_name", "category_name")
        .agg(round_money(F.sum("amount")).alias("revenue"))
        .orderBy(*nulls_last("store_id", "category_name"))
    )


def revenue_at_historical_price(
    facts: DataFrame, masters: MasterDataSource, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute revenue per labelled period at the list price effective on each sale date.

    Periods are computed in a single pass and may overlap. A period with no priced sales gets null.
    """

    def read_effective_rows(table_name: str, bounds: IntervalBounds) -> DataFrame:
        return masters.table(table_name).filter(
            reduce(operator.or_, map(bounds.overlap, periods.values()))
        )

    business_date = F.col("business_date")
    daily_qty = (
        facts.filter(
            reduce(operator.or_, (period.contains() for period in periods.values()))
        )
        .groupBy("product_code", "business_date")
        .agg(F.sum("qty").alias("qty"))
    )
    with_versions = join_on(
        daily_qty,
        read_effective_rows("products", VERSION_BOUNDS),
        ["product_code"],
        where=VERSION_BOUNDS.cover(business_date),
    )
    with_prices = join_on(
        with_versions,
        read_effective_rows("price_revisions", REVISION_BOUNDS),
        ["product_sk"],
        where=REVISION_BOUNDS.cover(business_date),
    )
    revenue = F.col("qty") * F.col("selling_price")
    period_totals = [
        F.struct(
            F.lit(label).alias("label"),
            round_money(F.sum(F.when(period.contains(), revenue))).alias(
                "revenue_at_historical_price"
            ),
        )
        for label, period in periods.items()
    ]
    return with_prices.agg(F.array(*period_totals).alias("totals")).select(
        F.inline("totals")
    )
