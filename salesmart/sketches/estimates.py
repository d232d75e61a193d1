"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_label
from salesmart.marts.bills import aggregate_monthly_bills
from salesmart.operators.joins import join_lookup
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A heavy hitter's count error is less than 3 / TRACKED_PRODUCTS of the month's line count.
TRACKED_PRODUCTS = 3000


def store_month_summaries(lines: DataFrame) -> DataFrame:
    """Compute exact line counts and HyperLogLog sketches of bills and products per store-month."""

    def build_hll_sketch(column_name: str, *key_columns: str):
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column_name), F.xxhash64(*key_columns)),
            HLL_REGISTER_BITS,
        )

    return (
        lines.groupBy(F.trunc("business_date", "month").alias("month"), "store_id")
        .agg(
            F.count("*").alias("lines"),
            build_hll_sketch("bill_no", *BILL_KEY).alias("bills"),
            build_hll_sketch("product_code", "product_code").alias("products"),
        )
        .withColumn("month", month_label("month"))
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct counts at every level of the month and store cube."""
    return summaries.cube("month", "store_id").agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("bills")).alias("approx_bills"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
    )


def bill_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper quantiles of bill value, per store and overall.

    The sketch uses doubles, so each estimate is joined back to its bill to recover the exact value.
    """
    group_keys = ["month", "store_id"]
    value_as_double = F.col("value").cast("double")
    store_id_with_rollup = F.explode(F.array("store_id", F.lit(None)))
    bills = materialize(aggregate_monthly_bills(lines).select(*group_keys, "value"))
    bills = bills.withColumn("store_id", store_id_with_rollup)
    estimates = bills.groupBy(*group_keys).agg(
        F.count("*").alias("bills"),
        F.percentile_approx(
            value_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    exact_values = [
        F.min(
            F.when(value_as_double == F.col("estimates")[index], F.col("value"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    with_estimates = join_lookup(
        bills, materialize(estimates), group_keys, nulls_equal=True
    )
    return with_estimates.groupBy(*group_keys, "bills").agg(*exact_values)


def heavy_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the product codes with at least ``min_share`` of each month's lines, in a single pass.

    To avoid false negatives, the threshold on the estimated share is 75% of ``min_share``.
    """
    threshold = min_share * 0.75
    k = int(1 / threshold) + 1
    max_items_tracked = max(TRACKED_PRODUCTS, 20 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("product_code"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        lines.dropna(subset="product_code")
        .groupBy(F.trunc("business_date", "month").alias("month"))
        .agg(top_k.alias("top"), F.count("*").alias("month_lines"))
        .select(
            month_label("month").alias("month"),
            F.inline("top").alias("product_code", "approx_lines"),
            "month_lines",
        )
        .filter(F.col("approx_lines") >= F.col("month_lines") * threshold)
    )
