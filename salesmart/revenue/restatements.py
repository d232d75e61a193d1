"""A bridge between revenue measures, and restatements for category changes and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    DISCOUNT,
    billed_amount,
    has_line_type,
    round_money,
    net_amount,
    zero_if_null,
    sum_where,
)
from salesmart.functions.calendar import month_label
from salesmart.maintenance.changes import join_loaded_rows, is_new
from salesmart.operators.dedup import arrival_order, file_order
from salesmart.operators.intervals import (
    SPAN_BOUNDS,
    VERSION_BOUNDS,
    compute_coverage,
    join_point_in_time,
)
from salesmart.operators.joins import join_lookup
from salesmart.pricing.lookups import get_unambiguous_versions
from salesmart.schema import LINE_KEY
from salesmart.workspace import materialize

LATE_FILE = "late_file"
CORRECTION = "correction"


def measure_bridge(
    lines: DataFrame, stores: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build a monthly bridge from net revenue to the total of the store and category report.

    Billed revenue is net revenue plus the two line type effects. Reported revenue is billed revenue
    minus the amounts dropped by the master data joins, plus the amounts duplicated by join fan-out.
    """
    categorized_products = products.join(categories, "category_id", "left_semi")
    amounts = lines.select(
        "store_id",
        "product_code",
        "business_date",
        has_line_type(DISCOUNT).eqNullSafe(True).alias("is_discount"),
        zero_if_null(billed_amount()).alias("billed"),
        net_amount().alias("net"),
    )
    enriched = join_lookup(
        join_point_in_time(
            amounts,
            compute_coverage(categorized_products, ["product_code"], VERSION_BOUNDS),
            "product_code",
            how="left",
        ),
        stores.select("store_id", F.lit(True).alias("known_store")),
        ["store_id"],
        "left",
    )
    # Cast to int so that multiplying by an amount preserves all seven decimal places.
    match_count = zero_if_null(F.when(F.col("known_store"), F.col("depth"))).cast("int")
    billed = F.col("billed")
    net = F.col("net")
    is_discount = F.col("is_discount")
    aggregations = {
        "net_revenue": F.sum(net),
        "discount_sign_effect": sum_where(is_discount, billed - net),
        "other_type_effect": sum_where(~is_discount, billed - net),
        "billed_revenue": F.sum(billed),
        "dropped_amount": sum_where(match_count == 0, billed),
        "multiplied_amount": sum_where(match_count > 1, billed * (match_count - 1)),
        "reported_revenue": F.sum(billed * match_count),
    }
    return enriched.groupBy(month_label().alias("month")).agg(
        *(round_money(total).alias(name) for name, total in aggregations.items())
    )


def category_restatement(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate monthly net revenue by product category at the time of sale and current category.

    The current category is the one effective on the latest business date in ``lines``.
    """
    category_intervals = materialize(
        get_unambiguous_versions(products, ["category_id"])
    )
    latest_date = lines.agg(F.max("business_date")).scalar()
    current_categories = category_intervals.filter(
        SPAN_BOUNDS.cover(latest_date)
    ).select("product_code", F.col("category_id").alias("category_now"))
    amounts = lines.select("product_code", "business_date", net_amount().alias("net"))
    with_historical_category = join_point_in_time(
        amounts, category_intervals, "product_code", how="left"
    )
    return (
        join_lookup(
            with_historical_category, current_categories, ["product_code"], "left"
        )
        .groupBy(
            month_label().alias("month"),
            F.col("category_id").alias("category_then"),
            "category_now",
        )
        .agg(
            F.count("*").alias("lines"), round_money(F.sum("net")).alias("net_revenue")
        )
    )


def compute_revenue_effects(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the net revenue adjustments that incoming lines would cause, with their source files.

    A new key produces a ``late_file`` entry for its first row. Every key produces two
    ``correction`` entries, possibly on different dates: one adds its latest row and the other
    reverses the row it replaces.
    """
    version = F.struct(
        "business_date", net_amount().alias("amount"), "source_file", "received_at"
    )
    incoming_versions = incoming.groupBy(*LINE_KEY).agg(
        F.min_by(version, F.struct(*file_order())).alias("first"),
        F.max_by(version, F.struct(*arrival_order())).alias("latest"),
    )
    loaded_amounts = loaded.select(
        *LINE_KEY, "business_date", net_amount().alias("amount")
    )

    def with_cause(cause: Column, row: Column) -> Column:
        return row.withField("cause", cause)

    reversal = (
        F.col("latest")
        .withField(
            "business_date", F.coalesce("loaded.business_date", "first.business_date")
        )
        .withField("amount", -F.coalesce("loaded.amount", "first.amount"))
    )
    entries = F.array(
        with_cause(F.when(is_new(), LATE_FILE), F.col("first")),
        with_cause(F.lit(CORRECTION), F.col("latest")),
        with_cause(F.lit(CORRECTION), reversal),
    )
    return (
        join_loaded_rows(incoming_versions, loaded_amounts)
        .select("store_id", F.inline(entries))
        .dropna(subset="cause")
    )


def late_line_restatement(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return monthly net revenue per store as loaded, after late lines, and after corrections."""
    entries = loaded.select(
        "store_id",
        "business_date",
        net_amount().alias("amount"),
        F.lit("loaded").alias("cause"),
    ).unionByName(compute_revenue_effects(loaded, incoming), allowMissingColumns=True)
    cause, amount = F.col("cause"), F.col("amount")
    return (
        entries.groupBy("store_id", "business_date", "cause")
        .agg(F.sum(amount).alias("amount"))
        .groupBy(month_label().alias("month"), "store_id")
        .agg(
            round_money(sum_where(cause == "loaded", amount)).alias("loaded_revenue"),
            round_money(sum_where(cause != CORRECTION, amount)).alias("merged_revenue"),
            round_money(F.sum(amount)).alias("corrected_revenue"),
        )
        .withColumns(
            {
                "late_effect": round_money(
                    F.col("merged_revenue") - F.col("loaded_revenue")
                ),
                "correction_effect": round_money(
                    F.col("corrected_revenue") - F.col("merged_revenue")
                ),
            }
        )
    )
