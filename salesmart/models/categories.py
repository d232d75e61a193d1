"""Predict a product's category from basket co-occurrence, price and unit of sale.

The model is naive Bayes. Every statistic is a count that excludes the product's own master row,
so each product is predicted as if it were unlabelled. Accuracy on labelled products is therefore
a leave-one-out estimate with no label leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import is_sale, zero_if_null
from salesmart.operators.intervals import SPAN_BOUNDS
from salesmart.operators.joins import join_lookup
from salesmart.pricing.lookups import get_unambiguous_versions
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize

# Odds that two products co-occur in a basket because they share a category.
COOCCURRENCE_ODDS = 0.3
# Number of price bands per doubling of the price.
BANDS_PER_DOUBLING = 2
# Additive smoothing for the product count per category and shelf (price band and unit of sale).
SMOOTHING = 0.5

# Fractions are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1e6


def infer_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product with its current category, if known, and its predicted category."""
    sales = lines.filter(is_sale())
    latest_date = lines.agg(F.max("business_date")).scalar()
    labels = get_unambiguous_versions(products, ["category_id"]).filter(
        SPAN_BOUNDS.cover(latest_date)
    )
    labels = labels.select("product_code", F.col("category_id").alias("known"))
    log_price = F.avg(_to_fixed_point(F.log2("unit_price"))) / _FIXED_POINT_SCALE
    # The "shelf" feature buckets products by price band and unit of sale (by weight or by piece).
    feature_bucket = F.struct(
        F.floor(log_price * BANDS_PER_DOUBLING).alias("band"),
        (F.count_if(F.col("qty").cast("double") % 1 != 0) * 2 > F.count("*")).alias(
            "weighed"
        ),
    )
    features = materialize(
        sales.groupBy("product_code")
        .agg(F.count("*").alias("sale_lines"), feature_bucket.alias("shelf"))
        .join(labels, "product_code", "left")
    )

    category_stats = materialize(
        _group_by_known_category(features).agg(
            F.count("*").alias("codes"), F.sum("sale_lines").alias("traffic")
        )
    )
    evidence = _with_shelf_evidence(
        _compute_cooccurrence_evidence(sales, features, category_stats), features
    )
    top_category = F.max_by("category", F.struct("evidence", "category"))
    predictions = evidence.groupBy("product_code").agg(top_category.alias("category"))
    fallback = _leave_one_out_majority_category(category_stats)
    return features.join(predictions, "product_code", "left").select(
        "product_code",
        "sale_lines",
        F.col("known").alias("known_category_id"),
        F.coalesce("category", fallback).alias("predicted_category_id"),
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of known categories that were predicted correctly."""
    is_correct = F.col("known_category_id") == F.col("predicted_category_id")
    return predictions.agg(F.avg(is_correct.cast("double"))).first()[0]


def _to_fixed_point(value: Column) -> Column:
    return (value * _FIXED_POINT_SCALE).cast("long")


def _leave_one_out_total(total_col: str, contribution: Column | int = 1) -> Column:
    """Return the total for ``category`` excluding the current product's contribution."""
    return F.col(total_col) - zero_if_null(
        F.when(F.col("known") == F.col("category"), contribution)
    )


def _group_by_known_category(df: DataFrame, *keys: str) -> GroupedData:
    return df.dropna(subset="known").groupBy(*keys, F.col("known").alias("category"))


def _with_shelf_evidence(
    cooccurrence_evidence: DataFrame, features: DataFrame
) -> DataFrame:
    """Combine co-occurrence and ``shelf`` bucket evidence for each product's candidate categories.

    A category without co-occurrence evidence can only win if it is the largest in the product's
    bucket. Excluding the product itself, that is one of the top two, so the rest are not joined.
    """
    bucket_counts = materialize(_group_by_known_category(features, "shelf").count())
    rank_window = Window.partitionBy("shelf").orderBy(
        F.desc("count"), F.desc("category")
    )
    top_categories = bucket_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter("place <= 2")
    bucket_candidates = join_lookup(features, top_categories, ["shelf"]).select(
        "product_code", "category"
    )
    candidates = materialize(
        cooccurrence_evidence.unionByName(bucket_candidates, allowMissingColumns=True)
        .groupBy("product_code", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .join(features, "product_code")
    )
    other_product_count = zero_if_null(_leave_one_out_total("count"))
    evidence = zero_if_null("evidence") + _to_fixed_point(
        F.log1p(other_product_count / SMOOTHING)
    )
    return (
        join_lookup(candidates, bucket_counts, ["shelf", "category"], "left")
        .filter(F.isnotnull("evidence") | (other_product_count > 0))
        .select("product_code", "category", evidence.alias("evidence"))
    )


def _compute_cooccurrence_evidence(
    sales: DataFrame, features: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Score categories from per-basket category counts, avoiding a pairwise product self-join."""
    basket_items = (
        sales.dropna(subset="bill_no").select(*BILL_KEY, "product_code").distinct()
    )
    labels = features.select("product_code", "known")
    basket_items = materialize(join_lookup(basket_items, labels, ["product_code"]))
    basket_size = F.sum("products").over(Window.partitionBy(*BILL_KEY))
    # Products in the same basket are not independent observations, so down-weight large baskets.
    basket_counts = (
        basket_items.groupBy(*BILL_KEY, F.col("known").alias("category"))
        .agg(F.count("*").alias("products"))
        .withColumn(
            "weight", _to_fixed_point(F.try_divide(F.lit(1), F.sqrt(basket_size - 1)))
        )
        .dropna(subset=["category", "weight"])
    )
    weighted_votes = (
        join_lookup(basket_items, basket_counts, BILL_KEY)
        .groupBy("product_code", "category")
        .agg(F.sum(_leave_one_out_total("products") * F.col("weight")).alias("votes"))
        .filter("votes > 0")
        .join(features.drop("shelf"), "product_code")
    )
    own_line_count = F.col("sale_lines")
    other_line_count = features.agg(F.sum("sale_lines")).scalar() - own_line_count
    log_likelihood_ratio = F.log1p(
        COOCCURRENCE_ODDS
        * other_line_count
        / _leave_one_out_total("traffic", own_line_count)
    )
    return join_lookup(weighted_votes, category_stats, ["category"]).select(
        "product_code",
        "category",
        (F.col("votes") * log_likelihood_ratio).cast("long").alias("evidence"),
    )


def _leave_one_out_majority_category(category_stats: DataFrame) -> Column:
    """Return the fallback category: the largest without the product, always one of the top two."""
    top_categories = category_stats.orderBy(F.desc("codes"), "category").take(2)
    if not top_categories:
        return F.lit(None)
    first = top_categories[0]
    second = top_categories[-1]
    majority_changes = (1 - first.codes, first.category) > (
        -second.codes,
        second.category,
    )
    adjusted_majority = second.category if majority_changes else first.category
    return F.when(F.col("known") == first.category, adjusted_majority).otherwise(
        first.category
    )
