"""Frequent itemset mining over product baskets, with no limit on itemset size.

Implements Apriori (Agrawal and Srikant, 1994) using only joins. MLlib's FP-growth recurses as
deep as the longest basket, so a single bill with a thousand products can overflow the stack.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.baskets.affinity import build_baskets
from salesmart.operators.joins import join_lookup
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize


def frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Return itemsets of two or more products that meet ``min_baskets`` and ``min_support``."""
    baskets = build_baskets(lines)
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Order items by ascending frequency so that best sellers come last and are never extended.
    original_order = F.array("item_a", "item_b")
    swapped_order = F.array("item_b", "item_a")
    ordered_pair = F.when(
        F.col("count_a") <= F.col("count_b"), original_order
    ).otherwise(swapped_order)
    pairs = baskets.frequent_pairs(min_count).select(ordered_pair, "count_both")
    levels = [materialize(pairs.toDF("items", "count"))]
    occurrences = None
    while not (candidates := materialize(_generate_candidates(levels[-1]))).isEmpty():
        if occurrences is None:
            basket_items, occurrences = _find_pair_occurrences(
                baskets.contents(), candidates
            )
        occurrences = materialize(
            _extend_occurrences(occurrences, candidates, basket_items)
        )
        levels.append(
            materialize(
                occurrences.groupBy("items").count().filter(F.col("count") >= min_count)
            )
        )

    return reduce(DataFrame.union, levels).select(
        F.sort_array("items").alias("itemset"),
        F.size("items").alias("set_size"),
        F.col("count").alias("baskets"),
        (F.col("count") / total_baskets).alias("support"),
    )


def _prefix_and_last_item() -> list[Column]:
    prefix = F.slice("items", 1, F.size("items") - 1)
    return [prefix.alias("stem"), F.element_at("items", -1).alias("product_code")]


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets that are frequent without their first or either last two items."""
    extensions = itemsets.select(*_prefix_and_last_item())
    base_itemsets = itemsets.select(
        "items", F.slice("items", 2, F.size("items")).alias("stem")
    )
    sibling = F.array_append(
        F.slice("items", 1, F.size("items") - 1), F.col("product_code")
    )
    return (
        base_itemsets.join(extensions, "stem")
        .join(
            itemsets.select(F.col("items").alias("sibling")),
            sibling == F.col("sibling"),
            "left_semi",
        )
        .select(F.array_append("items", F.col("product_code")).alias("items"))
    )


def _find_pair_occurrences(
    basket_items: DataFrame, triples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the basket items used in ``triples`` and the occurrences of each two-item prefix."""
    products = triples.select(F.explode("items").alias("product_code")).distinct()
    basket_items = materialize(
        join_lookup(basket_items, products, ["product_code"], "left_semi")
    )
    singletons = basket_items.select(*BILL_KEY, F.array("product_code").alias("items"))
    pairs = triples.select(F.slice("items", 1, 2).alias("items")).distinct()
    return basket_items, _extend_occurrences(singletons, pairs, basket_items)


def _extend_occurrences(
    occurrences: DataFrame, candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """For each candidate, find the baskets that contain both its prefix and its last item."""
    prefix_occurrences = occurrences.withColumnRenamed("items", "stem")
    return (
        join_lookup(
            prefix_occurrences, candidates.select(*_prefix_and_last_item()), ["stem"]
        )
        .join(basket_items, [*BILL_KEY, "product_code"], "left_semi")
        .select(*BILL_KEY, F.array_append("stem", F.col("product_code")).alias("items"))
    )
