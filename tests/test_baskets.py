"""Tests for frequent itemset mining: a brute-force comparison and an unrealistically large bill."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from salesmart.baskets.itemsets import frequent_itemsets
from tests.builders import lines, collect_sorted_rows


def sales(spark, baskets):
    sale_lines = [
        {"bill_no": str(bill_no), "product_code": code}
        for bill_no, basket in enumerate(baskets)
        for code in basket
    ]
    return lines(spark, *sale_lines)


def test_finds_itemsets_of_all_sizes_at_or_above_min_support(spark):
    rng = random.Random(6)
    baskets = [rng.sample("abcdefgh", rng.randint(1, 7)) for _ in range(53)] + [
        list("abcdef")
    ] * 7

    itemsets_df = frequent_itemsets(
        sales(spark, baskets), min_baskets=2, min_support=Fraction(7, 60)
    )

    support_counts = Counter(
        items
        for basket in baskets
        for size in range(2, 8)
        for items in combinations(sorted(basket), size)
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(items), len(items), n, n / 60)
        for items, n in support_counts.items()
        if n >= 7
    )


def test_bill_with_thousands_of_frequent_products_counts_toward_support(spark):
    triples = [[f"{number}{letter}" for letter in "abc"] for number in range(1000)]
    baskets = [*triples * 4, [code for triple in triples for code in triple]]
    itemsets_df = frequent_itemsets(sales(spark, baskets))
    assert collect_sorted_rows(itemsets_df.groupBy("set_size", "baskets").count()) == [
        (2, 5, 3000),
        (3, 5, 1000),
    ]
