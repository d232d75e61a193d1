"""Product pair affinity and co-purchase graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import is_sale, zero_if_null
from salesmart.operators.cooccurrence import Baskets
from salesmart.operators.graph import symmetrize_edges, connected_components, page_rank
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize


def build_baskets(lines: DataFrame) -> Baskets:
    sales = lines.filter(is_sale() & F.col("bill_no").isNotNull())
    return Baskets(sales.select(*BILL_KEY, "product_code"), "product_code")


def pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets = build_baskets(lines)
    count_both = F.col("count_both")
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    return baskets.frequent_pairs(min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        count_both.alias("baskets_both"),
        count_a.alias("baskets_a"),
        count_b.alias("baskets_b"),
        (count_both / count_a).alias("confidence_a_to_b"),
        (count_both / count_b).alias("confidence_b_to_a"),
        (
            count_both * float(baskets.count()) / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def affinity_groups(
    lines: DataFrame, min_baskets: int = 3, min_overlap_percent: int = 10
) -> DataFrame:
    """Group products by connected component; isolated products form singleton groups.

    A frequent pair forms an edge if its Jaccard similarity reaches ``min_overlap_percent``.
    """
    baskets = build_baskets(lines)
    count_both = F.col("count_both")
    count_either = F.col("count_a") + F.col("count_b") - count_both
    edges = materialize(
        baskets.frequent_pairs(min_baskets)
        .filter(count_both * 100 >= count_either * min_overlap_percent)
        .select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    )
    degrees = symmetrize_edges(edges).groupBy(F.col("src").alias("node")).count()
    return (
        baskets.contents()
        .select(F.col("product_code").alias("node"))
        .distinct()
        .join(connected_components(edges).join(degrees, "node"), "node", "left")
        .select(
            F.col("node").alias("product_code"),
            F.coalesce("component", "node").alias("group_code"),
            F.coalesce("component_size", F.lit(1)).alias("group_size"),
            zero_if_null("count").alias("links"),
        )
    )


def basket_rank(
    lines: DataFrame, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each connected product, weighting edges by shared basket count."""
    pairs = build_baskets(lines).frequent_pairs(min_baskets)
    edges = pairs.select("item_a", "item_b", "count_both").toDF("src", "dst", "weight")
    return page_rank(edges, iterations).toDF("product_code", "links", "score")
