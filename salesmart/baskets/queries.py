"""Market basket queries over a snapshot's ``lake_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.baskets import affinity, itemsets
from salesmart.sources.snapshot import Snapshot


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together, with confidence and lift."""
    return affinity.pair_affinity(Snapshot(spark, data_dir).table("lake_lines"))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by strong co-purchase affinity, for shelf planning."""
    return affinity.affinity_groups(Snapshot(spark, data_dir).table("lake_lines"))


def product_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph using PageRank."""
    return affinity.basket_rank(Snapshot(spark, data_dir).table("lake_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of two or more products that are frequently bought together."""
    return itemsets.frequent_itemsets(Snapshot(spark, data_dir).table("lake_lines"))
