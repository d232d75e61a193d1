"""Item baskets and exact co-occurrence counts for frequent item pairs.

A regular basket is stored as one row with a short array of items. An oversized basket is never
collected into one row or expanded into pairs all at once:

1. If two items share ``min_count`` baskets, at least one remains after excluding any
   ``min_count - 1`` of an item's baskets. Each item is therefore deferred from that many of its
   largest oversized baskets, which are later probed only for candidate pairs found elsewhere. This
   is the prefix filter of Chaudhuri, Ganti and Kaushik (2006); with it, a single huge bill
   generates no pairs at all.
2. The remaining items are split into tiles of bounded size, which are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null, sum_where
from salesmart.operators.grouping import (
    aggregate_groups,
    get_rows_per_task,
    task_sized_splits,
)
from salesmart.operators.joins import join_lookup
from salesmart.session import session_settings, get_shuffle_partitions
from salesmart.workspace import materialize

# Large enough for any realistic bill, and small enough that a tile's pairs fit in one task.
ITEMS_PER_TILE = 512
# Stored baskets expand into pairs, so they are read in much smaller input splits than lines are.
STORED_BYTES_PER_PAIR = 4


class Baskets:
    """The distinct values of ``item_col``, grouped by all other columns of ``df``.

    ``df`` may contain duplicates but no nulls. It is evaluated eagerly on construction.
    """

    def __init__(
        self, df: DataFrame, item_col: str, tile_items: int = ITEMS_PER_TILE
    ) -> None:
        self.item = item_col
        self.key = [name for name in df.columns if name != item_col]
        self.tile_items = tile_items

        basket_sizes = df.groupBy(*self.key).agg(F.count("*").alias("size"))
        tile_id = F.pmod(F.xxhash64(item_col), F.ceil(F.col("size") / tile_items))
        with task_sized_splits(df.sparkSession):
            oversized = materialize(basket_sizes.filter(F.col("size") > tile_items))
            tiled = join_lookup(df, oversized, self.key, "left").withColumn(
                "tile", tile_id
            )
            # The size and tile columns are null except for oversized baskets.
            self._tiles = self._gather(tiled, "size", "tile")
        self._oversized_count = oversized.count()

    def count(self) -> int:
        return self._tiles.filter(F.isnull("size")).count() + self._oversized_count

    def contents(self) -> DataFrame:
        """Return one row per basket and item."""
        return self._tiles.select(*self.key, F.explode("items").alias(self.item))

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` where ``count_both >= min_count``, with item counts."""
        item_counts = materialize(self.contents().groupBy(self.item).count())
        is_frequent = F.col("count") >= min_count
        frequent_items = item_counts.filter(is_frequent)
        frequent_total, infrequent_total = item_counts.agg(
            sum_where(is_frequent, F.col("count")),
            sum_where(~is_frequent, F.col("count")),
        ).first()

        # Infrequent items cannot be in a frequent pair, so prune them first if there are many.
        baskets = self
        if infrequent_total * 2 > frequent_total:
            pruned_contents = join_lookup(
                self.contents(), frequent_items, [self.item], "left_semi"
            )
            baskets = Baskets(pruned_contents, self.item, self.tile_items)

        with task_sized_splits(item_counts.sparkSession, STORED_BYTES_PER_PAIR):
            pairs = baskets._count_pairs(min_count)
            pairs = materialize(pairs.filter(F.col("count_both") >= min_count))
        for side in ("a", "b"):
            side_counts = frequent_items.toDF(f"item_{side}", f"count_{side}")
            pairs = join_lookup(pairs, side_counts, [f"item_{side}"])
        return pairs

    def _gather(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Materialize each group's ``items``, sizing Parquet row groups to match input splits."""
        spark = df.sparkSession
        items = F.sort_array(F.collect_set(self.item))
        parquet_settings = {
            "parquet.block.size": get_rows_per_task(spark) * STORED_BYTES_PER_PAIR
        }
        with session_settings(spark, parquet_settings):
            return materialize(
                df.groupBy(*self.key, *extra_keys).agg(items.alias("items"))
            )

    def _count_pairs(self, min_count: int) -> DataFrame:
        """Compute ``count_both`` for a superset of the pairs that reach ``min_count``."""
        regular_pairs = _generate_intra_tile_pairs(self._tiles.filter(F.isnull("size")))
        if not self._oversized_count:
            return _count(regular_pairs)

        basket_items = self._tiles.dropna(subset="size").withColumn(
            self.item, F.explode("items")
        )
        basket_items = basket_items.drop("items")
        largest_first = Window.partitionBy(self.item).orderBy(F.desc("size"), *self.key)
        deferred_items = materialize(
            basket_items.withColumn("_rank", F.row_number().over(largest_first))
            .filter(F.col("_rank") < min_count)
            .select(*self.key, self.item)
        )
        prefix_items = join_lookup(
            basket_items, deferred_items, deferred_items.columns, "left_anti"
        )
        tiles = self._gather(prefix_items, "tile")
        pairs = regular_pairs.union(_generate_intra_tile_pairs(tiles)).union(
            _generate_cross_tile_pairs(tiles, self.key)
        )
        candidates = materialize(
            self._within_reach(_count(pairs), deferred_items, min_count)
        )

        probes = candidates.select("item_a", "item_b", F.inline("unseen"))
        basket_items = materialize(basket_items.select(*deferred_items.columns))
        for side in ("item_a", "item_b"):
            side_items = basket_items.withColumnRenamed(self.item, side)
            probes = join_lookup(probes, side_items, side_items.columns, "left_semi")
        return (
            candidates.drop("unseen")
            .union(probes.select("item_a", "item_b", F.lit(1)))
            .groupBy("item_a", "item_b")
            .agg(F.sum("count_both").alias("count_both"))
        )

    def _within_reach(
        self, pairs: DataFrame, deferred_items: DataFrame, min_count: int
    ) -> DataFrame:
        """Keep pairs that could reach ``min_count`` with their deferred baskets (``unseen``)."""
        # The collected lists are bounded: each item has fewer than min_count deferred baskets.
        deferred_baskets = materialize(
            deferred_items.groupBy(self.item).agg(
                F.collect_list(F.struct(*self.key)).alias("held")
            )
        )
        for side in ("a", "b"):
            side_baskets = deferred_baskets.toDF(f"item_{side}", f"held_{side}")
            pairs = join_lookup(pairs, side_baskets, [f"item_{side}"], "left")
        # Null unless both items are in some oversized basket.
        uncounted_baskets = F.array_union("held_a", "held_b").alias("unseen")
        upper_bound = F.col("count_both") + zero_if_null(F.array_size("unseen"))
        return pairs.select("item_a", "item_b", "count_both", uncounted_baskets).filter(
            upper_bound >= min_count
        )


def _generate_intra_tile_pairs(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("items", F.posexplode("items").alias("_index", "item_a"))
    later_items = F.slice("items", F.col("_index") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _generate_cross_tile_pairs(tiles: DataFrame, key: Sequence[str]) -> DataFrame:
    replicated_tiles = tiles.filter(F.col("tile") > 0).select(
        *key,
        F.col("tile").alias("_visiting_tile"),
        F.col("items").alias("_visitors"),
        F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile"),
    )
    # Set the partition count explicitly: these rows are small when shuffled and expand afterwards.
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    return (
        replicated_tiles.join(tiles, [*key, "tile"])
        .repartition(num_partitions, *key, "tile", "_visiting_tile")
        .select("items", F.explode("_visitors").alias("_one"))
        .select("_one", F.explode("items").alias("_other"))
        .select(F.least("_one", "_other"), F.greatest("_one", "_other"))
    )


def _count(pairs: DataFrame) -> DataFrame:
    return aggregate_groups(
        pairs, ["item_a", "item_b"], F.count("*").alias("count_both")
    )
