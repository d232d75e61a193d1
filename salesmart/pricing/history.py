"""Merge a feed of new and backdated list prices into the warehouse's price history."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.operators.intervals import (
    REVISION_BOUNDS,
    compute_coverage,
    join_point_in_time,
)
from salesmart.operators.joins import join_lookup, materialize_if_large
from salesmart.schema import LONG, PRICE_CHANGE_SCHEMA
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize, scratch_scope

PRICE_HISTORY = "price_history"
REJECTED_CHANGES = "rejected_price_changes"

HISTORY_COLUMNS = ("product_sk", "selling_price", *REVISION_BOUNDS, "change_id")
# The history is sharded so that merge cost scales with the size of the feed, not the history.
ROWS_PER_SHARD = 250_000
MIN_SHARDS = 16


def validate_price_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate ``changes`` and add a rejection ``reason``, which is null for valid changes.

    ``incomplete``: a field is null. ``superseded``: a later change exists for the same version and
    date. ``no_revision``: the history does not cover the date, and changes never extend coverage.
    """
    change_keys = ["product_sk", "effective_from"]
    changes = changes.select(*PRICE_CHANGE_SCHEMA.names).distinct()
    latest_changes = (
        changes.dropna().groupBy(*change_keys).agg(F.max("change_id").alias("winner"))
    )
    covered_spans = compute_coverage(history, ["product_sk"], REVISION_BOUNDS).filter(
        "depth > 0"
    )
    change_coverage = join_point_in_time(
        latest_changes, covered_spans, "product_sk", how="left", day="effective_from"
    )
    reason = (
        F.when(F.col("winner").isNull() | F.col("selling_price").isNull(), "incomplete")
        .when(F.col("change_id") != F.col("winner"), "superseded")
        .when(F.col("depth").isNull(), "no_revision")
    )
    joined = join_lookup(
        changes, materialize_if_large(change_coverage), change_keys, "left"
    )
    return joined.select(*changes.columns, reason.alias("reason"))


def split_revisions(history: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Split each history row at the effective dates of the changes within its interval.

    Each change carries the previous and next change dates, so every (row, change) pair produces its
    segments independently and duplicate history rows need no unique ID.
    """
    product_window = Window.partitionBy("product_sk").orderBy("effective_from")
    split_points = accepted_changes.select(
        "product_sk",
        F.col("effective_from").alias("cut"),
        F.lag("effective_from").over(product_window).alias("previous_cut"),
        F.lead("effective_from").over(product_window).alias("next_cut"),
        F.col("selling_price").alias("new_price"),
        F.col("change_id").alias("new_id"),
    )
    start = F.col(REVISION_BOUNDS.start)
    split_date = F.col("cut")

    def build_segment(*source_cols: str) -> Column:
        return F.struct(
            *(
                F.col(source).alias(target)
                for source, target in zip(source_cols, HISTORY_COLUMNS[1:])
            )
        )

    unchanged = build_segment(
        "selling_price", REVISION_BOUNDS.start, REVISION_BOUNDS.end, "change_id"
    )
    before_split = build_segment(
        "selling_price", REVISION_BOUNDS.start, "cut", "change_id"
    )
    repriced = build_segment("new_price", "cut", "until", "new_id")
    # Replaying an old feed must not overwrite a later change for the same date.
    after_split = F.when(
        (split_date == start) & (F.col("change_id") > F.col("new_id")),
        build_segment("selling_price", "cut", "until", "change_id"),
    ).otherwise(repriced)
    is_first_split = F.col("previous_cut").isNull() | (F.col("previous_cut") < start)
    segments = (
        F.when(split_date.isNull(), F.array(unchanged))
        .when(is_first_split & (split_date > start), F.array(before_split, after_split))
        .otherwise(F.array(after_split))
    )
    return (
        join_lookup(
            history,
            split_points,
            ["product_sk"],
            "left",
            where=REVISION_BOUNDS.cover(split_date),
        )
        .withColumn("until", F.least("next_cut", REVISION_BOUNDS.end))
        .select("product_sk", F.inline(segments))
    )


def apply_price_changes(
    warehouse: Warehouse,
    revisions: DataFrame,
    changes: DataFrame,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Merge ``changes`` into the stored price history and return the updated history.

    The history is initialized from the master ``revisions``, which are never modified.
    Rejected changes are stored with their reason. The merge is idempotent.
    Only the shards containing the feed's product versions are read or rewritten.
    """
    shard = F.pmod(
        F.hash("product_sk"),
        F.lit(_get_shard_count(warehouse, revisions, rows_per_shard)),
    )
    if not warehouse.has(PRICE_HISTORY):
        initial_history = revisions.withColumn(
            "change_id", F.lit(None).cast(LONG)
        ).select(*HISTORY_COLUMNS)
        sharded = initial_history.withColumn("shard", shard).hint("rebalance", "shard")
        warehouse.save(PRICE_HISTORY, sharded, ["shard"], ["product_sk"])
    history_table = warehouse.files(PRICE_HISTORY)
    history_table.recover()

    with scratch_scope(warehouse.spark):
        feed_partitions = history_table.partitions_of(
            changes.withColumn("shard", shard)
        )
        validated = materialize(
            validate_price_changes(
                history_table.read_partitions(feed_partitions), changes
            )
        )
        warehouse.save(REJECTED_CHANGES, validated.filter(F.col("reason").isNotNull()))
        accepted_changes = validated.filter(F.col("reason").isNull())
        affected_partitions = history_table.partitions_of(
            accepted_changes.withColumn("shard", shard)
        )
        merged = split_revisions(
            history_table.read_partitions(affected_partitions), accepted_changes
        )
        history_table.rewrite_partitions(
            affected_partitions, merged.withColumn("shard", shard)
        )
    warehouse.register(PRICE_HISTORY)
    return warehouse.table(PRICE_HISTORY).select(*HISTORY_COLUMNS)


def _get_shard_count(
    warehouse: Warehouse, revisions: DataFrame, rows_per_shard: int
) -> int:
    """Return the shard count, which is saved to a marker before the history is first written.

    An existing history without a marker uses ``MIN_SHARDS``.
    """
    spark = warehouse.spark
    marker_path = filesystem.join(warehouse.root, f"_{PRICE_HISTORY}_shards")
    if not filesystem.exists(spark, marker_path):
        row_count = 0 if warehouse.has(PRICE_HISTORY) else revisions.count()
        filesystem.write_marker(
            spark, marker_path, str(max(MIN_SHARDS, ceil(row_count / rows_per_shard)))
        )
    return int(filesystem.read_marker(spark, marker_path))
