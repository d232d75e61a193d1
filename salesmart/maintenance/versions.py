"""Line version history with validity intervals (SCD Type 2), for point-in-time reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import till_time
from salesmart.functions.file_names import name_order
from salesmart.operators.joins import join_on
from salesmart.operators.screens import split_by_bloom_filter
from salesmart.schema import BILL_KEY, INT, LINE_COLUMNS, LINE_KEY, LINE_VALUE_COLUMNS
from salesmart.workspace import materialize

TABLE = "line_version_history"
# Rows with the same key and source file are processed in blocks of this many row positions.
BLOCK_ROWS = 4096

_BLOCK_KEY = (*LINE_KEY, "received_at", "source_file", "block")


def line_versions(
    loaded: DataFrame, incoming: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each row that differs from the previous row for its key, by arrival order.

    A loaded row is the first version. ``version_no`` starts at 1. ``known_from`` is null for loaded
    rows and ``known_to`` is null for the latest version. Lines never resent skip change detection.
    """
    incoming_keys = materialize(incoming.select(*LINE_KEY).distinct())
    candidates, non_candidates = split_by_bloom_filter(loaded, incoming_keys, BILL_KEY)
    matched, unmatched = (
        join_on(candidates, incoming_keys, LINE_KEY, how, nulls_equal=True)
        for how in ("left_semi", "left_anti")
    )
    history = _build_version_history(
        incoming.unionByName(matched, allowMissingColumns=True), block_rows
    )
    single_versions = unmatched.union(non_candidates).withColumn("version_no", F.lit(1))
    return history.unionByName(single_versions, allowMissingColumns=True)


def known_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of the lines, covering files received at or before ``as_of``."""
    has_started = F.isnull("known_from") | (F.col("known_from") <= till_time(as_of))
    not_expired = F.isnull("known_to") | (F.col("known_to") > till_time(as_of))
    return history.filter(has_started & not_expired).select(*LINE_COLUMNS)


def _build_version_history(lines: DataFrame, block_rows: int) -> DataFrame:
    """Detect changes within each block, then compare only the block boundaries for each key."""
    values = F.col("sent")
    indexed_values = F.struct(
        "source_row", F.struct(*LINE_VALUE_COLUMNS).alias("values")
    )
    blocks = materialize(
        lines.withColumn("block", F.floor(F.col("source_row") / block_rows))
        .groupBy(*_BLOCK_KEY)
        .agg(F.sort_array(F.collect_set(indexed_values))["values"].alias("sent"))
        .withColumn(
            "sent",
            F.filter(values, lambda row, i: ~row.eqNullSafe(F.get(values, i - 1))),
        )
    )

    order_cols = [F.col("received_at"), *name_order(), F.col("block")]
    arrival_window = Window.partitionBy(*LINE_KEY).orderBy(*order_cols)
    later_blocks_window = arrival_window.orderBy(*map(F.desc, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    repeats_previous = values[0].eqNullSafe(
        F.lag(F.element_at(values, -1)).over(arrival_window)
    )
    version_start = F.when(F.col("versions") > 0, F.col("received_at"))
    block_offsets = (
        blocks.select(
            *_BLOCK_KEY,
            F.size(values).alias("size"),
            repeats_previous.cast(INT).alias("skipped"),
        )
        .withColumn("versions", F.col("size") - F.col("skipped"))
        .withColumn("last_no", F.sum("versions").over(arrival_window))
        .withColumn("next_known", F.min(version_start).over(later_blocks_window))
    )
    remaining_versions = F.col("size") - 1 - F.col("at")
    known_to = F.when(remaining_versions > 0, F.col("received_at")).otherwise(
        F.col("next_known")
    )
    return (
        join_on(blocks, block_offsets, _BLOCK_KEY, nulls_equal=True)
        .select("*", F.posexplode(values).alias("at", "values"))
        .filter("at >= skipped")
        .select("*", "values.*")
        .select(
            *LINE_COLUMNS,
            (F.col("last_no") - remaining_versions).cast(INT).alias("version_no"),
            F.col("received_at").alias("known_from"),
            known_to.alias("known_to"),
        )
    )
