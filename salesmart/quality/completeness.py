"""Completeness checks for days, files or lines that are missing from the lake or loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.schema import BILL_KEY

# Line numbers are tracked in bitmask blocks, one bit per number, sized to avoid the sign bit.
BLOCK_BITS = 62


def missing_store_days(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Find each known store's maximal date ranges with no lines, within the lake's date range."""
    trading_days = lines.select("store_id", "business_date").distinct()
    # Sentinel dates just outside the range let leading and trailing gaps be detected like any other.
    sentinel_dates = F.array(
        F.date_sub(F.min("business_date"), 1), F.date_add(F.max("business_date"), 1)
    )
    known_stores = stores.select("store_id")
    store_sentinels = known_stores.withColumn(
        "fences", lines.agg(sentinel_dates).scalar()
    )
    store_days = trading_days.join(known_stores, "store_id", "left_semi").union(
        store_sentinels.select("store_id", F.explode("fences"))
    )
    previous_date = F.lag("business_date").over(
        Window.partitionBy("store_id").orderBy("business_date")
    )
    return store_days.select(
        "store_id",
        F.date_add(previous_date, 1).alias("first_missing"),
        F.date_sub("business_date", 1).alias("last_missing"),
        (F.datediff("business_date", previous_date) - 1).alias("days"),
    ).filter(F.col("days") > 0)


def store_day_anomalies(
    lines: DataFrame, weeks: int = 4, min_peers: int = 4, factor: int = 3
) -> DataFrame:
    """Flag store-days whose line count is at least ``factor`` times above or below the baseline.

    The baseline is the store's median for the same weekday over the ``weeks`` before and after.
    """
    epoch_day = F.unix_date("business_date")
    weekday_window = Window.partitionBy("store_id", F.weekday("business_date")).orderBy(
        epoch_day
    )
    preceding_counts = F.collect_list("lines").over(
        weekday_window.rangeBetween(-7 * weeks, -1)
    )
    following_counts = F.collect_list("lines").over(
        weekday_window.rangeBetween(1, 7 * weeks)
    )
    peer_count = F.size("peer_lines")
    median_low, median_high = (
        F.get("peer_lines", (n / 2).cast("int")) for n in (peer_count - 1, peer_count)
    )
    line_count = F.col("lines")
    baseline = F.col("usual_lines")
    return (
        lines.groupBy("store_id", "business_date")
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "peer_lines", F.sort_array(F.concat(preceding_counts, following_counts))
        )
        .filter(peer_count >= min_peers)
        .withColumns(
            {
                "peers": peer_count,
                "usual_lines": ((median_low + median_high) / 2).cast("decimal(20,1)"),
            }
        )
        .withColumn(
            "flag",
            F.when(line_count >= baseline * factor, "HIGH").when(
                line_count * factor <= baseline, "LOW"
            ),
        )
        .dropna(subset="flag")
        .drop("peer_lines")
    )


def incomplete_bills(lines: DataFrame) -> DataFrame:
    """Find bills whose line numbers are not consecutive from 1. Line keys must be distinct.

    Line numbers are aggregated into bitmasks to avoid sorting, regardless of bill size.
    """
    valid_line_no = F.when(F.col("line_no") >= 1, F.col("line_no"))
    block = F.floor((valid_line_no - 1) / BLOCK_BITS)
    line_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (valid_line_no - 1) % BLOCK_BITS
    )
    # A line that ends a block also emits the next block, so a gap is found even if that one is empty.
    block_ids = F.when(
        valid_line_no % BLOCK_BITS == 0, F.array(block, block + 1)
    ).otherwise(F.array(block))
    is_own_block = F.col("nth") == 0
    blocks = (
        lines.dropna(subset="bill_no")
        .select(
            *BILL_KEY,
            "business_date",
            "line_no",
            F.posexplode(block_ids).alias("nth", "block"),
        )
        .groupBy(*BILL_KEY, "block")
        .agg(
            F.min("business_date").alias("business_date"),
            F.count_if(is_own_block).alias("lines"),
            F.max(valid_line_no).alias("highest"),
            zero_if_null(F.bit_or(F.when(is_own_block, line_bit))).alias("mask"),
        )
    )

    mask = F.col("mask")
    trailing_ones = F.bit_count(mask.bitwiseAND(F.bitwise_not(mask + 1)))
    first_missing_in_block = F.when(
        trailing_ones < BLOCK_BITS, F.col("block") * BLOCK_BITS + trailing_ones + 1
    )
    numbered_count = F.sum(F.bit_count(mask))
    max_line_no = zero_if_null(F.max("highest"))
    first_missing = F.when(F.min("block") > 0, 1).otherwise(
        F.min(first_missing_in_block)
    )
    return (
        blocks.groupBy(*BILL_KEY)
        .agg(
            F.min("business_date").alias("business_date"),
            F.sum("lines").alias("lines"),
            (F.sum("lines") - numbered_count).alias("unnumbered"),
            max_line_no.alias("highest_line_no"),
            (max_line_no - numbered_count).alias("missing_lines"),
            F.when(max_line_no > numbered_count, first_missing)
            .cast("int")
            .alias("first_missing"),
        )
        .filter((F.col("missing_lines") > 0) | (F.col("unnumbered") > 0))
    )
