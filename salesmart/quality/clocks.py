"""Detect stores whose till clocks are offset from the rest, e.g. set to UTC instead of local time."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_label
from salesmart.schema import BILL_KEY

MINUTES_PER_DAY = 24 * 60
RADIANS_PER_MINUTE = 2 * math.pi / MINUTES_PER_DAY


def clock_offsets(
    lines: DataFrame, least_minutes: int = 180, least_bills: int = 30
) -> DataFrame:
    """Compute the offset of each store's mean billing time from the median store's, per month.

    A store is flagged as ``shifted`` if its absolute offset is at least ``least_minutes`` and it has
    at least ``least_bills`` bills. Uses a circular mean, so a trading day may span midnight.
    """
    angle = (F.hour("opened") * 60 + F.minute("opened")) * RADIANS_PER_MINUTE
    store_vectors = (
        lines.dropna(subset=["bill_no", "ts"])
        .groupBy(*BILL_KEY)
        .agg(
            month_label(F.min("business_date")).alias("month"),
            F.min("ts").alias("opened"),
        )
        .groupBy("month", "store_id")
        .agg(
            F.count("*").alias("bills"),
            F.sum(F.sin(angle)).alias("y"),
            F.sum(F.cos(angle)).alias("x"),
        )
    )
    # Shifted stores bias the chain-wide mean, so use it only as a reference point for the median.
    month_window = Window.partitionBy("month")
    mean_angle = F.atan2(F.sum("y").over(month_window), F.sum("x").over(month_window))
    offset_from_mean = _wrap_minute_offset(
        (F.atan2("y", "x") - mean_angle) / RADIANS_PER_MINUTE
    )
    offset_from_median = _wrap_minute_offset(
        F.col("from_mean") - F.median("from_mean").over(month_window)
    )
    is_shifted = (F.abs("offset_minutes") >= least_minutes) & (
        F.col("bills") >= least_bills
    )
    return (
        store_vectors.withColumn("from_mean", offset_from_mean)
        .withColumn("offset_minutes", F.round(offset_from_median).cast("int"))
        .select(
            "month", "store_id", "bills", "offset_minutes", is_shifted.alias("shifted")
        )
    )


def _wrap_minute_offset(minutes: Column) -> Column:
    return (
        F.pmod(minutes + MINUTES_PER_DAY / 2, F.lit(MINUTES_PER_DAY))
        - MINUTES_PER_DAY / 2
    )
