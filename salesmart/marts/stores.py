"""Sales by store and time. Window functions run on daily or monthly totals, never on raw lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    round_money,
    net_amount,
    zero_if_null,
    totals_by_type,
)
from salesmart.functions.calendar import month_label
from salesmart.schema import BILL_KEY


def aggregate_daily_store_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``bills`` and unrounded ``net`` for each store and day with data."""
    return lines.groupBy("store_id", "business_date").agg(
        F.count("*").alias("lines"),
        F.count_distinct("bill_no").alias("bills"),
        F.sum(net_amount()).alias("net"),
    )


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per store, with rolling 7-day and month-to-date revenue."""
    store_window = Window.partitionBy("store_id").orderBy("business_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("business_date").over(store_window), 1), "business_date"
    )

    def zero_if_idle(col_name: str) -> Column:
        return zero_if_null(F.when(F.col("idle_days") == 0, F.col(col_name))).alias(
            col_name
        )

    daily_sales = (
        aggregate_daily_store_sales(lines)
        .withColumn("days", F.sequence("business_date", fill_end_date))
        .select(
            "store_id",
            "lines",
            "bills",
            "net",
            F.posexplode("days").alias("idle_days", "business_date"),
        )
        .select(
            "store_id", "business_date", *map(zero_if_idle, ("lines", "bills", "net"))
        )
    )
    month_window = Window.partitionBy(
        "store_id", F.trunc("business_date", "month")
    ).orderBy("business_date")
    return daily_sales.withColumns(
        {
            "net_revenue": round_money("net"),
            "revenue_7d": round_money(
                F.sum("net").over(store_window.rowsBetween(-6, 0))
            ),
            "month_to_date": round_money(F.sum("net").over(month_window)),
        }
    ).drop("net")


def monthly_scorecard(lines: DataFrame) -> DataFrame:
    """Return monthly store revenue by line type, with rank and month-over-month change."""
    monthly_totals = lines.groupBy(
        F.trunc("business_date", "month").alias("month"), "store_id"
    ).agg(
        F.count_distinct("bill_no").alias("bills"),
        *totals_by_type("net_revenue"),
    )
    store_window = Window.partitionBy("store_id").orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(store_window), 1) == F.col(
        "month"
    )
    revenue_change = F.col("net_revenue") - F.lag("net_revenue").over(store_window)
    return monthly_totals.withColumns(
        {
            "revenue_rank": F.rank().over(
                Window.partitionBy("month").orderBy(F.desc("net_revenue"))
            ),
            "revenue_change": round_money(F.when(is_consecutive_month, revenue_change)),
        }
    ).withColumn("month", month_label("month"))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate bills, lines and revenue by store and bill start weekday (Monday = 1) and hour."""
    bills = (
        lines.dropna(subset="bill_no")
        .groupBy(*BILL_KEY)
        .agg(
            F.min("ts").alias("opened"),
            F.count("*").alias("lines"),
            F.sum(net_amount()).alias("net"),
        )
        .dropna(subset="opened")
    )
    weekday = F.weekday(F.col("opened").cast("date")) + 1
    return bills.groupBy(
        "store_id", weekday.alias("weekday"), F.hour("opened").alias("hour")
    ).agg(
        F.count("*").alias("bills"),
        F.sum("lines").alias("lines"),
        round_money(F.sum("net")).alias("net_revenue"),
    )
