"""Sales by bill, keyed by store and bill number. Lines without a bill number belong to no bill."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    DISCOUNT,
    PAISA,
    RETURN,
    SALE,
    billed_amount,
    has_line_type,
    is_sale,
    round_money,
    net_amount,
    zero_if_null,
    sum_where,
    totals_by_type,
)
from salesmart.functions.calendar import month_label
from salesmart.functions.exact import to_minor_units, floor_share
from salesmart.operators.asof import join_latest_before
from salesmart.schema import AMOUNT, BILL_KEY, LINE_KEY
from salesmart.workspace import materialize

# Each bill is processed in blocks of this many line numbers.
LINES_PER_BLOCK = 4096


def bill_totals(lines: DataFrame) -> DataFrame:
    """Return one row per bill with its date, earliest timestamp, counts and amounts."""
    return (
        lines.dropna(subset="bill_no")
        .groupBy(*BILL_KEY)
        .agg(
            F.min("business_date").alias("business_date"),
            F.min("ts").alias("first_ts"),
            F.count("*").alias("lines"),
            F.count_distinct("product_code").alias("products"),
            *totals_by_type("net_amount"),
        )
    )


def aggregate_monthly_bills(lines: DataFrame) -> DataFrame:
    """Return each bill's earliest ``month``, line count (``lines``) and net ``value``."""
    return (
        lines.dropna(subset="bill_no")
        .groupBy(*BILL_KEY)
        .agg(
            month_label(F.min("business_date")).alias("month"),
            F.count("*").alias("lines"),
            round_money(F.sum(net_amount())).alias("value"),
        )
    )


def allocate_discounts(
    lines: DataFrame, block_lines: int = LINES_PER_BLOCK
) -> DataFrame:
    """Allocate each bill's discount to its sale lines in proportion to their amounts.

    Each line gets its floored cumulative share minus that of the previous line, so every
    allocation is within one paisa of its exact share and the allocations sum to the discount.

    The running total is computed within blocks of line numbers, then across blocks. Line keys must
    be unique, which bounds the block size regardless of bill length.
    """
    amount = F.col("line_amount")
    block_key = [*BILL_KEY, "block"]
    bill_lines = lines.dropna(subset="bill_no").withColumns(
        {
            "line_amount": billed_amount(),
            "block": F.floor(zero_if_null("line_no") / block_lines),
        }
    )
    is_positive_sale = has_line_type(SALE) & (amount > 0)

    bill_window = Window.partitionBy(*BILL_KEY)
    prior_blocks_window = bill_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    discounted_blocks = (
        bill_lines.groupBy(*block_key)
        .agg(
            sum_where(is_positive_sale, amount).alias("sold"),
            sum_where(has_line_type(DISCOUNT), F.abs(amount)).alias("off"),
        )
        .select(
            *block_key,
            round_money(F.sum("off").over(bill_window)).alias("bill_discount"),
            F.sum("sold").over(bill_window).alias("bill_sold"),
            zero_if_null(F.sum("sold").over(prior_blocks_window)).alias("sold_before"),
        )
        .filter(F.col("bill_discount") > 0)
    )

    def to_scaled_int(value: Column) -> Column:
        return to_minor_units(value, AMOUNT.scale)

    def prorate_discount(cumulative_sales: Column) -> Column:
        discount_paise = to_minor_units(F.col("bill_discount"), 2)
        return floor_share(
            discount_paise, cumulative_sales, to_scaled_int(F.col("bill_sold"))
        )

    block_window = (
        Window.partitionBy(*block_key)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("through")
    allocated_paise = prorate_discount(running_total) - prorate_discount(
        running_total - to_scaled_int(amount)
    )
    return (
        bill_lines.filter(is_positive_sale)
        .join(materialize(discounted_blocks), block_key)
        .withColumn(
            "through",
            to_scaled_int(F.col("sold_before"))
            + F.sum(to_scaled_int(amount)).over(block_window),
        )
        .select(
            *LINE_KEY,
            "product_code",
            "line_amount",
            "bill_discount",
            round_money(allocated_paise * PAISA).alias("allocated_discount"),
        )
    )


def match_returns(
    lines: DataFrame, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Match each return to the latest prior sale of the same product in the same store.

    ``status`` is ``NO_SALE`` if there is no sale in the ``within`` lookback period, ``OVERPAID`` if
    the refund's unit price exceeds the sale's, and ``MATCHED`` otherwise.
    """
    selected_cols = [*LINE_KEY, "product_code", "ts", "unit_price"]
    matched = join_latest_before(
        lines.filter(has_line_type(RETURN)).select(*selected_cols),
        lines.filter(is_sale()).select(*selected_cols),
        ["store_id", "product_code"],
        "ts",
        "sale",
    )
    sale = F.when(F.col("sale.ts") >= F.col("ts") - within, F.col("sale"))
    status = (
        F.when(sale.isNull(), "NO_SALE")
        .when(F.col("unit_price") > sale.unit_price, "OVERPAID")
        .otherwise("MATCHED")
    )
    sale_cols = [
        sale[name].alias(f"sale_{name}")
        for name in ("bill_no", "line_no", "ts", "unit_price")
    ]
    return matched.select(*selected_cols, *sale_cols, status.alias("status"))
