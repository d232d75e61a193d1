"""Validation rules and column profiling for loaded lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    RETURN,
    REVENUE_TYPES,
    SALE,
    billed_amount,
    has_line_type,
    zero_if_null,
    sum_where,
)
from salesmart.functions.calendar import month_label
from salesmart.schema import LINE_COLUMNS, LINE_KEY

# A sale after midnight or a till set to UTC can put the timestamp one day off the business date.
CLOCK_TOLERANCE_DAYS = 1


def build_line_rules() -> dict[str, Column]:
    """Map each rule that the revenue reports rely on to its violation condition."""
    amount = billed_amount()
    clock_drift = F.abs(F.datediff(F.col("ts").cast("date"), "business_date"))
    return {
        "missing_key": F.col("bill_no").isNull() | F.col("line_no").isNull(),
        "unknown_type": F.col("line_type").isNull() | ~has_line_type(*REVENUE_TYPES),
        "missing_amount": amount.isNull(),
        "positive_return": has_line_type(RETURN) & (amount > 0),
        "nonpositive_sale": has_line_type(SALE) & (amount <= 0),
        "missing_time": F.col("ts").isNull(),
        "clock_off": clock_drift > CLOCK_TOLERANCE_DAYS,
    }


def rule_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated rule."""
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in build_line_rules().items())
    )
    return lines.select(
        *LINE_KEY,
        F.explode(violated_rules).alias("rule"),
        "business_date",
        "source_file",
    ).dropna(subset="rule")


def column_profile(
    lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Compute row, null and distinct counts and the top value's frequency per month and column.

    Grouping sets count the values of all columns in a single scan while preserving their types.
    """
    month = F.col("month")
    grouping_flags = [F.grouping(name) == 0 for name in columns]
    value_counts = (
        lines.withColumn("month", F.trunc("business_date", "month"))
        .groupingSets([[month, F.col(name)] for name in columns], month, *columns)
        .agg(
            F.coalesce(*map(F.when, grouping_flags, columns)).alias("column_name"),
            F.greatest(F.lit(False), *map(F.isnotnull, columns)).alias("present"),
            F.count("*").alias("rows"),
        )
    )
    is_not_null = F.col("present")
    row_count = F.col("rows")
    return (
        value_counts.groupBy("month", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(~is_not_null, row_count).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            zero_if_null(F.max(F.when(is_not_null, row_count))).alias("top_count"),
        )
        .withColumn("month", month_label(month))
    )
