"""Reconciliation of monthly net revenue with the amounts reported by finance."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import round_money, signed_amount
from salesmart.functions.calendar import month_label
from salesmart.operators.ordering import nulls_last
from salesmart.workspace import checkpoint

log = logging.getLogger(__name__)

MATCH = "MATCH"
MISMATCH = "MISMATCH"
# Amounts match if they differ by less than one paisa.
TOLERANCE = Decimal("0.01")


def monthly_net_revenue(lines: DataFrame) -> DataFrame:
    """Return unrounded ``net_revenue`` per ``month``, null if all the month's amounts are null."""
    month_start = F.trunc("business_date", "month").alias("month")
    monthly_revenue = lines.groupBy(month_start).agg(
        F.sum(signed_amount()).alias("net_revenue")
    )
    return monthly_revenue.withColumn("month", month_label("month"))


def reconcile(
    monthly_revenue: DataFrame, finance: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare each finance sheet row with calculated revenue, ordered by month.

    Months missing from the sheet are excluded. ``monthly_revenue`` has the columns returned by
    :func:`monthly_net_revenue`; any extra columns are passed through.
    """
    difference = F.col("calculated_revenue") - F.col("finance_revenue")
    return (
        finance.join(monthly_revenue, "month", "left")
        .withColumns(
            {
                "finance_revenue": round_money("revenue_inr"),
                "calculated_revenue": round_money("net_revenue"),
            }
        )
        .select(
            "month",
            "finance_revenue",
            "calculated_revenue",
            round_money(difference).alias("difference"),
            F.when(F.abs(difference) < tolerance, MATCH)
            .otherwise(MISMATCH)
            .alias("status"),
            *monthly_revenue.drop("month", "net_revenue").columns,
        )
        .orderBy(*nulls_last("month"))
    )


def summarize_reconciliation(report: DataFrame) -> DataFrame:
    """Return one row with the ``months_checked``, ``matches`` and ``mismatches`` counts."""
    return report.agg(
        F.count("*").alias("months_checked"),
        F.count_if(F.col("status") == MATCH).alias("matches"),
        F.count_if(F.col("status") == MISMATCH).alias("mismatches"),
    )


def reconcile_lines(lines: DataFrame, finance: DataFrame) -> DataFrame:
    """Reconcile sales lines with the finance sheet and log the summary. Scans ``lines`` once."""
    report = checkpoint(reconcile(monthly_net_revenue(lines), finance))
    log.info("reconciled: %s", summarize_reconciliation(report).first().asDict())
    return report
