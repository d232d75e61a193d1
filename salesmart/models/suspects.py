"""Score bills for till fraud and keying errors by the amount at risk.

Each signal is an amount in rupees, scored on a log10 scale against the bill's baseline: 1 at ten
times the baseline, 2 at a hundred times. The baseline is a fixed share of the bill's own sales plus
a typical line amount. The result therefore depends on the size of the amount, not on the number of
other bills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    DISCOUNT,
    RETURN,
    SALE,
    billed_amount,
    has_line_type,
    round_money,
    net_amount,
    zero_if_null,
    sum_where,
)
from salesmart.operators.grouping import aggregate_groups, task_sized_splits
from salesmart.operators.intervals import join_point_in_time
from salesmart.operators.screens import join_with_bloom_filter
from salesmart.pricing.lookups import build_list_price_spans
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize

VOID = "VOID"
CLEAN, FAULTS = "CLEAN", ("FRAUD", "MISKEYED")

# The share of a bill's sales considered normal for each signal. Returns and discounts are routine,
# whereas a price that is off by a digit is always an error.
BASELINE_SHARES = {
    "refunded": 0.1,
    "voided": 0.05,
    "discounted": 0.02,
    "undercharged": 0.005,
    "overcharged": 0.005,
    "refunded_above_list": 0.005,
}
# A price above or below the list price by this factor is treated as off by at least one digit.
MISKEY_FACTOR = 8
# Minimum amount, in rupees, that justifies an audit.
MIN_AMOUNT_AT_RISK = 10
REASON_SCORE_THRESHOLD = 1.0
SUSPECT_SCORE_THRESHOLD = 1.5
SCORE_BAND_WIDTH = 0.25


def build_risk_signals() -> dict[str, Column]:
    """Return per-bill aggregate expressions for the amount at risk, in rupees, for each signal."""
    abs_amount = F.abs(billed_amount())
    above_list = _amount_above_list_price()
    return {
        "refunded": sum_where(has_line_type(RETURN), abs_amount),
        "voided": sum_where(has_line_type(VOID), abs_amount),
        "discounted": sum_where(has_line_type(DISCOUNT), abs_amount),
        "undercharged": sum_where(has_line_type(SALE) & (above_list < 0), -above_list),
        "overcharged": sum_where(has_line_type(SALE) & (above_list > 0), above_list),
        "refunded_above_list": sum_where(
            has_line_type(RETURN) & (above_list > 0), above_list
        ),
    }


def score_bills(
    lines: DataFrame,
    products: DataFrame,
    revisions: DataFrame,
    suspect_score: float = SUSPECT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return every bill with its risk signals, combined ``score`` and ``reasons``.

    ``miskeyed`` is the amount at risk from prices that are off by at least ``MISKEY_FACTOR``. A
    bill is flagged as ``suspect`` if its score reaches ``suspect_score``. A miskeyed bill gets at
    least that score regardless of the bill's size.
    """
    price = F.abs("unit_price")
    list_price = F.col("list_price")
    is_price_outlier = F.greatest(price, list_price) >= MISKEY_FACTOR * F.least(
        price, list_price
    )
    is_miskeyed = (
        has_line_type(SALE, RETURN) & (price > 0) & (list_price > 0) & is_price_outlier
    )
    aggregates = [
        F.min("business_date").alias("business_date"),
        F.count("*").alias("lines"),
        round_money(F.sum(net_amount())).alias("net_amount"),
        round_money(
            sum_where(has_line_type(SALE), F.abs("qty") * F.least(price, list_price))
        ).alias("sold"),
        *(
            round_money(amount).alias(name)
            for name, amount in build_risk_signals().items()
        ),
        round_money(sum_where(is_miskeyed, F.abs(_amount_above_list_price()))).alias(
            "miskeyed"
        ),
    ]
    billed_lines = lines.dropna(subset="bill_no").drop("ts", "source_file")
    with task_sized_splits(lines.sparkSession):
        priced_lines = join_point_in_time(
            billed_lines,
            build_list_price_spans(products, revisions),
            "product_code",
            how="left",
        )
        bills = materialize(
            aggregate_groups(priced_lines, BILL_KEY, *aggregates, sized_by=billed_lines)
        )
    # Use the geometric mean, which is robust to a few very large bills.
    sales_per_line = F.col("sold").cast("double") / F.col("lines")
    typical_line_amount = bills.agg(
        F.round(F.exp(F.avg(F.log(sales_per_line))), 2)
    ).scalar()
    smoothed_sales = F.greatest(
        F.col("sold").cast("double") + zero_if_null(typical_line_amount),
        F.lit(MIN_AMOUNT_AT_RISK),
    )

    baseline_ratios = {
        name: F.when(
            F.col(name) >= MIN_AMOUNT_AT_RISK, F.col(name) / (share * smoothed_sales)
        ).otherwise(0)
        for name, share in BASELINE_SHARES.items()
    }
    miskey_score = F.when(F.col("miskeyed") >= MIN_AMOUNT_AT_RISK, suspect_score)
    score = F.greatest(
        F.round(F.log10(1 + sum(baseline_ratios.values())), 6), miskey_score
    )
    reasons = [
        F.when(ratio >= 10**REASON_SCORE_THRESHOLD, name)
        for name, ratio in baseline_ratios.items()
    ]
    reasons_text = F.nullif(F.concat_ws(",", *reasons), F.lit(""))
    return bills.select(
        "*",
        score.alias("score"),
        (score >= suspect_score).alias("suspect"),
        F.coalesce(reasons_text, F.when(miskey_score > 0, "miskeyed"), F.lit("")).alias(
            "reasons"
        ),
    )


def summarize_audits_by_score(scored_bills: DataFrame, audits: DataFrame) -> DataFrame:
    """Return the ``bills``, ``audited`` and ``faulty`` counts for each score band.

    A bill is faulty if a majority of its conclusive audits found a fault.
    """
    finding = F.upper(F.trim("finding"))
    audit_outcomes = (
        audits.distinct()
        .filter(finding.isin(CLEAN, *FAULTS))
        .groupBy(*BILL_KEY)
        .agg((F.avg(finding.isin(*FAULTS).cast("int")) > 0.5).alias("faulty"))
    )
    return (
        join_with_bloom_filter(
            scored_bills, audit_outcomes.dropna(subset=BILL_KEY), BILL_KEY, "left"
        )
        .groupBy(
            (F.floor(F.col("score") / SCORE_BAND_WIDTH) * SCORE_BAND_WIDTH).alias(
                "score_from"
            )
        )
        .agg(
            F.count("*").alias("bills"),
            F.count("faulty").alias("audited"),
            F.count_if("faulty").alias("faulty"),
        )
        .orderBy("score_from")
    )


def _amount_above_list_price() -> Column:
    return F.abs("qty") * (F.col("unit_price") - F.col("list_price"))
