"""Column expressions for sales line amounts.

Amounts are exact decimals. Reports sum them first and round once, with :func:`round_money`.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MONEY, TOTAL, UNITS

# Line types that contribute to revenue.
SALE = "SALE"
RETURN = "RETURN"
DISCOUNT = "DISCOUNT"
REVENUE_TYPES = (SALE, RETURN, DISCOUNT)

PAISA = Decimal("0.01")


def has_line_type(*line_types: str) -> Column:
    """Match lines of the given types, ignoring the column's case but not its whitespace."""
    return F.upper("line_type").isin(*line_types)


def is_sale() -> Column:
    """Match sale lines with a non-null product code and a positive quantity."""
    return has_line_type(SALE) & F.col("product_code").isNotNull() & (F.col("qty") > 0)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def billed_amount() -> Column:
    """Return quantity times billed price, keeping the stored signs regardless of line type."""
    return F.col("qty") * F.col("unit_price")


def signed_amount() -> Column:
    """Return the line's net revenue, or null if a revenue line has no quantity or price.

    Tills send returns as negative amounts, but discounts can have either sign.
    """
    billed = billed_amount()
    return (
        F.when(has_line_type(SALE, RETURN), billed)
        .when(has_line_type(DISCOUNT), -F.abs(billed))
        .otherwise(0)
    )


def net_amount() -> Column:
    """Return :func:`signed_amount` with nulls replaced by zero."""
    return zero_if_null(signed_amount())


def round_money(amount: Column | str) -> Column:
    """Round to two decimal places (the nearest paisa), with ties away from zero."""
    return F.round(amount, 2).cast(MONEY)


def sum_where(condition: Column, value: Column) -> Column:
    """Return the unrounded sum of ``value`` where ``condition`` holds, or zero if no rows match."""
    return zero_if_null(F.sum(F.when(condition, value)))


def units(quantity: Column | str) -> Column:
    """Cast a summed quantity to its reporting type, treating null as zero."""
    return zero_if_null(quantity).cast(UNITS)


def totals_by_type(net_alias: str) -> list[Column]:
    """Build aggregates for the sale, return and discount amounts and their net total."""
    unrounded_totals = {
        f"{line_type.lower()}_amount": sum_where(
            has_line_type(line_type), signed_amount()
        )
        for line_type in REVENUE_TYPES
    }
    sales, returns, discounts = (
        total.cast(TOTAL) for total in unrounded_totals.values()
    )
    unrounded_totals[net_alias] = sales + returns + discounts
    return [round_money(total).alias(name) for name, total in unrounded_totals.items()]
