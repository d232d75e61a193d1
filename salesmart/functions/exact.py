"""Exact arithmetic on integer-valued decimals.

Spark's decimal division has limited scale, which can change the result of later rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def to_minor_units(value: Column, scale: int) -> Column:
    """Convert a decimal with the given ``scale`` to integer minor units."""
    return (value * F.lit(10**scale)).cast(INTEGER_DECIMAL_TYPE)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative numbers, rounding down."""
    return ((dividend - dividend % divisor) / divisor).cast(INTEGER_DECIMAL_TYPE)


def round_divide(dividend: Column, divisor: Column) -> Column:
    """Divide a signed number by a positive divisor, rounding ties away from zero."""
    magnitude = floor_divide(F.abs(dividend) * 2 + divisor, divisor * 2)
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def floor_share(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``floor(amount * weight / total_weight)`` for ``0 <= weight <= total_weight``.

    Falls back to long division when the product could overflow decimal precision.
    """

    def long_division_step(acc: Column, digit: Column) -> Column:
        dividend = acc.rest * 10 + digit.cast("int") * weight
        quotient = acc.quotient * 10 + floor_divide(dividend, total_weight)
        return F.struct(
            quotient.alias("quotient"), (dividend % total_weight).alias("rest")
        )

    initial_state = F.struct(F.lit(0), F.lit(0)).cast(
        f"struct<quotient: {INTEGER_DECIMAL_TYPE}, rest: {INTEGER_DECIMAL_TYPE}>"
    )
    fallback = F.aggregate(
        F.split(amount.cast("string"), ""), initial_state, long_division_step
    ).quotient
    fits_precision = amount.cast("double") * weight.cast("double") < 1e37
    return F.when(
        fits_precision, floor_divide(amount * weight, total_weight)
    ).otherwise(fallback)
