"""Exact rounding, plus price validation and formatting for landing files."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, nullif, replace, when
from pyspark.sql.types import DecimalType

_PRICE_PATTERN = (
    r"\A(?: *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *|NaN|Inf|-Inf)\z"
)


def widen_integer(value: Column) -> Column:
    """Cast an integer to ``decimal(20,0)`` so that sums and products can exceed 64 bits."""
    return value.cast("decimal(20,0)")


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide an integer by a positive integer with HALF_UP rounding; null on division by zero.

    Decimal division already rounds, so rounding its result can cause double-rounding errors.
    Integer division rounds exactly once, with ties going away from zero.
    """
    scale_factor = 10**result_type.scale
    dividend = numerator.cast("decimal(32,0)")
    divisor = nullif(denominator.cast("decimal(32,0)"), lit(0))
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    quotient = call_function(
        "div", dividend * (2 * scale_factor) + rounding_offset, divisor * 2
    )
    return (widen_integer(quotient) / scale_factor).cast(result_type)


def is_price_string(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, ``NaN``, ``Inf`` or ``-Inf``.

    A cast alone would be too lenient: it also accepts ``1f``, ``0x1p3`` and ``infinity``.
    """
    return text.rlike(_PRICE_PATTERN)


def format_price(price: Column) -> Column:
    """Format a price to two decimal places with HALF_UP rounding, preserving NaN and infinities."""
    return coalesce(
        price.try_cast("decimal(38,2)").cast("string"),
        replace(price.cast("string"), lit("Infinity"), lit("Inf")),
    )
