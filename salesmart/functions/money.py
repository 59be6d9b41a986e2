"""Exact monetary arithmetic and compact currency formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    floor,
    format_string,
    lit,
    raise_error,
    rint,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column

# Label scales in ascending order: (unit, decimal places, suffix).
_LABEL_SCALES = ((1_000, 0, "K"), (1_000_000, 1, "M"), (1_000_000_000, 1, "B"))


def cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents, rounding half away from zero, for exact, order-independent sums.

    Decimal rounding is slow, so it is used only near a half cent, where it affects the result.
    NaN and infinity return null, and an amount that overflows 64-bit cents raises an error.
    """
    amount = as_column(amount)
    nearest = rint(amount * 100)
    fast_path = F.abs(amount * 100 - nearest) < 0.25
    rounded = when(fast_path, nearest).otherwise(rint(F.round(amount, 2) * 100))
    return _raise_on_overflow(amount, 2.0**63 / 100, rounded.cast("long"))


def as_decimal(amount: ColumnOrName) -> Column:
    """Cast to a decimal with scale 14 for exact, order-independent sums.

    NaN and infinity return null, and an amount with 25 or more integer digits raises an error.
    """
    amount = as_column(amount)
    return _raise_on_overflow(amount, 1e24, amount.cast("decimal(38,14)"))


def _raise_on_overflow(amount: Column, limit: float, converted: Column) -> Column:
    """Fail the job if a finite amount overflows, so it is not silently dropped from a sum."""
    message = format_string("The amount %s is too large to be summed exactly.", amount)
    magnitude = F.abs(amount)
    return when(magnitude < limit, converted).when(
        magnitude < math.inf, raise_error(message)
    )


def divide_and_round(total: Column, divisor: Column | int = 1) -> Column:
    """Divide a decimal total by a positive count, rounding half away from zero to two places.

    Uses integer division to avoid double-rounding errors.
    """
    divisor = lit(divisor).cast("decimal(30,0)")
    numerator = floor(F.abs(total) * 200).cast("decimal(37,0)") + divisor
    hundredths = ((numerator - numerator % (divisor * 2)) / (divisor * 2)).cast(
        "double"
    )
    return when(
        divisor > 0, when(total < 0, 0 - hundredths).otherwise(hundredths) / 100
    )


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount compactly, such as $7, $56K, $3.4M or $1.2B, rounding half to even."""
    # Eight decimal places preserve real fractional cents but drop floating-point summation error.
    exact = as_column(amount).try_cast("decimal(37,8)")
    formatted = bround(exact, 0).cast("string")
    for unit, decimals, suffix in _LABEL_SCALES:
        rounded = bround(exact, decimals - round(math.log10(unit)))
        scaled = concat(bround(rounded / unit, decimals).cast("string"), lit(suffix))
        formatted = when(F.abs(exact) >= unit, scaled).otherwise(formatted)
    return concat(lit("$"), formatted)
