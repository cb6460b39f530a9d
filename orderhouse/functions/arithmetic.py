"""Exact arithmetic for prices, quantities and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.schema import DECIMAL

CENT = Decimal("0.01")


def revenue() -> Column:
    """Return a line item's price after discount."""
    return F.expr("l_extendedprice * (1 - l_discount)")


def charge() -> Column:
    """Return a line item's price after discount and tax."""
    return revenue() * (1 + F.col("l_tax"))


def exact_sum(value: Column | str, scale: int) -> Column:
    """Sum and cast to maximum decimal precision, so the result type is independent of the input."""
    return F.sum(value).cast(f"decimal(38,{scale})")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that `/` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two exact totals as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share(value: Column, condition: Column) -> Column:
    """Return the fraction of the sum of `value` contributed by rows matching `condition`."""
    return ratio(sum_or_zero(F.when(condition, value)), F.sum(value))


def mean(value: Column | str) -> Column:
    """Return the unrounded mean. Spark's `avg` only adds four digits of scale to decimals."""
    return ratio(F.sum(value), F.count(value))


def mean_to_cents(value: Column | str) -> Column:
    """Round the exact mean once to cents, half away from zero, using integer arithmetic."""
    total_cents = F.sum(value) * 100
    count = F.nullif(F.count(value), F.lit(0))
    rounding_offset = F.when(total_cents < 0, -count).otherwise(count)
    return from_cents(integer_divide(2 * total_cents + rounding_offset, 2 * count))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return (cents.cast("decimal(15,0)") * F.lit(CENT)).cast(DECIMAL)


def truncate_to_cents(amount: Column) -> Column:
    """Truncate toward zero to two decimal places."""
    return F.when(amount < 0, F.ceil(amount, 2)).otherwise(F.floor(amount, 2))
