"""Arithmetic on monetary amounts.

Extracts store amounts as doubles, so sums depend on the order of addition. When a total drives a decision,
such as debt settlement or ranking, amounts are converted to integer cents first. Sums of cents are exact
up to 9e16 currency units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts of this magnitude or greater are treated as data errors.
AMOUNT_LIMIT = 1e13


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Return null if NaN, infinite or too large.

    Almost all amounts are already a whole number of cents. Only the rest use the slower decimal cast,
    which rounds 1.005 to 101 cents even though its double representation is slightly below 1.005.
    """
    amount = _column(amount)
    rounded_cents = F.rint(amount * 100)
    decimal_cents = (amount.cast("decimal(18,2)") * 100).cast("long")
    cents = F.when(rounded_cents / 100 == amount, rounded_cents.cast("long")).otherwise(
        decimal_cents
    )
    return F.when(F.abs(amount) < AMOUNT_LIMIT, cents)


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to currency units."""
    return _column(cents) / 100


def or_zero(number: Column | str) -> Column:
    """Replace null with zero. Unlike `fillna`, this preserves NaN."""
    return F.coalesce(_column(number), F.lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return or_zero(F.sum(number))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null if the denominator is null or zero."""
    return F.try_divide(numerator, denominator)


def outstanding_balance(owed: Column | str, paid: Column | str) -> Column:
    """Return `owed` minus `paid`, treating nulls as zero. Overpayment results in a negative balance."""
    return or_zero(owed) - or_zero(paid)


def clamp(number: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a number to an inclusive range. Null becomes `lower_bound`."""
    return F.least(F.greatest(number, F.lit(lower_bound)), F.lit(upper_bound))


def is_finite(number: Column | str) -> Column:
    """Check whether a double is neither NaN nor infinite."""
    return F.abs(_column(number)) < float("inf")
