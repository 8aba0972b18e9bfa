"""Deterministic money arithmetic that does not depend on row order.

Input amounts are doubles with two decimal places. They are summed as whole cents in a double,
which is exact up to 2**53 and, unlike a long or a decimal, cannot overflow and fail the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, as a double."""
    return F.rint((F.col(amount) if isinstance(amount, str) else amount) * 100)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount with two decimal places, rounding half away from zero."""
    return F.round(cents) / 100


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, or return null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def unrounded_cents_sum(amount: str) -> Column:
    """Sum amounts that may have more than two decimal places, returning the total in cents.

    Fractional cents are summed separately as whole millionths to keep the result order-independent.
    """
    microcents = F.rint((F.col(amount) * 100 - to_cents(amount)) * 1e6)
    return F.sum(to_cents(amount)) + F.sum(microcents) / 1e6
