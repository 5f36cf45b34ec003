"""Monetary aggregations that are independent of row order.

Amounts are summed in cents. A double represents integers exactly up to 2**53, so partial sums
can be shuffled, stored and merged in any order and still give the same total, at the speed of a
plain `sum` and without the overflow errors of a decimal type.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Very large amounts have no fractional cents to preserve, and must not overflow when scaled.
CENTS_SQL = "if(abs(amount) < 1e12, rint(amount * 1e6) / 1e4, rint(amount * 100))"
TOTAL_SQL = f"round(sum({CENTS_SQL})) / 100"


def is_finite() -> Column:
    """Check that `amount` is neither infinite nor NaN, which Spark orders above infinity."""
    return (F.col("amount") > -math.inf) & (F.col("amount") < math.inf)


def amount_in_cents() -> Column:
    """Convert `amount` to cents, removing floating-point noise but keeping fractional cents."""
    return F.expr(CENTS_SQL)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount with two decimals, rounding half away from zero."""
    return F.round(cents) / 100


def sum_cents(where: Column | None = None) -> Column:
    """Sum `amount` in cents for further aggregation, optionally only over rows matching `where`."""
    return F.sum(
        amount_in_cents()
        if where is None
        else F.when(where, amount_in_cents()).otherwise(0.0)
    )


def total(where: Column | None = None) -> Column:
    """Return `sum_cents` as a final amount with two decimals."""
    return from_cents(sum_cents(where))
