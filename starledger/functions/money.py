"""Exact money arithmetic.

Source prices are doubles with two decimal places. Floating-point sums depend on row order, so
amounts are converted to whole cents, summed exactly, and converted to a decimal amount at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY, CENTS = "decimal(28,2)", "decimal(28,0)"

# Below this limit, a double has enough precision for price * 100 to round to the correct cent.
MAX_ROUNDED_PRICE = 1e13


def value_in_cents(quantity: Column, price: Column) -> Column:
    """Return quantity times price in cents, as a decimal wide enough to sum without overflow."""
    # Casting double to decimal is slow, so only do it for prices too large to round accurately.
    rounded_cents = F.rint(price * 100).cast("long").cast(CENTS)
    decimal_cents = (price.cast(MONEY) * 100).cast(CENTS)
    cents = F.when(F.abs(price) < MAX_ROUNDED_PRICE, rounded_cents).otherwise(
        decimal_cents
    )
    return quantity.cast("decimal(19,0)") * cents


def money(cents: Column) -> Column:
    """Convert whole cents to a two-decimal amount; null, such as an empty sum, becomes 0."""
    whole_cents = F.coalesce(cents, F.lit(0)).cast(CENTS)
    return (whole_cents * F.lit(Decimal("0.01"))).cast(MONEY)
