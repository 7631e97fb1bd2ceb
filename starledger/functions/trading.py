"""Common trade expressions over the trade_type, quantity and price columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.money import money, value_in_cents


def is_buy() -> Column:
    """Match trades whose type is exactly ``BUY``."""
    return F.col("trade_type") == "BUY"


def is_sell() -> Column:
    """Match trades whose type is exactly ``SELL``."""
    return F.col("trade_type") == "SELL"


def changes_position() -> Column:
    """Match trades that change a position: buys and sells with a positive quantity."""
    return (is_buy() | is_sell()) & (F.col("quantity") > 0)


def has_value() -> Column:
    """Match trades that can be valued: quantity and price are both positive."""
    return (F.col("quantity") > 0) & (F.col("price") > 0)


def signed_quantity() -> Column:
    """Return the position change: positive for a buy, negative for a sell."""
    quantity = F.col("quantity").cast("long")
    return F.when(is_buy(), quantity).when(is_sell(), -quantity)


def gross_amount() -> Column:
    """Multiply quantity by price, unrounded and with the same sign for buys and sells."""
    return F.col("quantity") * F.col("price")


def trade_cents() -> Column:
    """Return the trade value in whole cents."""
    return value_in_cents(F.col("quantity"), F.col("price"))


def gross_value() -> Column:
    """Sum trade values exactly, returning 0 if all are null."""
    return money(F.sum(trade_cents()))
