"""Cost basis of sold and remaining units, using FIFO or pooled average cost.

Both methods are usually written as a loop over each holding's trades, which forces a high-volume
holding into a single task. Here they use running sums and maxima, which can be parallelized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_from_epoch_micros
from starledger.functions.money import money, value_in_cents
from starledger.functions.nulls import nulls_last, sum_or_zero
from starledger.functions.trading import gross_amount, is_buy, is_sell, signed_quantity
from starledger.operators.ordered import SplitWindow
from starledger.portfolio.positions import HOLDING_KEYS, filter_priced_movements
from starledger.sources.raw import read_source


def compute_fifo_gains(trades: DataFrame) -> DataFrame:
    """Compute realised gains per holding and year, matching sales to purchases in FIFO order.

    A holding's units are numbered in purchase order, so each purchase adds a range of numbers and
    each sale consumes one. With ranges sorted by start, each overlap between a sale and a purchase
    is found on the later of the two rows, which avoids a range join.
    """
    return _build_holding_window().apply(
        filter_priced_movements(trades), _compute_yearly_gains
    )


def compute_pooled_costs(trades: DataFrame) -> DataFrame:
    """Compute each holding's final pooled cost, using floating-point arithmetic.

    A sale scales the cost of all earlier purchases by the fraction of units retained. A purchase's
    remaining cost is therefore its original cost times the fractions of all later sales, computed
    as a running sum of logarithms in reverse trade order.
    """
    return _build_holding_window().apply(
        filter_priced_movements(trades), _compute_final_pools
    )


def fifo_realised_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report FIFO realised gains per account, security and year.

    Oversold units are reported as unmatched and are never matched to later purchases.
    """
    return compute_fifo_gains(read_source(spark, source_dir, "trades"))


def average_cost_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each holding's remaining units and book cost under the average cost method."""
    return compute_pooled_costs(read_source(spark, source_dir, "trades"))


def _build_holding_window() -> SplitWindow:
    """Build a per-holding window ordered by timestamp, with BUY before SELL on ties."""
    time_and_side = [F.col("trade_timestamp"), F.col("trade_type")]
    tiebreakers = [*nulls_last("trade_id"), F.col("price"), F.col("quantity")]
    return SplitWindow(HOLDING_KEYS, time_and_side + tiebreakers)


def _add_running_totals(movements: DataFrame) -> DataFrame:
    """Add per-holding running totals to each movement, flooring the position at zero.

    The ``bought``, ``disposed`` and ``held`` unit totals include the current row. ``matched`` is
    the quantity of a sale that is covered by units held.
    """
    window = _build_holding_window()
    ledger = window.running_sum(
        movements,
        bought=F.when(is_buy(), F.col("quantity")).otherwise(0),
        net=signed_quantity(),
    )
    # Cumulative oversold units equal the running maximum of total sales minus total purchases.
    net_before = F.col("net") - signed_quantity()
    ledger = window.running_max(ledger, uncovered_before=-net_before)
    held_before = net_before + F.col("uncovered_before")
    held = F.greatest(held_before + signed_quantity(), F.lit(0))
    return ledger.withColumns(
        {
            "held": held,
            "disposed": F.col("bought") - held,
            "matched": F.when(is_sell(), held_before - held),
        }
    ).drop("net", "uncovered_before")


def _compute_yearly_gains(movements: DataFrame) -> DataFrame:
    quantity = F.col("quantity")
    matched = F.col("matched")
    year = F.col("year")
    start = F.when(is_buy(), F.col("bought") - quantity).otherwise(
        F.col("disposed") - matched
    )
    unit_ranges = _add_running_totals(movements).withColumns(
        {
            "start": start,
            "year": F.year(date_from_epoch_micros(F.col("trade_timestamp"))),
        }
    )
    start_window = SplitWindow(HOLDING_KEYS, [F.col("start"), F.col("trade_type")])
    unit_ranges = start_window.running_max(
        start_window.adopt(unit_ranges),
        purchase=F.when(is_buy(), F.struct("bought", "price")),
        sale_end=F.when(is_sell(), F.col("disposed")),
        sale_year=F.when(is_sell(), year),
    )
    sale_end = F.when(is_sell(), F.col("disposed")).otherwise(F.col("sale_end"))
    overlap = F.least("purchase.bought", sale_end) - F.col("start")
    proceeds = F.sum(value_in_cents(matched, F.col("price")))
    cost = sum_or_zero(value_in_cents(overlap, F.col("purchase.price")))
    return (
        unit_ranges.filter(is_sell() | (F.col("start") < F.col("sale_end")))
        .groupBy(
            *HOLDING_KEYS,
            F.when(is_sell(), year).otherwise(F.col("sale_year")).alias("year")
        )
        .agg(
            F.sum(matched).alias("matched_units"),
            F.sum(quantity - matched).alias("unmatched_units"),
            money(proceeds).alias("proceeds"),
            money(cost).alias("cost"),
            money(proceeds - cost).alias("gain"),
        )
    )


def _compute_final_pools(movements: DataFrame) -> DataFrame:
    held, matched = F.col("held"), F.col("matched")
    log_factor = (
        F.when(is_buy() | (matched == 0), 0.0)
        .when(held == 0, float("-inf"))
        .otherwise(-F.log1p(matched / held))
    )
    ledger = (
        _build_holding_window()
        .reversed()
        .running_sum(_add_running_totals(movements), log_kept=log_factor)
    )
    purchase_cost = F.when(is_buy(), gross_amount())
    pools = ledger.groupBy(HOLDING_KEYS).agg(
        (F.max("bought") - F.max("disposed")).alias("units_held"),
        sum_or_zero(purchase_cost * F.exp("log_kept")).alias("book_cost"),
        sum_or_zero(purchase_cost * F.abs(F.expm1("log_kept"))).alias("cost_of_sales"),
    )
    average_cost = F.try_divide("book_cost", "units_held").alias("average_cost")
    return pools.select(
        *HOLDING_KEYS, "units_held", "book_cost", average_cost, "cost_of_sales"
    )
