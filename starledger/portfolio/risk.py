"""Value at risk (VaR) by historical simulation, applying past daily returns to current holdings."""

import math
from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.trading import signed_quantity
from starledger.operators.frames import union_all
from starledger.operators.joins import enrich
from starledger.operators.ordered import compute_lower_median
from starledger.plans.staging import stage_trades
from starledger.portfolio.positions import HOLDING_KEYS, filter_priced_movements
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources

# Limits on price changes broadcast per batch, and on holding-scenario pairs evaluated per task.
FALLS_PER_PASS, FALLS_PER_TASK = 2**22, 2**24


def list_trailing_weekdays(day: date, number: int) -> list[date]:
    """List the last ``number`` weekdays up to and including ``day``, in ascending order."""
    days_desc = (day - timedelta(days=offset) for offset in count())
    return sorted(islice((d for d in days_desc if d.weekday() < 5), number))


def compute_price_changes(trades: DataFrame, weekdays: list[date]) -> DataFrame:
    """Compute each security's latest ``price`` and negated returns (``falls``) between weekdays.

    The daily price is the lower median of the staged trade prices, for robustness to a mistyped
    price. It is forward-filled over days without trades. Returns before the first trade are zero.
    """
    date_window = Window.partitionBy("security_id").orderBy("trade_date")
    # Index of the first weekday on or after the trade date. Index len(weekdays) is reserved for
    # the latest price.
    day_index = F.size(
        F.filter(F.lit(weekdays), lambda weekday: weekday < F.col("trade_date"))
    )
    filled_prices = (
        compute_lower_median(trades, ["security_id", "trade_date"], "price")
        .withColumn("first", day_index)
        .withColumn(
            "last",
            F.coalesce(F.lead("first").over(date_window) - 1, F.lit(len(weekdays))),
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .groupBy("security_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "median")))["median"].alias(
                "prices"
            )
        )
    )
    loss_rates = F.transform(
        F.sequence(F.lit(-len(weekdays)), F.lit(-2)),
        lambda i: F.coalesce(
            1 - F.try_element_at("prices", i) / F.try_element_at("prices", i - 1),
            F.lit(0.0),
        ),
    )
    latest_price = F.element_at("prices", -1)
    return filled_prices.select(
        "security_id", latest_price.alias("price"), loss_rates.alias("falls")
    )


def value_at_risk(
    trades: DataFrame,
    securities: DataFrame,
    day: date,
    scenarios: int,
    confidence: float,
) -> DataFrame:
    """Compute ``market_value`` and VaR at the given confidence level per account and currency."""
    priced_trades = stage_trades(filter_priced_movements(trades)).filter(
        F.col("trade_date") <= day
    )
    price_changes = compute_price_changes(
        priced_trades, list_trailing_weekdays(day, scenarios + 1)
    )
    price_changes = materialize(
        enrich(price_changes, securities, "security_id", ["currency"])
    )
    holdings = (
        priced_trades.groupBy(HOLDING_KEYS)
        .agg(F.sum(signed_quantity()).alias("units"))
        .filter("units > 0")
    )
    holdings, var_rank = (
        materialize(holdings),
        math.floor(scenarios * (1 - confidence)) + 1,
    )
    # Broadcast the price changes to avoid a shuffle, batching scenarios if there are many securities.
    max_batch_size = FALLS_PER_PASS // max(price_changes.count(), 1)
    batch_size = min(max(max_batch_size, 1), scenarios)
    num_tasks = math.ceil(holdings.count() * batch_size / FALLS_PER_TASK)
    parallelism = trades.sparkSession.sparkContext.defaultParallelism
    # Repartition by account so the scenario aggregations need no shuffle. Skew is bounded because
    # an account has at most one row per security.
    holdings = holdings.repartition(max(num_tasks, parallelism), "account_id")

    def compute_worst_losses(offset: int) -> DataFrame:
        size = min(batch_size, scenarios - offset)
        market_value = F.col("units") * F.col("price")
        batch = price_changes.withColumn("falls", F.slice("falls", offset + 1, size))
        losses = F.array(
            *(F.expr(f"sum(units * price * falls[{i}])") for i in range(size))
        )
        worst_losses = F.slice(F.sort_array(losses, asc=False), 1, var_rank)
        return (
            holdings.join(
                F.broadcast(batch) if max_batch_size else batch, "security_id"
            )
            .groupBy("account_id", "currency")
            .agg(F.sum(market_value).alias("value"), worst_losses.alias("losses"))
        )

    losses = F.sort_array(F.flatten(F.collect_list("losses")), asc=False)
    return (
        union_all(map(compute_worst_losses, range(0, scenarios, batch_size)))
        .groupBy("account_id", "currency")
        .agg(
            F.max("value").alias("market_value"),
            losses[var_rank - 1].alias("value_at_risk"),
        )
    )


def account_value_at_risk(
    spark: SparkSession,
    source_dir: str,
    day: date = date(2025, 12, 19),
    scenarios: int = 250,
    confidence: float = 0.99,
) -> DataFrame:
    """Compute each account's one-day VaR, by default at 99% from a year of daily returns."""
    sources = read_sources(spark, source_dir, "trades", "securities")
    return value_at_risk(*sources, day, scenarios, confidence)
