"""ISA subscriptions and allowance usage inferred from trades."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.money import money, value_in_cents
from starledger.functions.trading import signed_quantity
from starledger.operators.joins import semi_join
from starledger.plans.staging import stage_dated_trades
from starledger.portfolio.positions import filter_priced_movements
from starledger.sources.raw import read_sources


def tax_year(date_col: Column) -> Column:
    """Return the starting year of a date's UK tax year, which begins on 6 April."""
    return F.year(F.add_months(F.date_sub(date_col, 5), -3))


def compute_implied_subscriptions(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Compute the minimum subscription needed to fund each ISA's GBP trades, per tax year.

    Sale proceeds stay in the account and can be reinvested. A subscription is therefore implied
    only when cumulative net purchases reach a new end-of-day high.
    """
    eligible_trades = stage_dated_trades(filter_priced_movements(trades))
    eligible_trades = semi_join(
        eligible_trades, securities.filter(F.col("currency") == "GBP"), ["security_id"]
    )
    eligible_trades = semi_join(
        eligible_trades, accounts.filter(F.col("account_type") == "ISA"), ["account_id"]
    )
    date_window = Window.partitionBy("account_id").orderBy("trade_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_peak = F.greatest(F.max("invested").over(preceding_window), F.lit(0))
    return (
        eligible_trades.groupBy("account_id", "trade_date")
        .agg(F.sum(value_in_cents(signed_quantity(), F.col("price"))).alias("spent"))
        .withColumn("invested", F.sum("spent").over(date_window))
        .withColumn("paid_in", F.greatest(F.col("invested") - previous_peak, F.lit(0)))
        .groupBy("account_id", tax_year(F.col("trade_date")).alias("tax_year"))
        .agg(
            money(F.sum("spent")).alias("net_purchases"),
            money(F.sum("paid_in")).alias("subscribed"),
        )
    )


def isa_allowance_usage(
    spark: SparkSession, source_dir: str, allowance: int = 20_000
) -> DataFrame:
    """Flag the tax years in which an ISA's implied subscriptions exceed the allowance.

    Dividends, transfers and other currencies are not included, so flagged rows need manual review.
    """
    sources = read_sources(spark, source_dir, "trades", "accounts", "securities")
    subscriptions = compute_implied_subscriptions(*sources)
    return subscriptions.withColumn(
        "exceeds_allowance", F.col("subscribed") > allowance
    )
