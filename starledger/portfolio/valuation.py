"""Portfolio valuations and returns at the last traded prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import (
    date_from_epoch_micros,
    end_of_month_number,
    month_number,
)
from starledger.functions.money import money, value_in_cents
from starledger.functions.nulls import all_present
from starledger.functions.rates import internal_rate_of_return
from starledger.functions.trading import signed_quantity
from starledger.operators.joins import enrich, skew_aware_join
from starledger.portfolio.positions import HOLDING_KEYS, filter_priced_movements
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources

DAYS_PER_YEAR = 365


def get_latest_quote() -> Column:
    """Return the timestamp and price of a group's latest trade, breaking ties by highest price."""
    return F.max(F.struct("trade_timestamp", "price")).alias("quote")


def compute_asset_allocation(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Value each customer's long positions per currency and asset class."""
    positions = (
        filter_priced_movements(trades)
        .groupBy(HOLDING_KEYS)
        .agg(F.sum(signed_quantity()).alias("units"), get_latest_quote())
    )
    # Aggregation leaves one row per account and security, so this join needs no skew handling.
    account_owners = accounts.select("account_id", "customer_id").distinct()
    holdings = materialize(positions.join(account_owners, "account_id"))
    prices = holdings.groupBy("security_id").agg(F.max("quote")["price"].alias("price"))
    long_holdings = holdings.filter(all_present("customer_id") & (F.col("units") > 0))
    priced_holdings = skew_aware_join(long_holdings, prices, ["security_id"], "inner")
    market_value = F.col("market_value")
    total_value = F.sum(market_value).over(
        Window.partitionBy("customer_id", "currency")
    )
    return (
        enrich(priced_holdings, securities, "security_id", ["currency", "asset_class"])
        .groupBy("customer_id", "currency", "asset_class")
        .agg(F.count("*").alias("holding_count"), _sum_market_value())
        .withColumn(
            "weight",
            F.try_divide(market_value.cast("double"), total_value.cast("double")),
        )
    )


def compute_month_end_assets(
    trades: DataFrame,
    accounts: DataFrame,
    securities: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Value the net positions of each account type at every month end.

    Trades are pre-aggregated to one row per account type, security and month before forward-filling,
    so downstream steps stay small regardless of trade volume.
    """
    start_month = month_number(F.lit(first_month))
    end_month = month_number(F.lit(last_month))
    trade_month = month_number(date_from_epoch_micros(F.col("trade_timestamp")))
    priced_trades = filter_priced_movements(trades).filter(trade_month <= end_month)
    monthly_changes = (
        enrich(priced_trades, accounts, "account_id", ["account_type"])
        .groupBy(
            "account_type",
            "security_id",
            F.greatest(trade_month, start_month).alias("since"),
        )
        .agg(F.sum(signed_quantity()).alias("change"), get_latest_quote())
    )
    position_window = Window.partitionBy("account_type", "security_id").orderBy("since")
    price_window = Window.partitionBy("security_id", "month")
    month_end_positions = (
        monthly_changes.withColumn("units", F.sum("change").over(position_window))
        .withColumn(
            "until", F.coalesce(F.lead("since").over(position_window) - 1, end_month)
        )
        .withColumn("month", F.explode(F.sequence("since", "until")))
        .withColumn("price", F.max("quote").over(price_window)["price"])
    )
    return (
        enrich(month_end_positions, securities, "security_id", ["currency"])
        .groupBy(
            end_of_month_number(F.col("month")).alias("month_end"),
            "account_type",
            "currency",
        )
        .agg(
            F.count_if(F.col("units") != 0).alias("security_count"), _sum_market_value()
        )
    )


def compute_annualized_returns(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute annualized IRR per account and currency, closing positions at the last traded prices.

    Cash flows are netted per day first, so the solver gets at most one entry per day of history.
    """
    priced_trades = enrich(
        filter_priced_movements(trades), securities, "security_id", ["currency"]
    )
    quotes = materialize(priced_trades.groupBy("security_id").agg(get_latest_quote()))
    valuation_date = quotes.agg(
        date_from_epoch_micros(F.max("quote.trade_timestamp"))
    ).scalar()
    last_prices = quotes.select("security_id", F.col("quote.price").alias("last_price"))

    days_to_valuation = F.datediff(
        valuation_date, date_from_epoch_micros(F.col("trade_timestamp"))
    )
    daily_flows = (
        skew_aware_join(priced_trades, last_prices, ["security_id"], "inner")
        .withColumn("days_left", days_to_valuation)
        .groupBy("account_id", "currency", "days_left")
        .agg(
            F.sum(value_in_cents(-signed_quantity(), F.col("price"))).alias("cash"),
            F.sum(value_in_cents(signed_quantity(), F.col("last_price"))).alias(
                "closing"
            ),
        )
    )
    days, cash = F.col("days_left"), F.col("cash")
    terminal_amount = F.sum("closing") + F.sum(F.when(days == 0, cash).otherwise(0))
    account_flows = daily_flows.groupBy("account_id", "currency").agg(
        money(F.sum("closing")).alias("closing_value"),
        F.collect_list(F.when(days > 0, _build_cash_flow(cash, days))).alias(
            "earlier_flows"
        ),
        _build_cash_flow(terminal_amount, F.lit(0)).alias("last_flow"),
    )
    cash_flows = F.concat("earlier_flows", F.array_compact(F.array("last_flow")))
    return account_flows.select(
        "account_id",
        "currency",
        "closing_value",
        internal_rate_of_return(cash_flows).alias("annual_rate"),
    )


def portfolio_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each customer's holdings at the last traded prices, with each asset class's weight."""
    return compute_asset_allocation(
        *read_sources(spark, source_dir, "trades", "accounts", "securities")
    )


def month_end_assets(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Value the assets held on the platform at each month end, by account type and currency."""
    sources = read_sources(spark, source_dir, "trades", "accounts", "securities")
    return compute_month_end_assets(*sources, first_month, last_month)


def money_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's annualized money-weighted return, if between -90% and 1000%."""
    return compute_annualized_returns(
        *read_sources(spark, source_dir, "trades", "securities")
    )


def _sum_market_value() -> Column:
    return money(F.sum(value_in_cents(F.col("units"), F.col("price")))).alias(
        "market_value"
    )


def _build_cash_flow(cents: Column, days_to_valuation: Column) -> Column:
    """Build a daily cash flow struct for ``internal_rate_of_return``, or null for a zero amount."""
    years = (days_to_valuation / DAYS_PER_YEAR).alias("years")
    return F.when(cents != 0, F.struct(cents.cast("double").alias("amount"), years))
