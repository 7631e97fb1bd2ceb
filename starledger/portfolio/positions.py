"""Positions per account and security. The source allows overselling, so they can be negative."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import from_epoch_micros
from starledger.functions.nulls import all_present, sum_or_zero
from starledger.functions.trading import (
    has_value,
    is_buy,
    is_sell,
    changes_position,
    signed_quantity,
)
from starledger.plans.staging import stage_dated_trades
from starledger.sources.raw import read_source

HOLDING_KEYS = ["account_id", "security_id"]


def filter_movements(trades: DataFrame) -> DataFrame:
    """Return the raw trades that change a position and have non-null holding keys."""
    return trades.filter(all_present(*HOLDING_KEYS) & changes_position())


def filter_priced_movements(trades: DataFrame) -> DataFrame:
    """Return the movements that can be valued: those with a timestamp and a positive price."""
    return filter_movements(trades).filter(all_present("trade_timestamp") & has_value())


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Aggregate purchases and sales into a net position per holding."""
    return (
        filter_movements(trades)
        .groupBy(HOLDING_KEYS)
        .agg(
            sum_or_zero(F.when(is_buy(), F.col("quantity"))).alias("units_bought"),
            sum_or_zero(F.when(is_sell(), F.col("quantity"))).alias("units_sold"),
            F.sum(signed_quantity()).alias("net_units"),
            F.count("*").alias("trade_count"),
            from_epoch_micros(F.max("trade_timestamp")).alias("last_trade"),
        )
    )


def compute_position_history(trades: DataFrame) -> DataFrame:
    """Compute each holding's closing position on every date it traded.

    Trades are pre-aggregated by day, so each window partition has at most one row per day
    regardless of trade volume.
    """
    date_window = Window.partitionBy(HOLDING_KEYS).orderBy("trade_date")
    closing_units = F.col("closing_units")
    return (
        stage_dated_trades(filter_movements(trades))
        .groupBy(*HOLDING_KEYS, "trade_date")
        .agg(F.sum(signed_quantity()).alias("net_units"))
        .withColumn("closing_units", F.sum("net_units").over(date_window))
        .withColumn("next_trade_date", F.lead("trade_date").over(date_window))
        .withColumn(
            "went_short",
            (closing_units < 0) & (closing_units - F.col("net_units") >= 0),
        )
    )


def account_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's net position in each security from its trades."""
    return compute_net_positions(read_source(spark, source_dir, "trades"))


def daily_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the end-of-day history of every holding, flagging the days that it went short."""
    return compute_position_history(read_source(spark, source_dir, "trades"))
