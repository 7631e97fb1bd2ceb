"""Trading activity by calendar period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import day_of_week, is_weekend
from starledger.functions.money import money
from starledger.functions.nulls import is_distinct_from, sum_or_zero
from starledger.functions.trading import is_buy, is_sell, trade_cents
from starledger.operators.dimensions import calendar
from starledger.operators.joins import enrich
from starledger.plans.staging import stage_trades_between
from starledger.sources.raw import read_source, read_sources

# Grouping columns for each grain, ordered from finest to coarsest.
GRAINS = {
    "month": ("year", "quarter", "month"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "all": (),
}
TRAILING_DAYS = 7


def rollup_by_period(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate trades by currency at every grain, with exact counts of active accounts.

    An account is counted only in its first active month of each period. This makes the distinct
    counts additive and avoids shuffling the rows once per grain.
    """
    trade_date = F.col("trade_date")
    per_account = (
        enrich(stage_trades_between(trades), securities, "security_id", ["currency"])
        .withColumns(
            {
                "year": F.year(trade_date),
                "quarter": F.quarter(trade_date),
                "month": F.month(trade_date),
            }
        )
        .groupBy("currency", "account_id", *GRAINS["month"])
        .agg(F.count("*").alias("trades"), F.sum(trade_cents()).alias("cents"))
    )
    account_window = Window.partitionBy("currency", "account_id").orderBy(
        *GRAINS["month"]
    )

    def is_first_active_month(grain: str) -> Column:
        period = F.struct("currency", *GRAINS[grain])
        return F.col("account_id").isNotNull() & is_distinct_from(
            period, F.lag(period).over(account_window)
        )

    grouping_sets = [["currency", *period] for period in GRAINS.values()]
    grain_index = F.bit_count(F.grouping_id())
    accounts_by_grain = F.array(*(F.count_if(f"opens_{grain}") for grain in GRAINS))
    totals = (
        per_account.withColumns(
            {f"opens_{grain}": is_first_active_month(grain) for grain in GRAINS}
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.lit(list(GRAINS))[grain_index].alias("grain"),
            F.sum("trades").alias("trade_count"),
            accounts_by_grain[grain_index].alias("active_accounts"),
            money(F.sum("cents")).alias("gross_value"),
        )
    )
    return totals.select(
        "currency",
        "grain",
        *GRAINS["month"],
        "trade_count",
        "active_accounts",
        "gross_value",
    )


def compute_daily_activity(trades: DataFrame) -> DataFrame:
    """Compute exact daily and rolling seven-day counts of trades and active accounts.

    Each active day counts its account in the rolling window only until that account's next active
    day, which avoids double counting. Rows are pre-aggregated by date and the length of that
    interval before being exploded across the window.
    """
    per_account = (
        stage_trades_between(trades).groupBy("account_id", "trade_date").count()
    )
    next_trade_date = F.lead("trade_date").over(
        Window.partitionBy("account_id").orderBy("trade_date")
    )
    interval_days = F.least(
        F.datediff(next_trade_date, "trade_date"), F.lit(TRAILING_DAYS)
    )
    interval_totals = (
        per_account.withColumn("spell", interval_days)
        .groupBy("trade_date", "spell")
        .agg(F.sum("count").alias("trades"), F.count("account_id").alias("accounts"))
    )
    day_offset = F.col("days_later")
    trade_count = F.col("trades")
    account_count = F.col("accounts")
    per_day = (
        interval_totals.withColumn(
            "days_later", F.explode(F.lit(list(range(TRAILING_DAYS))))
        )
        .groupBy(F.date_add("trade_date", day_offset).alias("date_day"))
        .agg(
            sum_or_zero(F.when(day_offset == 0, trade_count)).alias("trade_count"),
            sum_or_zero(F.when(day_offset == 0, account_count)).alias(
                "active_accounts"
            ),
            F.sum(trade_count).alias("trades_7d"),
            sum_or_zero(F.when(day_offset < F.col("spell"), account_count)).alias(
                "active_accounts_7d"
            ),
        )
    )
    date_spine = calendar(trades.sparkSession).select("date_day")
    ytd_window = Window.partitionBy(F.year("date_day")).orderBy("date_day")
    series = date_spine.join(per_day, "date_day", "left").fillna(0)
    return series.withColumn("trades_ytd", F.sum("trade_count").over(ytd_window))


def compute_hourly_activity(trades: DataFrame) -> DataFrame:
    """Count trades by day of week and hour, with each group's share of the total."""
    staged = stage_trades_between(trades)
    trade_date = F.col("trade_date")
    hourly_counts = staged.groupBy(
        day_of_week(trade_date).alias("day_of_week"),
        F.hour("trade_timestamp").alias("hour_of_day"),
        is_weekend(trade_date).alias("is_weekend"),
    ).agg(
        F.count("*").alias("trade_count"),
        F.count_if(is_buy()).alias("buy_count"),
        F.count_if(is_sell()).alias("sell_count"),
    )
    # There are at most 168 groups, so collect them into one row to get the total in a single scan.
    return (
        hourly_counts.agg(
            F.collect_list(F.struct("*")).alias("slots"),
            F.sum("trade_count").alias("total"),
        )
        .select(F.inline("slots"), "total")
        .withColumn("share", F.col("trade_count") / F.col("total"))
        .drop("total")
    )


def trade_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trade totals and active accounts per currency by month, quarter, year and overall."""
    return rollup_by_period(*read_sources(spark, source_dir, "trades", "securities"))


def daily_trading_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled daily trading series with rolling seven-day and year-to-date metrics."""
    return compute_daily_activity(read_source(spark, source_dir, "trades"))


def weekday_hour_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trading activity by day of week and hour, with weekends flagged."""
    return compute_hourly_activity(read_source(spark, source_dir, "trades"))


def trading_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension with each day's trade count and first and last trade timestamps.

    A weekday with no trades, or with an early last trade, suggests a gap in the extract.
    """
    per_day = (
        stage_trades_between(read_source(spark, source_dir, "trades"))
        .groupBy(F.col("trade_date").alias("date_day"))
        .agg(
            F.count("*").alias("trade_count"),
            F.min("trade_timestamp").alias("first_trade"),
            F.max("trade_timestamp").alias("last_trade"),
        )
    )
    dim_date = calendar(spark)
    joined = dim_date.join(per_day, "date_day", "left").fillna({"trade_count": 0})
    return joined.select(*dim_date.columns, "trade_count", "first_trade", "last_trade")
