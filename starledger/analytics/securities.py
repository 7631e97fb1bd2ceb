"""Securities reports: tickers, prices, rankings, sector flows and co-purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import month_start
from starledger.functions.money import money
from starledger.functions.nulls import all_present, nulls_last
from starledger.functions.trading import (
    gross_value,
    has_value,
    is_buy,
    is_sell,
    changes_position,
    trade_cents,
)
from starledger.operators.cooccurrence import count_item_pairs
from starledger.operators.joins import enrich, skew_aware_join
from starledger.operators.skew import measured
from starledger.plans.staging import (
    stage_dated_trades,
    stage_trades,
    stage_trades_between,
)
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_source, read_sources


def with_ticker(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Add tickers to raw trades, one row per matching securities row, and decode timestamps."""
    joined = skew_aware_join(
        trades, securities.select("security_id", "ticker"), ["security_id"], "inner"
    )
    return stage_trades(joined).select(*trades.columns, "ticker")


def get_latest_trades(
    trades: DataFrame, securities: DataFrame, count: int
) -> DataFrame:
    """Return the latest trades with their tickers, using a per-task top-N to avoid a full sort."""
    sort_columns = (
        "trade_timestamp",
        "trade_id",
        "security_id",
        "price",
        "quantity",
        "trade_type",
    )
    latest = (
        with_ticker(trades, securities)
        .orderBy(*map(F.desc_nulls_last, sort_columns))
        .limit(count)
    )
    return latest.select("trade_type", "ticker", "quantity", "price", "trade_timestamp")


def compute_sector_flows(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute net flow (buys minus sells) by month, sector and currency, with a running total."""
    staged = stage_trades_between(trades.filter(changes_position() & has_value()))
    cumulative_window = Window.partitionBy("sector", "currency").orderBy("month_start")
    net_cents = F.coalesce("bought", F.lit(0)) - F.coalesce("sold", F.lit(0))
    return (
        enrich(staged, securities, "security_id", ["sector", "currency"])
        .groupBy(
            month_start(F.col("trade_date")).alias("month_start"), "sector", "currency"
        )
        .agg(
            F.sum(F.when(is_buy(), trade_cents())).alias("bought"),
            F.sum(F.when(is_sell(), trade_cents())).alias("sold"),
        )
        .withColumns(
            {
                "bought": money(F.col("bought")),
                "sold": money(F.col("sold")),
                "net_flow": money(net_cents),
                "cumulative_flow": money(F.sum(net_cents).over(cumulative_window)),
            }
        )
    )


def get_top_securities_by_month(
    trades: DataFrame, securities: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` securities by traded value for each month and currency."""
    per_security = (
        stage_trades_between(trades.filter(has_value()))
        .groupBy(month_start(F.col("trade_date")).alias("month_start"), "security_id")
        .agg(F.count("*").alias("trade_count"), gross_value().alias("gross_value"))
    )
    partition_columns = ["month_start", "currency"]
    rank_window = Window.partitionBy(partition_columns).orderBy(
        F.desc("gross_value"), "security_id"
    )
    return (
        enrich(per_security, securities, "security_id", ["currency", "ticker"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            *partition_columns,
            "place",
            "security_id",
            "ticker",
            "trade_count",
            "gross_value"
        )
    )


def build_daily_price_bars(trades: DataFrame) -> DataFrame:
    """Build one OHLC bar per security and day, using only aggregate functions."""
    sort_key = F.struct("trade_timestamp", *nulls_last("trade_id"), "price")
    return (
        stage_dated_trades(trades.filter(all_present("security_id") & has_value()))
        .groupBy("security_id", "trade_date")
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            F.count("*").alias("trade_count"),
            F.sum("quantity").alias("volume"),
            (F.sum("gross_amount") / F.sum("quantity")).alias("weighted_price"),
        )
    )


def compute_co_purchases(trades: DataFrame, min_shared: int) -> DataFrame:
    """Count the accounts that bought both securities in each pair, and compute the pair's lift."""
    purchases = trades.filter(is_buy() & all_present("account_id", "security_id"))
    purchases = materialize(purchases.select("account_id", "security_id").distinct())
    # Prune securities with fewer than min_shared buyers; they cannot appear in any reported pair.
    buyer_counts = measured(
        purchases.groupBy("security_id").count().filter(F.col("count") >= min_shared)
    )
    candidate_purchases = skew_aware_join(
        purchases, buyer_counts, ["security_id"], "left_semi"
    )
    pairs = (
        count_item_pairs(candidate_purchases, basket="account_id", item="security_id")
        .toDF("security_a", "security_b", "shared_accounts")
        .filter(F.col("shared_accounts") >= min_shared)
    )
    pairs = skew_aware_join(
        pairs, buyer_counts.toDF("security_a", "accounts_a"), ["security_a"]
    )
    pairs = skew_aware_join(
        pairs, buyer_counts.toDF("security_b", "accounts_b"), ["security_b"]
    )
    total_buyers = purchases.agg(F.count_distinct("account_id")).scalar()
    expected_shared = F.col("accounts_a") / total_buyers * F.col("accounts_b")
    return pairs.withColumn("lift", F.col("shared_accounts") / expected_shared)


def trades_with_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add tickers to raw trades, dropping trades with no matching security."""
    return with_ticker(*read_sources(spark, source_dir, "trades", "securities"))


def recent_trades(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """Return the latest trades (five by default) with their tickers, as a post-load spot check."""
    return get_latest_trades(
        *read_sources(spark, source_dir, "trades", "securities"), count
    )


def sector_net_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly purchases, sales and cumulative net flow for each sector."""
    return compute_sector_flows(
        *read_sources(spark, source_dir, "trades", "securities")
    )


def top_securities_by_month(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top securities (ten by default) by traded value for each month and currency."""
    return get_top_securities_by_month(
        *read_sources(spark, source_dir, "trades", "securities"), places
    )


def daily_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each security's daily open, high, low, close, volume and volume-weighted price."""
    return build_daily_price_bars(read_source(spark, source_dir, "trades"))


def co_traded_securities(
    spark: SparkSession, source_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find pairs of securities bought by the same accounts.

    A ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    return compute_co_purchases(read_source(spark, source_dir, "trades"), min_shared)
