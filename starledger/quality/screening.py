"""Data quality checks on raw trades before they are loaded into the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import dates
from starledger.functions.nulls import null_as_false, concat_matched_names
from starledger.operators.joins import enrich, skew_aware_join, anti_join
from starledger.operators.ordered import compute_lower_median
from starledger.plans.staging import stage_dated_trades
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.raw import read_source, read_sources
from starledger.sources.schemas import TRADE_TYPES
from starledger.sources.tables import replace_table

# Deduplication keeps the row that sorts highest on these columns for each trade id.
TRADE_PRECEDENCE = (
    "trade_timestamp",
    "price",
    "quantity",
    "account_id",
    "security_id",
    "trade_type",
)


def join_parent_attributes(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Join the account and security columns that ``build_failure_conditions`` needs to trades."""
    accounts = accounts.withColumn("has_account", F.lit(True))
    securities = securities.withColumn("has_security", F.lit(True))
    trades = enrich(
        trades, accounts, "account_id", ["has_account", "opened_date"], "left"
    )
    return enrich(trades, securities, "security_id", ["has_security"], "left")


def build_failure_conditions() -> dict[str, Column]:
    """Return named failure conditions for the output of ``join_parent_attributes``.

    Trade id checks are not included.
    """
    timestamp = F.col("trade_timestamp")
    in_calendar = dates.falls_between(
        timestamp, dates.CALENDAR_FIRST_DAY, dates.CALENDAR_LAST_DAY
    )
    return {
        "unknown_account": F.col("has_account").isNull(),
        "unknown_security": F.col("has_security").isNull(),
        "bad_date": ~null_as_false(in_calendar),
        "bad_type": ~F.col("trade_type").isin(*TRADE_TYPES),
        "before_opened": dates.date_from_epoch_micros(timestamp) < F.col("opened_date"),
    }


def find_invalid_trades(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Return the raw trades that would fail a fact table test, with all failure ``reasons``."""
    duplicate_ids = trades.groupBy("trade_id").count().filter(F.col("count") > 1)
    failure_conditions = {
        "missing_id": F.col("trade_id").isNull(),
        "repeated_id": F.col("count").isNotNull(),
        **build_failure_conditions(),
    }
    return (
        join_parent_attributes(
            skew_aware_join(trades, duplicate_ids, ["trade_id"]), accounts, securities
        )
        .select(
            *trades.columns, concat_matched_names(failure_conditions).alias("reasons")
        )
        .filter(F.col("reasons") != "")
    )


def one_row_per_trade(trades: DataFrame) -> DataFrame:
    """Deduplicate trades by ``TRADE_PRECEDENCE``, counting total and distinct rows per trade id.

    Both steps are aggregations, so a skewed id is partially aggregated before the shuffle.
    """
    variants = (
        trades.filter(F.col("trade_id").isNotNull()).groupBy(trades.columns).count()
    )
    deduplicated = variants.groupBy("trade_id").agg(
        F.max(F.struct(*TRADE_PRECEDENCE)).alias("kept"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
    )
    return deduplicated.select("*", "kept.*").select(
        *trades.columns, "row_count", "variant_count"
    )


def find_price_outliers(trades: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return trades priced over ``factor`` times above or below their security's median.

    The median is exact and computed per month.
    """
    group_keys = ["security_id", "month"]
    price = F.col("price")
    priced_trades = stage_dated_trades(
        trades.filter(F.col("security_id").isNotNull() & (price > 0))
    )
    priced_trades = priced_trades.withColumn(
        "month", dates.month_number(F.col("trade_date"))
    )
    medians = compute_lower_median(
        priced_trades, group_keys, "price"
    ).withColumnRenamed("median", "median_price")
    median = F.col("median_price")
    is_outlier = (price > median * factor) | (price < median / factor)
    return skew_aware_join(
        priced_trades, medians, group_keys, "inner", where=is_outlier
    ).select(
        "trade_id",
        "security_id",
        "trade_timestamp",
        price,
        median,
        (price / median).alias("ratio"),
    )


def deduplicate_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest raw row for each trade id, with its row and variant counts."""
    return one_row_per_trade(read_source(spark, source_dir, "trades"))


def quarantine_trades(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw trades into clean and quarantine tables, and return the quarantined rows.

    Every row is written to exactly one of the two tables, and a rerun overwrites both.
    """
    trades, *parent_tables = read_sources(
        spark, source_dir, "trades", "accounts", "securities"
    )
    root = resolve_output_folder(spark, out_dir)
    invalid_trades = find_invalid_trades(trades, *parent_tables)
    quarantined = replace_table(invalid_trades, files.join(root, "quarantined_trades"))
    # Valid trades have unique ids, so an anti join on trade id is enough to select them.
    valid_trades = anti_join(
        trades.filter(F.col("trade_id").isNotNull()), quarantined, ["trade_id"]
    )
    replace_table(valid_trades, files.join(root, "clean_trades"))
    return quarantined


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trades at over twice or under half the monthly median price, e.g. unit errors."""
    return find_price_outliers(read_source(spark, source_dir, "trades"))
