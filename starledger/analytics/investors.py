"""Investor activity by city, age, cohort, customer and account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.customers.attribution import with_customer_version
from starledger.functions.dates import completed_years, month_number, month_start
from starledger.functions.nulls import all_present, null_as_false
from starledger.functions.trading import gross_value, is_buy, is_sell
from starledger.operators.joins import enrich, skew_aware_join
from starledger.plans.staging import stage_trades, stage_trades_between
from starledger.sources.raw import read_sources

DORMANT_AFTER_DAYS = 365


def aggregate_trades_by_city(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate trades by year, currency and the customer's city as of the trade date."""
    trades_with_owner = _stage_trades_with_owner(
        trades, accounts, securities, "currency"
    )
    return (
        with_customer_version(trades_with_owner, history, "city")
        .groupBy(F.year("trade_date").alias("year"), "city", "currency")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            gross_value().alias("gross_value"),
        )
    )


def compute_asset_mix_by_age(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count trades by asset class and the customer's ten-year age band as of the trade date."""
    # Join birth dates to accounts first, so trades go through one large join instead of two.
    accounts_with_dob = skew_aware_join(
        accounts, customers.select("customer_id", "date_of_birth"), ["customer_id"]
    )
    trades_with_owner = _stage_trades_with_owner(
        trades, accounts_with_dob, securities, "asset_class", "date_of_birth"
    )
    age = completed_years(F.col("date_of_birth"), F.col("trade_date"))
    band_total = F.sum("trade_count").over(Window.partitionBy("age_band"))
    return (
        trades_with_owner.groupBy(
            (F.floor(age / 10) * 10).cast("int").alias("age_band"), "asset_class"
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .withColumn("share", F.col("trade_count") / band_total)
    )


def build_customer_overview(
    customers: DataFrame, history: DataFrame, accounts: DataFrame, trades: DataFrame
) -> DataFrame:
    """Aggregate versions, accounts and trades separately by customer, then join the results."""
    version_counts = history.groupBy("customer_id").agg(
        F.count_distinct("customer_history_id").alias("version_count")
    )
    account_counts = (
        accounts.distinct()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            F.count_if(F.col("account_status") == "Active").alias("active_accounts"),
        )
    )
    trade_stats = (
        stage_trades(enrich(trades, accounts, "account_id", ["customer_id"]))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_distinct("security_id").alias("security_count"),
            F.min("trade_timestamp").alias("first_trade"),
            F.max("trade_timestamp").alias("last_trade"),
        )
    )
    result = customers.select("customer_id", "joined_date")
    for measures in (version_counts, account_counts, trade_stats):
        result = result.join(measures, "customer_id", "left")
    return result.fillna(0)


def compute_cohort_retention(
    customers: DataFrame, accounts: DataFrame, trades: DataFrame
) -> DataFrame:
    """Count active customers by monthly signup cohort and months since signup.

    Each customer's trades are reduced to a set of active months before the join. The calendar
    spans 96 months, which bounds the size of the set.
    """
    cohort_members = customers.filter(all_present("joined_date")).select(
        "customer_id", month_start(F.col("joined_date")).alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        enrich(stage_trades_between(trades), accounts, "account_id", ["customer_id"])
        .groupBy("customer_id")
        .agg(F.collect_set(month_number(F.col("trade_date"))).alias("months"))
    )
    active_counts = (
        cohort_members.join(active_months, "customer_id")
        .withColumn("month", F.explode("months"))
        .withColumn(
            "months_since", F.col("month") - month_number(F.col("cohort_month"))
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
    )


def compute_account_milestones(
    accounts: DataFrame, trades: DataFrame, reporting_day: date
) -> DataFrame:
    """Return each account's first buy, first sell and last trade dates as of ``reporting_day``."""
    trade_date = F.col("trade_date")
    milestones = (
        stage_trades_between(trades, last_day=reporting_day)
        .groupBy("account_id")
        .agg(
            F.min(F.when(is_buy(), trade_date)).alias("first_buy_date"),
            F.min(F.when(is_sell(), trade_date)).alias("first_sell_date"),
            F.max(trade_date).alias("last_trade_date"),
        )
    )
    idle_days = F.datediff(
        F.lit(reporting_day), F.coalesce("last_trade_date", "opened_date")
    )
    is_dormant = (F.col("account_status") == "Active") & (
        idle_days > DORMANT_AFTER_DAYS
    )
    return (
        accounts.select("account_id", "opened_date", "account_status")
        .distinct()
        .join(milestones, "account_id", "left")
        .withColumn("days_to_first_buy", F.datediff("first_buy_date", "opened_date"))
        .withColumn("is_dormant", null_as_false(is_dormant))
        .drop("account_status")
    )


def trading_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly trading by the customer's city as of the trade date."""
    tables = "trades", "accounts", "securities", "customer_history"
    return aggregate_trades_by_city(*read_sources(spark, source_dir, *tables))


def trading_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the mix of asset classes traded by customers in each ten-year age band."""
    tables = "trades", "accounts", "securities", "customers"
    return compute_asset_mix_by_age(*read_sources(spark, source_dir, *tables))


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise versions, accounts and trading activity in one row per customer."""
    tables = "customers", "customer_history", "accounts", "trades"
    return build_customer_overview(*read_sources(spark, source_dir, *tables))


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each monthly signup cohort that trades in each month since signup."""
    return compute_cohort_retention(
        *read_sources(spark, source_dir, "customers", "accounts", "trades")
    )


def account_milestones(
    spark: SparkSession, source_dir: str, reporting_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Track accounts from opening to last trade, and flag active ones idle for over a year."""
    return compute_account_milestones(
        *read_sources(spark, source_dir, "accounts", "trades"), reporting_day
    )


def _stage_trades_with_owner(
    trades: DataFrame,
    accounts: DataFrame,
    securities: DataFrame,
    security_column: str,
    *account_columns: str,
) -> DataFrame:
    """Stage trades in the calendar range with a known account and security, adding the owner."""
    # Select columns early: rows may be materialized between the joins, which blocks column pruning.
    columns = "account_id", "security_id", "trade_date", "quantity", "price"
    staged = stage_trades_between(trades).select(*columns)
    trades_with_security = enrich(
        staged, securities, "security_id", [security_column]
    ).drop("security_id")
    trades_with_owner = enrich(
        trades_with_security, accounts, "account_id", ["customer_id", *account_columns]
    )
    return trades_with_owner.drop("account_id")
