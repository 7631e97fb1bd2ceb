"""Trading that a current-state account dimension attributes to the wrong account type or owner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.nulls import is_distinct_from
from starledger.functions.trading import gross_value
from starledger.operators.dimensions import get_changed_versions
from starledger.operators.joins import enrich, point_in_time_join
from starledger.plans.staging import stage_dated_trades
from starledger.sources.raw import read_sources

# Days since the Unix epoch; earlier than any representable microsecond timestamp.
MIN_EPOCH_DAY = -(2**27)


def aggregate_by_historical_and_current_type(
    trades: DataFrame, extracts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Aggregate trades by historical and current account type, and by whether the owner changed.

    An account's last known state is carried forward when it is missing from an extract. Its first
    version is backdated to cover all earlier trades.
    """
    tracked_columns = ["account_type", "customer_id"]
    snapshots = extracts.select(
        "account_id", *tracked_columns, F.col("extract_date").alias("valid_from")
    )
    current_state = F.max_by(F.struct(*tracked_columns), "valid_from").over(
        Window.partitionBy("account_id")
    )
    backdated_start = F.when(
        F.col("version_no") == 1, F.date_from_unix_date(F.lit(MIN_EPOCH_DAY))
    )
    versions = get_changed_versions(
        snapshots, "account_id", "customer_id", tracked_columns
    ).select(
        "account_id",
        F.col("account_type").alias("type_then"),
        current_state["account_type"].alias("type_now"),
        is_distinct_from(F.col("customer_id"), current_state["customer_id"]).alias(
            "owner_changed"
        ),
        F.coalesce(backdated_start, "valid_from").alias("valid_from"),
        "valid_to",
        "is_current",
    )
    trades_with_currency = enrich(
        stage_dated_trades(trades), securities, "security_id", ["currency"]
    )
    year = F.year("trade_date").alias("year")
    return (
        point_in_time_join(trades_with_currency, versions, "account_id", "trade_date")
        .filter(F.col("valid_from").isNotNull())
        .groupBy(year, "currency", "type_then", "type_now", "owner_changed")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_distinct("account_id").alias("account_count"),
            gross_value().alias("gross_value"),
        )
    )


def misattributed_trading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trading by historical versus current account type, and by change of owner."""
    tables = "trades", "account_extracts", "securities"
    return aggregate_by_historical_and_current_type(
        *read_sources(spark, source_dir, *tables)
    )
