"""Attribute trades to the customer version effective on the trade date.

The fact table has no customer key, so customers are looked up through the account. A plain join on
the customer ID would fan out each trade to one row per customer version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import is_distinct_from
from starledger.operators.dimensions import get_effective_versions
from starledger.operators.incremental import upsert_batch
from starledger.operators.joins import enrich, point_in_time_join, semi_join
from starledger.plans.staging import stage_dated_trades, stage_trades
from starledger.sources.raw import read_sources


def with_customer_version(
    trades: DataFrame, history: DataFrame, *attributes: str
) -> DataFrame:
    """Join each trade to the version of its ``customer_id`` effective on its ``trade_date``.

    ``customer_history_id``, ``valid_from`` and ``attributes`` are null if no version matches.
    """
    feed = history.select(
        "customer_id", "customer_history_id", "valid_from", *attributes
    )
    versions = get_effective_versions(feed, "customer_id", "customer_history_id")
    joined = point_in_time_join(trades, versions, "customer_id", "trade_date")
    return joined.drop("valid_to", "is_current")


def attribute_trades(
    trades: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich each raw trade with its customer and that version's key, city and postcode."""
    staged = stage_trades(trades).select("trade_id", "trade_date", "account_id")
    trades_with_owner = enrich(staged, accounts, "account_id", ["customer_id"], "left")
    history_with_sk = history.withColumn(
        "customer_sk", surrogate_key("customer_id", "valid_from")
    )
    return with_customer_version(
        trades_with_owner, history_with_sk, "customer_sk", "city", "postcode"
    ).select(
        F.col("trade_id").alias("trade_bk"),
        "trade_date",
        F.col("customer_id").alias("customer_bk"),
        "customer_sk",
        "valid_from",
        "city",
        "postcode",
    )


def find_restated_trades(
    trades: DataFrame, accounts: DataFrame, history: DataFrame, delta: DataFrame
) -> DataFrame:
    """Return trades whose customer version changes when ``delta`` is upserted into ``history``."""
    merge_keys = ["customer_history_id"]
    affected_versions = semi_join(history, delta, merge_keys).unionByName(delta)
    old_feed = semi_join(history, affected_versions, ["customer_id"])
    feeds = {"old": old_feed, "new": upsert_batch(old_feed, delta, merge_keys)}
    # Other customers are unaffected, so filter out their trades in the first join.
    affected_accounts = semi_join(accounts, affected_versions, ["customer_id"])
    comparison = enrich(
        stage_dated_trades(trades), affected_accounts, "account_id", ["customer_id"]
    ).select("trade_id", "trade_date", "customer_id")
    for prefix, feed in feeds.items():
        renames = {
            "customer_history_id": f"{prefix}_version_id",
            "city": f"{prefix}_city",
        }
        comparison = (
            with_customer_version(comparison, feed, "city")
            .drop("valid_from")
            .withColumnsRenamed(renames)
        )
    return comparison.filter(
        is_distinct_from(F.col("old_version_id"), F.col("new_version_id"))
    )


def trades_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each trade to the customer version effective on its trade date, without fan-out."""
    sources = read_sources(spark, source_dir, "trades", "accounts", "customer_history")
    return attribute_trades(*sources)


def restated_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find past trades that backdated history rows reassign to another customer version and city.

    Previously published reports that include these trades need to be restated.
    """
    tables = "trades", "accounts", "customer_history", "customer_history_delta"
    return find_restated_trades(*read_sources(spark, source_dir, *tables))
