"""Recommend securities based on the purchases of an account's peer group."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.nulls import all_present
from starledger.functions.trading import is_buy
from starledger.operators.joins import enrich, skew_aware_join
from starledger.plans.staging import stage_trades_between
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources

# Weight of the global popularity prior, as a pseudo-count of peers. Smooths small peer groups.
PRIOR_PEERS = 50


def get_purchases_before(
    trades: DataFrame, securities: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct known securities each account bought before ``cutoff``, with sectors."""
    buys = trades.filter(is_buy() & all_present("account_id"))
    staged_buys = stage_trades_between(buys, date.min, cutoff - timedelta(days=1))
    purchases = staged_buys.select("account_id", "security_id").distinct()
    return enrich(purchases, securities, "security_id", ["sector"])


def build_account_preferences(purchases: DataFrame) -> DataFrame:
    """Return each account's ``owned`` securities and its top ``sector`` by number of securities.

    Each known security appears in ``owned`` at most once, regardless of the number of trades.
    """
    top_sector = F.max(F.struct(F.size("owned"), "sector"))["sector"]
    return (
        purchases.groupBy("account_id", "sector")
        .agg(F.collect_list("security_id").alias("owned"))
        .groupBy("account_id")
        .agg(
            top_sector.alias("sector"),
            F.flatten(F.collect_list("owned")).alias("owned"),
        )
    )


def rank_securities(accounts: DataFrame) -> DataFrame:
    """Rank securities by popularity within each sector's peer group and globally (``overall``).

    ``weight`` is the number of peers who own the security plus a prior proportional to its global
    ownership rate. The global ranking uses only the prior.
    """
    account_count = accounts.agg(F.count("*")).scalar()
    owner_count = F.sum("count").over(Window.partitionBy("security_id"))
    weighted = (
        accounts.select("sector", F.explode("owned").alias("security_id"))
        .groupBy("sector", "security_id")
        .count()
        .withColumn("prior", PRIOR_PEERS * owner_count / account_count)
        .withColumn("weight", F.col("count") + F.col("prior"))
    )
    peer_weights = weighted.select(
        F.lit(False).alias("overall"), "sector", "security_id", "weight"
    )
    global_weights = weighted.select(
        F.lit(True), F.lit(None), "security_id", "prior"
    ).distinct()
    all_weights = peer_weights.union(global_weights)
    by_weight = Window.partitionBy("overall", "sector").orderBy(
        F.desc("weight"), "security_id"
    )
    return all_weights.withColumn("rank", F.row_number().over(by_weight))


def recommend(purchases: DataFrame, places: int) -> DataFrame:
    """Recommend the top ``places`` securities each account does not own, by peer popularity.

    Peers are accounts with the same top sector, and ``score`` is the smoothed fraction of peers
    that own the security. For an account that owns n securities, the best candidates are always in
    the top n + ``places`` of the peer and global rankings, so the result is exact without scoring
    every account-security pair.
    """
    accounts = materialize(build_account_preferences(purchases))
    peer_counts = accounts.groupBy("sector").agg(F.count("*").alias("peers"))
    rank_slots = (
        skew_aware_join(accounts, peer_counts, ["sector"], null_safe=True)
        .withColumn("overall", F.explode(F.lit([False, True])))
        .withColumn("sector", F.when(~F.col("overall"), F.col("sector")))
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.size("owned") + places)))
    )
    join_keys = ["overall", "sector", "rank"]
    ranked = skew_aware_join(
        rank_slots, rank_securities(accounts), join_keys, "inner", null_safe=True
    )
    by_score = Window.partitionBy("account_id").orderBy(F.desc("score"), "security_id")
    return (
        ranked.filter(~F.array_contains("owned", F.col("security_id")))
        .groupBy("account_id", "security_id")
        .agg(F.max(F.col("weight") / (F.col("peers") + PRIOR_PEERS)).alias("score"))
        .select(
            "account_id",
            F.row_number().over(by_score).alias("place"),
            "security_id",
            "score",
        )
        .filter(F.col("place") <= places)
    )


def security_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = date(2025, 1, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend the securities each account is most likely to buy next (five by default).

    Training uses only purchases before ``cutoff``, so later ones can serve as a holdout set.
    """
    trades, securities = read_sources(spark, source_dir, "trades", "securities")
    return recommend(get_purchases_before(trades, securities, cutoff), places)
