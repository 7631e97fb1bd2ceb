"""Segment accounts into investor styles by the mix of asset classes they trade."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import all_present
from starledger.operators.joins import enrich
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources
from starledger.sources.schemas import ASSET_CLASSES

SHARE_COLUMNS = {
    f"{asset_class.lower()}_share": asset_class for asset_class in ASSET_CLASSES
}


def compute_asset_mix(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute the fraction of each account's trades in each asset class."""
    classified_securities = securities.filter(F.col("asset_class").isin(*ASSET_CLASSES))
    share_exprs = [
        (F.count_if(F.col("asset_class") == asset_class) / F.count("*")).alias(name)
        for name, asset_class in SHARE_COLUMNS.items()
    ]
    enriched_trades = enrich(
        trades, classified_securities, "security_id", ["asset_class"]
    )
    return (
        enriched_trades.filter(all_present("account_id"))
        .groupBy("account_id")
        .agg(*share_exprs)
    )


def with_segment(asset_mix: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Cluster accounts by asset mix with k-means and add a ``segment`` column.

    Accounts with identical shares are collapsed into one weighted point, which gives the same
    optimum with far fewer training rows.
    """
    accounts = materialize(asset_mix)
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    weighted_points = (
        accounts.groupBy(*SHARE_COLUMNS).count().withColumn("features", features)
    )
    if weighted_points.count() < 2:
        return accounts.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="count", predictionCol="segment", tol=1e-3
    )
    model = kmeans.fit(weighted_points)
    return model.transform(accounts.withColumn("features", features)).drop("features")


def account_segments(
    spark: SparkSession, source_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster accounts into investor styles (four by default) by the asset classes they trade."""
    trades, securities = read_sources(spark, source_dir, "trades", "securities")
    return with_segment(compute_asset_mix(trades, securities), segments)
