"""Forecast daily trade counts with a linear trend per asset class and weekday."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.operators.dimensions import build_date_spine
from starledger.operators.joins import enrich
from starledger.plans.staging import stage_trades_between
from starledger.sources.raw import read_sources
from starledger.sources.schemas import ASSET_CLASSES


def count_daily_trades_by_class(
    trades: DataFrame, securities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count trades per asset class and day in a date range, filling missing counts with 0."""
    staged_trades = stage_trades_between(trades, start_date, end_date)
    counts = (
        enrich(staged_trades, securities, "security_id", ["asset_class"])
        .groupBy("asset_class", F.col("trade_date").alias("date_day"))
        .agg(F.count("*").alias("actual_count"))
    )
    date_spine = build_date_spine(trades.sparkSession, start_date, end_date)
    grid = date_spine.withColumn("asset_class", F.explode(F.lit(list(ASSET_CLASSES))))
    return grid.join(counts, ["asset_class", "date_day"], "left").fillna(0)


def forecast_linear_trends(counts: DataFrame, last_training_day: date) -> DataFrame:
    """Fit a linear regression per asset class and weekday, and predict past the training period."""
    x = F.datediff("date_day", F.lit(last_training_day))
    y_train = F.when(x <= 0, F.col("actual_count"))
    window = Window.partitionBy("asset_class", F.dayofweek("date_day"))
    trend = (
        F.regr_intercept(y_train, x).over(window)
        + F.regr_slope(y_train, x).over(window) * x
    )
    forecast = F.greatest(trend, F.lit(0.0)).alias("forecast_count")
    return counts.select("asset_class", "date_day", forecast, "actual_count").filter(
        x > 0
    )


def daily_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_training_day: date = date(2024, 1, 1),
    last_training_day: date = date(2025, 11, 21),
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily trade counts per asset class (four weeks by default), alongside actuals."""
    trades, securities = read_sources(spark, source_dir, "trades", "securities")
    end_date = last_training_day + timedelta(days=days_ahead)
    counts = count_daily_trades_by_class(
        trades, securities, first_training_day, end_date
    )
    return forecast_linear_trends(counts, last_training_day)
