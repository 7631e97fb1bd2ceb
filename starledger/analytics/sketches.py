"""Sketch-based estimates for metrics that would otherwise shuffle or sort every trade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import month_start
from starledger.functions.nulls import all_present
from starledger.functions.trading import gross_amount, has_value
from starledger.operators.joins import enrich
from starledger.plans.staging import stage_trades_between
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.raw import read_source, read_sources
from starledger.sources.tables import replace_table

# A HyperLogLog sketch with 2^15 registers takes at most 32 KiB and has a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Cap the number of partial sketches: each scan task builds one, and a single task merges all of
# them for a group.
MAX_SUMMARIES = 8192


def build_monthly_account_sketches(trades: DataFrame) -> DataFrame:
    """Compute each month's trade count and a mergeable HyperLogLog sketch of its account IDs."""
    return (
        stage_trades_between(trades.filter(all_present("account_id")))
        .coalesce(MAX_SUMMARIES)
        .groupBy(month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.count("*").alias("trade_count"),
            F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct account counts at each grain by merging monthly sketches."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("month_start", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "trade_count", "accounts")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
        )
    )


def estimate_value_quantiles(
    trades: DataFrame, securities: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate trade value percentiles by asset class and currency, using one sketch per group."""
    group_columns = ["asset_class", "currency"]
    estimates = F.percentile_approx(
        gross_amount(), [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        enrich(trades.filter(has_value()), securities, "security_id", group_columns)
        .coalesce(MAX_SUMMARIES)
        .groupBy(group_columns)
        .agg(F.count("*").alias("trade_count"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percents)))
        .select(
            *group_columns, "trade_count", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select(*group_columns, "percent", "trade_count", "estimate")
    )


def find_heavy_hitters(trades: DataFrame, min_share: float) -> DataFrame:
    """Find the accounts and securities with at least ``min_share`` of the rows.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass
    counts only those candidates, which gives exact counts without a shuffle by account.
    """
    ids = trades.select("account_id", "security_id").toDF("account", "security")
    frequent_items = (
        ids.coalesce(MAX_SUMMARIES).freqItems(ids.columns, min_share / 2).first()
    )
    candidates = [
        key_id for key_ids in frequent_items for key_id in key_ids if key_id is not None
    ]
    key_id = F.col("key_id")
    row_count = F.col("estimated_rows")
    return (
        ids.unpivot([], ids.columns, "key_type", "key_id")
        .filter(key_id.isNotNull())
        .groupBy("key_type", F.when(key_id.isin(candidates), key_id).alias("key_id"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum(row_count).over(Window.partitionBy("key_type")))
        .filter(key_id.isNotNull() & (row_count / F.col("total_rows") >= min_share))
    )


def approx_active_accounts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate active accounts per period."""
    sketches = build_monthly_account_sketches(read_source(spark, source_dir, "trades"))
    path = files.join(resolve_output_folder(spark, out_dir), "monthly_account_sketches")
    return estimate_active_accounts(replace_table(sketches, path))


def approx_trade_size_quantiles(
    spark: SparkSession, source_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the distribution of trade values per asset class and currency."""
    return estimate_value_quantiles(
        *read_sources(spark, source_dir, "trades", "securities"), percents
    )


def approx_heavy_hitters(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the accounts and securities that dominate trading, with their trade counts."""
    return find_heavy_hitters(read_source(spark, source_dir, "trades"), min_share)
