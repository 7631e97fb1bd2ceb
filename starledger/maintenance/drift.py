"""Drift analysis: which rows a strict high-water mark load ingests, and which it silently skips."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import from_epoch_micros, timedelta_to_micros
from starledger.functions.nulls import null_as_false, sum_or_zero
from starledger.maintenance.batches import get_current_source, raw_trade_month
from starledger.operators.frames import (
    aggregate_into_rows,
    create_literal_df,
    union_all,
)
from starledger.operators.incremental import (
    get_high_water_mark,
    filter_after_high_water_mark,
)
from starledger.operators.joins import skew_aware_join, semi_join, anti_join
from starledger.plans.staging import stage_trades
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_sources

# Sentinel for rows from the initial extract; lower than any real batch number.
INITIAL_BATCH_NO = -(2**32)


def with_watermarks(trades: DataFrame, delta: DataFrame) -> DataFrame:
    """Add each row's watermark as ``mark``: the latest timestamp received before its batch.

    Collects one timestamp per batch to the driver to compute the watermarks.
    """
    latest_per_batch = delta.groupBy("batch_no").agg(F.max("trade_timestamp")).collect()
    watermark, watermarks = get_high_water_mark(trades, "trade_timestamp"), []
    for batch_no, latest_ts in sorted(latest_per_batch):
        watermarks.append((batch_no, watermark))
        watermark = max(
            (ts for ts in (watermark, latest_ts) if ts is not None), default=None
        )
    watermarks_df = create_literal_df(
        delta.sparkSession, watermarks, "batch_no int, mark bigint"
    )
    return skew_aware_join(delta, watermarks_df, ["batch_no"])


def passes_watermark() -> Column:
    """Return a predicate for the ``with_watermarks`` rows that a strict incremental load ingests."""
    return F.col("mark").isNull() | null_as_false(
        F.col("trade_timestamp") > F.col("mark")
    )


def classify_skipped(trades: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the batch rows skipped by the watermark, with the reason and whether data was lost."""
    skipped = with_watermarks(trades, delta).filter(~passes_watermark())
    all_trades = trades.withColumn("batch_no", F.lit(INITIAL_BATCH_NO)).unionByName(
        delta
    )
    # Filter to the skipped ids first to avoid aggregating all trades.
    row_first_seen = materialize(
        semi_join(all_trades, skipped, ["trade_id"], null_safe=True)
        .groupBy(trades.columns)
        .agg(F.min("batch_no").alias("row_batch"))
    )
    id_first_seen = row_first_seen.groupBy("trade_id").agg(
        F.min("row_batch").alias("id_batch")
    )
    with_first_seen = skew_aware_join(
        skipped, row_first_seen, trades.columns, null_safe=True
    )
    trade_ts = F.col("trade_timestamp")
    batch_no = F.col("batch_no")
    return skew_aware_join(with_first_seen, id_first_seen, ["trade_id"]).select(
        batch_no,
        "trade_id",
        from_epoch_micros(trade_ts).alias("trade_timestamp"),
        (F.col("mark") - trade_ts).alias("lag_micros"),
        F.when(trade_ts.isNull(), "no_time")
        .when(trade_ts == F.col("mark"), "at_mark")
        .otherwise("late")
        .alias("reason"),
        F.when(F.col("row_batch") < batch_no, "resent")
        .when(F.col("id_batch") < batch_no, "correction")
        .otherwise("new")
        .alias("kind"),
    )


def compute_monthly_drift(trades: DataFrame, delta: DataFrame) -> DataFrame:
    """Compare the current source state with the result of strict loads, row by row, per month.

    Trades that appear in no batch are identical on both sides, so they are only counted. Only the
    remaining trades are shuffled for the comparison.
    """
    affected = materialize(semi_join(trades, delta, ["trade_id"]))
    loaded_delta = (
        with_watermarks(trades, delta).filter(passes_watermark()).drop("mark")
    )
    tagged_dfs = [
        get_current_source(affected, delta).withColumn("source", F.lit(1)),
        get_current_source(affected, loaded_delta).withColumn("loaded", F.lit(1)),
    ]
    row_counts = (
        union_all(tagged_dfs)
        .groupBy(trades.columns)
        .agg(F.count("source").alias("source"), F.count("loaded").alias("loaded"))
    )
    unaffected = anti_join(trades, delta, ["trade_id"])
    count_diff = F.col("source") - F.col("loaded")
    return (
        row_counts.unionByName(
            unaffected.withColumns({"source": F.lit(1), "loaded": F.lit(1)})
        )
        .groupBy(raw_trade_month().alias("month_start"))
        .agg(
            F.sum("source").alias("source_rows"),
            F.sum("loaded").alias("loaded_rows"),
            sum_or_zero(F.when(count_diff > 0, count_diff)).alias("missing_rows"),
            sum_or_zero(F.when(count_diff < 0, -count_diff)).alias("stale_rows"),
            F.bool_and(count_diff == 0).alias("in_step"),
        )
    )


def trades_after_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the next incremental load: pending trades after the initial extract's watermark."""
    trades, delta = read_sources(spark, source_dir, "trades", "trades_delta")
    watermark = get_high_water_mark(trades, "trade_timestamp")
    staged = stage_trades(
        filter_after_high_water_mark(delta, "trade_timestamp", watermark)
    )
    return staged.withColumn("mark", from_epoch_micros(F.lit(watermark).cast("long")))


def skipped_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the incoming trades skipped by the strict watermark.

    ``kind`` distinguishes harmless resent duplicates from lost corrections and new trades, and
    ``lag_micros`` shows the lookback window needed to recover them.
    """
    return classify_skipped(*read_sources(spark, source_dir, "trades", "trades_delta"))


def lookback_recovery(
    spark: SparkSession,
    source_dir: str,
    hours: Sequence[int] = (1, 24, 72, 168, 720, 8760),
) -> DataFrame:
    """Count the lost rows each lookback window recovers, and the resent duplicates it reloads.

    Lag is measured from the strict-load watermarks. Rows with a null timestamp are never recovered.
    """
    skipped = classify_skipped(
        *read_sources(spark, source_dir, "trades", "trades_delta")
    )
    is_lost = F.col("kind") != "resent"

    def build_metrics(lookback_hours: int) -> dict[str, Column]:
        in_window = null_as_false(
            F.col("lag_micros") < timedelta_to_micros(timedelta(hours=lookback_hours))
        )
        return {
            "lookback_hours": F.lit(lookback_hours),
            "recovered_rows": F.count_if(is_lost & in_window),
            "still_lost_rows": F.count_if(is_lost & ~in_window),
            "resent_rows": F.count_if(~is_lost & in_window),
        }

    return aggregate_into_rows(skipped, map(build_metrics, hours))


def reconcile_loaded_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the monthly drift of incremental loads from the source, to find periods to backfill."""
    return compute_monthly_drift(
        *read_sources(spark, source_dir, "trades", "trades_delta")
    )
