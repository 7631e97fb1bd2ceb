"""Streaming positions and trading sessions per account.

Both require the full history. State is kept in Parquet tables rather than Spark's state store,
where it would grow without bound on the executors and a hot account would overload a single task.
The tables are partitioned so that each micro-batch reads only the affected months or accounts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import (
    from_epoch_micros,
    timedelta_to_micros,
    period_number,
)
from starledger.functions.nulls import all_present, null_as_false
from starledger.functions.trading import is_sell, signed_quantity
from starledger.maintenance.batches import partition_by_month, open_trade_table
from starledger.operators.frames import sum_by_key
from starledger.operators.joins import join_on_keys, skew_aware_join
from starledger.operators.sieve import apply_bloom_filter
from starledger.portfolio.positions import HOLDING_KEYS, filter_movements
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.parquet_table import ParquetTable, partition_by_id_range
from starledger.sources.schemas import TRADES_SCHEMA
from starledger.streaming.arrivals import run_available_now, read_source_stream

SEEN_SCHEMA = f"{TRADES_SCHEMA}, first_seen_in string"
POSITIONS_SCHEMA = (
    "account_id bigint, security_id bigint, trade_count bigint, net_units bigint"
)

# Session times are stored in epoch microseconds.
SESSIONS_SCHEMA = """
    account_id bigint, session_start bigint, session_end bigint, trade_count bigint,
    sell_count bigint
"""


class PositionSink:
    """Deduplicates trade rows across micro-batches and applies each to its position once."""

    def __init__(self, spark: SparkSession, root: str):
        path = files.join(root, "positions")
        by_account = partition_by_id_range("account_id")
        self.table = ParquetTable(
            spark, path, POSITIONS_SCHEMA, HOLDING_KEYS, by_account
        )
        self.seen = open_trade_table(
            spark, files.join(root, "seen"), SEEN_SCHEMA, keys=[]
        )

    def __call__(self, batch_df: DataFrame, label: Label) -> None:
        trades = filter_movements(batch_df)
        # Persist new rows with the batch label first, so a retry identifies the same rows as new.
        self.seen.merge(
            self._unseen(trades).withColumn("first_seen_in", F.lit(label.name)), label
        )
        new_df = self.seen.read_partitions_of(trades).filter(
            F.col("first_seen_in") == label.name
        )
        deltas = new_df.select(
            *HOLDING_KEYS,
            F.lit(1).alias("trade_count"),
            signed_quantity().alias("net_units"),
        )
        existing = self.table.read_matching(deltas)
        self.table.merge(sum_by_key(existing.unionByName(deltas), HOLDING_KEYS), label)

    def _unseen(self, df: DataFrame) -> DataFrame:
        seen_df = self.seen.read_matching(df, df.columns, null_safe=True).select(
            df.columns
        )
        return join_on_keys(
            df.distinct(), seen_df, df.columns, "left_anti", null_safe=True
        )


class SessionSink:
    """Merges each micro-batch into the existing sessions, updating only those affected."""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta):
        path = files.join(root, "sessions")
        keys = ["account_id", "session_start"]
        by_month = partition_by_month("end_month", "session_end")
        self.table = ParquetTable(spark, path, SESSIONS_SCHEMA, keys, by_month)
        self.gap = gap

    def __call__(self, batch_df: DataFrame, label: Label) -> None:
        trades = batch_df.filter(all_present("account_id", "trade_timestamp"))
        affected = (
            self._touched_by(trades) if self.table.exists() else self.table.read()
        )
        sessions = merge_partial_sessions(
            build_partial_sessions(trades, self.gap).unionByName(affected), self.gap
        )
        self.table.merge(sessions, label, deletes=affected)

    def _touched_by(self, trades: DataFrame) -> DataFrame:
        """Find sessions within ``gap`` of each account's new trade span, pruning earlier months."""
        bounds = materialize(
            trades.groupBy("account_id").agg(
                (F.min("trade_timestamp") - timedelta_to_micros(self.gap)).alias(
                    "earliest"
                ),
                (F.max("trade_timestamp") + timedelta_to_micros(self.gap)).alias(
                    "latest"
                ),
            )
        )
        first_month = bounds.agg(
            self.table.partitioning.derive(F.min("earliest"))
        ).first()[0]
        candidates = apply_bloom_filter(
            self.table.read(F.col("end_month") >= first_month), bounds, ["account_id"]
        )
        overlaps = F.greatest("session_start", "earliest") <= F.least(
            "session_end", "latest"
        )
        return materialize(
            skew_aware_join(
                candidates, bounds, ["account_id"], "left_semi", where=overlaps
            )
        )


def build_partial_sessions(trades: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each account's trades into tumbling windows of length ``gap``.

    Trades in one window always share a session, so even a hot account yields one row per window.
    """
    trade_time = F.col("trade_timestamp")
    return (
        trades.groupBy("account_id", period_number(trade_time, gap).alias("period"))
        .agg(
            F.min(trade_time).alias("session_start"),
            F.max(trade_time).alias("session_end"),
            F.count("*").alias("trade_count"),
            F.count_if(is_sell()).alias("sell_count"),
        )
        .drop("period")
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each account's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("account_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = null_as_false(
        F.col("session_start") - max_prior_end > timedelta_to_micros(gap)
    )
    return (
        partial_sessions.withColumn("follows_a_gap", exceeds_gap)
        .withColumn("session", F.count_if("follows_a_gap").over(window))
        .groupBy("account_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("sell_count").alias("sell_count"),
        )
        .drop("session")
    )


def stream_positions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain current positions from a trade feed with at-least-once delivery."""
    root = files.join(resolve_output_folder(spark, out_dir), "stream_positions")
    sink = PositionSink(spark, root)
    run_available_now(read_source_stream(spark, source_dir, "trades"), sink, root)
    return sink.table.read()


def stream_trading_sessions(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize incoming trades per account, ending a session when inactivity exceeds ``gap``.

    A late trade can extend an existing session or merge two sessions.
    """
    root = files.join(resolve_output_folder(spark, out_dir), "stream_trading_sessions")
    sink = SessionSink(spark, root, gap)
    run_available_now(read_source_stream(spark, source_dir, "trades"), sink, root)
    times = {
        name: from_epoch_micros(F.col(name))
        for name in ("session_start", "session_end")
    }
    return sink.table.read().withColumns(times)
