"""Upserts and backfills for raw trade tables, and incrementally maintained monthly totals."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import (
    falls_between,
    from_epoch_micros,
    month_key,
    to_epoch_micros,
)
from starledger.functions.money import money
from starledger.functions.nulls import is_distinct_from, sum_or_zero
from starledger.functions.trading import trade_cents
from starledger.maintenance.batches import (
    get_current_source,
    split_into_batches,
    raw_trade_month,
    open_trade_table,
)
from starledger.operators.frames import sum_by_key, union_all
from starledger.operators.joins import skew_aware_join
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.journal import Label, StagedLoad
from starledger.sources.parquet_table import ParquetTable, Partitioning
from starledger.sources.raw import read_sources
from starledger.sources.schemas import TRADE_BATCHES_SCHEMA, TRADES_SCHEMA

TOTALS_SCHEMA = """
    month_start date, security_id bigint, trade_count bigint, total_quantity bigint,
    gross_value decimal(28,2)
"""
TOTALS_KEY = ["month_start", "security_id"]


def reload_period(
    table: ParquetTable,
    source_df: DataFrame,
    first_day: date,
    last_day: date,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    label: Label | None = None,
) -> None:
    """Overwrite a date range of a trade or fact table from the source in a single commit.

    If a trade's timestamp moved into the range, its old row is deleted from whichever partition
    holds it. Rows and files in other month partitions are otherwise unchanged.
    """

    def is_in_period(df: DataFrame) -> Column:
        micros = to_epoch_micros(
            F.col("trade_timestamp"), df.schema["trade_timestamp"].dataType
        )
        return falls_between(micros, first_day, last_day)

    month_filter = F.col("trade_month").between(
        *(month_key(F.lit(d)) for d in (first_day, last_day))
    )
    incoming_df = transform(source_df.filter(is_in_period(source_df)))
    table.merge(
        incoming_df, label, delete_where=month_filter & is_in_period(table.read())
    )


def compute_monthly_totals(trades: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate raw trades by month and security; ``sign=-1`` negates the totals for retraction."""
    return trades.groupBy(raw_trade_month().alias("month_start"), "security_id").agg(
        (sign * F.count("*")).alias("trade_count"),
        (sign * sum_or_zero("quantity")).alias("total_quantity"),
        money(sign * F.sum(trade_cents())).alias("gross_value"),
    )


class TradeLedger:
    """An append-only, merge-on-read table of raw trades keyed by trade ID.

    Each merge is appended with the next ``load_no``. Reads return the rows from each trade's latest
    load, plus all rows with a null ID. Superseded rows remain on disk.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = open_trade_table(
            spark, path, f"{TRADES_SCHEMA}, load_no bigint", keys=()
        )

    def merge(self, df: DataFrame, label: Label) -> None:
        """Upsert the trades in ``df``, unless the label is already committed."""
        if not self._table.has_taken(label):
            last_load = self._table.read().agg(F.max("load_no")).first()[0] or 0
            self.commit(
                self._table.stage_merge(
                    df.withColumn("load_no", F.lit(last_load + 1)), label
                )
            )

    def commit(self, staged_load: StagedLoad) -> None:
        """Commit a staged merge."""
        self._table.commit(staged_load)

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._table.read())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the trade IDs in ``keys_df``."""
        return self._current(
            materialize(self._table.read_matching(keys_df, ["trade_id"]))
        )

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("trade_id").agg(F.max("load_no").alias("latest"))
        is_superseded = is_distinct_from(F.col("load_no"), F.col("latest"))
        return skew_aware_join(
            df, latest_df, ["trade_id"], "left_anti", where=is_superseded
        ).drop("load_no")


class MonthlyTotals:
    """Persisted totals by month and security, plus the trade ledger needed for retractions."""

    def __init__(self, spark: SparkSession, root: str):
        year_partitioning = Partitioning("year", "month_start", F.year)
        path = files.join(root, "totals")
        self.totals = ParquetTable(
            spark, path, TOTALS_SCHEMA, TOTALS_KEY, year_partitioning
        )
        self.trades = TradeLedger(spark, files.join(root, "trades"))

    def apply(self, batch_df: DataFrame, label: Label) -> None:
        """Add a batch of trades to the totals and retract the rows it supersedes.

        The totals are committed first, while the superseded rows are still readable. If a run fails
        between the two commits, the label prevents the retry from double-counting the batch.
        """
        if not self.totals.has_taken(label):
            retractions_df = compute_monthly_totals(
                self.trades.read_matching(batch_df), sign=-1
            )
            combined_df = union_all(
                [self.totals.read(), compute_monthly_totals(batch_df), retractions_df]
            )
            updated_df = sum_by_key(combined_df, TOTALS_KEY)
            self.totals.replace(updated_df.filter(F.col("trade_count") > 0), label)
        self.trades.merge(batch_df, label)


def merge_trades(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the initial trades, then upsert every batch by trade ID regardless of timestamp.

    ``batch_no`` identifies each row's source batch and is null for the initial extract.
    """
    trades, delta = read_sources(spark, source_dir, "trades", "trades_delta")
    path = files.join(resolve_output_folder(spark, out_dir), "merged_trades")
    table = open_trade_table(spark, path, TRADE_BATCHES_SCHEMA)
    table.replace(
        trades.withColumn("batch_no", F.lit(None)), Label.checked("initial", trades)
    )
    for batch in split_into_batches(delta):
        table.merge(batch.rows, batch.label)
    return table.read()


def backfill_trade_period(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Backfill a date range of the trade table from the current source state.

    This repairs the range without a full refresh. ``reloaded`` flags the backfilled rows.
    """
    trades, delta = read_sources(spark, source_dir, "trades", "trades_delta")
    path = files.join(resolve_output_folder(spark, out_dir), "backfilled_trades")
    table = open_trade_table(spark, path, f"{TRADES_SCHEMA}, reloaded boolean")
    if not table.exists():
        table.replace(trades.withColumn("reloaded", F.lit(False)))
    source_df = get_current_source(trades, delta).withColumn("reloaded", F.lit(True))
    reload_period(table, source_df, first_day, last_day)
    return table.read().withColumn(
        "trade_timestamp", from_epoch_micros(F.col("trade_timestamp"))
    )


def monthly_totals_incremental(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly totals per security as batches insert, correct and move trades."""
    trades, delta = read_sources(spark, source_dir, "trades", "trades_delta")
    store = MonthlyTotals(
        spark, files.join(resolve_output_folder(spark, out_dir), "monthly_totals")
    )
    store.apply(trades, Label.checked("initial", trades))
    for batch in split_into_batches(delta):
        store.apply(batch.rows, batch.label)
    return store.totals.read()
