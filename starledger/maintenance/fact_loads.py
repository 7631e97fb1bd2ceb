"""Fact table load strategies: high-water mark, lookback, logged load and full refresh."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import from_epoch_micros
from starledger.maintenance.batches import Batch, get_current_source, split_into_batches
from starledger.operators.frames import create_literal_df, union_all
from starledger.operators.incremental import filter_after_high_water_mark
from starledger.plans.facts import (
    open_fact_table,
    load_extract,
    rebuild_dimensions_and_create_loader,
    read_fact,
)
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.journal import StagedLoad
from starledger.sources.loader import IncrementalLoader
from starledger.sources.parquet_table import ParquetTable
from starledger.sources.raw import read_source, read_sources
from starledger.sources.tables import replace_table

LOG_SCHEMA = """
    batch_no int, mark timestamp_ntz, source_rows bigint, passed_rows bigint,
    replaced_rows bigint, stored_rows bigint
"""


@dataclass(frozen=True)
class LoggedFactLoader:
    """Loads rows strictly after the high-water mark and logs metrics for each batch.

    A batch's rows and log entry are written before the commit and become visible only after it,
    so the fact table and the log stay consistent if a run is interrupted.
    """

    loader: IncrementalLoader
    log_dir: str

    def load(self, batch: Batch) -> None:
        """Load a batch, skipping it if it is already committed."""
        if not self.loader.table.has_taken(batch.label):
            self.loader.table.commit(self.prepare(batch))

    def prepare(self, batch: Batch) -> StagedLoad:
        """Stage a batch's fact rows and log entry without committing them."""
        high_water_mark = self.loader.mark()
        filtered_df = filter_after_high_water_mark(
            batch.rows, "trade_timestamp", high_water_mark
        )
        incoming_df = materialize(self.loader.transform(filtered_df))
        metrics_df = _compute_merge_metrics(
            self.loader.table, batch.rows, filtered_df, incoming_df
        )
        log_entry_df = metrics_df.select(
            F.lit(batch.number).alias("batch_no"),
            from_epoch_micros(F.lit(high_water_mark).cast("long")).alias("mark"),
            "*",
        )
        replace_table(log_entry_df, files.join(self.log_dir, batch.label.name))
        return self.loader.table.prepare_merge(incoming_df, batch.label)

    def log(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the log entries for the given batches, excluding uncommitted ones."""
        table = self.loader.table
        committed_labels = [
            batch.label.name for batch in batches if table.has_taken(batch.label)
        ]
        if not committed_labels:
            return create_literal_df(table.spark, [], LOG_SCHEMA)
        log_paths = [files.join(self.log_dir, name) for name in committed_labels]
        return table.spark.read.schema(LOG_SCHEMA).parquet(*log_paths)


def fact_trades_incremental(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Build the fact table, then upsert each batch's trades after the high-water mark.

    Each load reads the new trades and the existing IDs, and rewrites only the month partitions
    containing a replaced trade. Late-arriving trades and corrections with an unchanged timestamp
    are skipped; see ``skipped_trades``.
    """
    loader = load_extract(spark, source_dir, resolve_output_folder(spark, out_dir))
    for batch in split_into_batches(read_source(spark, source_dir, "trades_delta")):
        loader.load(batch.rows, lookback=lookback)
    return read_fact(loader.table)


def fact_trades_lookback(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load the fact table incrementally with a lookback window to capture late-arriving trades."""
    return fact_trades_incremental(spark, source_dir, out_dir, lookback)


def fact_load_resume(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted incremental load, resume it, and return the load log.

    The first attempt stops with the middle batch staged but uncommitted. The second resumes from
    persisted state alone and produces the same fact table and log as an uninterrupted run.
    """
    root = resolve_output_folder(spark, out_dir)
    log_dir = files.join(root, "fact_load_log")
    batches = split_into_batches(read_source(spark, source_dir, "trades_delta"))
    loader = load_extract(spark, source_dir, root)

    interrupted_loader = LoggedFactLoader(loader, log_dir)
    midpoint = len(batches) // 2
    for batch in batches[:midpoint]:
        interrupted_loader.load(batch)
    if batches and not loader.table.has_taken(batches[midpoint].label):
        interrupted_loader.prepare(batches[midpoint])

    resumed_loader = LoggedFactLoader(
        replace(loader, table=open_fact_table(spark, root)), log_dir
    )
    for batch in batches:
        resumed_loader.load(batch)
    return resumed_loader.log(batches)


def fact_trades_full_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table from the current source state and the next dimension extracts.

    This picks up everything incremental loads miss: late-arriving trades, corrections, and the
    surrogate keys of late-arriving accounts and securities.
    """
    root = resolve_output_folder(spark, out_dir)
    if not open_fact_table(spark, root).exists():
        load_extract(spark, source_dir, root)
    trades, delta, accounts, securities = read_sources(
        spark, source_dir, "trades", "trades_delta", "accounts_next", "securities_next"
    )
    loader = rebuild_dimensions_and_create_loader(root, accounts, securities)
    loader.load(get_current_source(trades, delta), full_refresh=True)
    return read_fact(loader.table)


def _compute_merge_metrics(
    fact_table: ParquetTable,
    source_df: DataFrame,
    filtered_df: DataFrame,
    incoming_df: DataFrame,
) -> DataFrame:
    """Compute a batch's source, passed, replaced and post-merge row counts in one aggregation."""
    marker_dfs = [
        source_df.select(F.lit(1).alias("source")),
        filtered_df.select(F.lit(1).alias("passed")),
        incoming_df.select(F.lit(1).alias("written")),
        fact_table.read().select(F.lit(1).alias("written")),
        fact_table.read_matching(incoming_df).select(F.lit(1).alias("replaced")),
    ]
    return union_all(marker_dfs).agg(
        F.count("source").alias("source_rows"),
        F.count("passed").alias("passed_rows"),
        F.count("replaced").alias("replaced_rows"),
        (F.count("written") - F.count("replaced")).alias("stored_rows"),
    )
