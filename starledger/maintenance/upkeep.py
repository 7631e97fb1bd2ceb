"""End-to-end maintenance that applies each load strategy in turn to the warehouse fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.maintenance.batches import get_current_source
from starledger.maintenance.late_keys import repair_keys
from starledger.maintenance.trade_tables import reload_period
from starledger.plans.facts import (
    open_fact_table,
    load_extract,
    read_fact,
    rebuild_parent_dimensions,
)
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.raw import read_sources
from starledger.streaming.arrivals import run_available_now, read_source_stream
from starledger.streaming.marts import FactSink


def maintain_warehouse_fact(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Update the fact table with an incremental load, a backfill, a stream and a key repair.

    The first delta batch is loaded by high-water mark, and the date range is backfilled to pick up
    skipped rows. The remaining batches are streamed in, then missing surrogate keys are filled from
    the next extracts. A retry skips steps that are already committed.
    """
    root = resolve_output_folder(spark, out_dir)
    trades, delta = read_sources(spark, source_dir, "trades", "trades_delta")
    is_first_batch = F.col("batch_no") == delta.agg(F.min("batch_no")).first()[0]
    first_batch_df = delta.filter(is_first_batch)
    table = open_fact_table(spark, root)
    backfill_label = Label(f"backfill-{first_day}-{last_day}")

    # Rerunning these steps after the stream would restore stale rows.
    if not table.has_taken(backfill_label):
        loader = load_extract(spark, source_dir, root)
        loader.load(first_batch_df)
        source_df = get_current_source(trades, first_batch_df)
        reload_period(
            table, source_df, first_day, last_day, loader.transform, backfill_label
        )

    checkpoint_dir = files.join(root, "stream_later_batches")
    sink = FactSink(
        table,
        checkpoint_dir,
        *read_sources(spark, source_dir, "accounts", "securities"),
    )
    stream_df = read_source_stream(spark, source_dir, "trades_delta")
    run_available_now(stream_df.filter(~is_first_batch), sink, checkpoint_dir)

    next_extracts = read_sources(spark, source_dir, "accounts_next", "securities_next")
    repair_keys(table, **rebuild_parent_dimensions(root, *next_extracts))
    return read_fact(table)
