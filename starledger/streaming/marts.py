"""Streaming upserts into the trade fact table and the customer dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import all_present
from starledger.maintenance.dimension_updates import VERSION_SCHEMA
from starledger.operators.dimensions import get_effective_versions
from starledger.operators.frames import get_latest_per_key
from starledger.operators.joins import join_on_keys
from starledger.operators.skew import measured
from starledger.plans.dimensions import (
    account_dimension,
    security_dimension,
    format_valid_to_as_string,
)
from starledger.plans.facts import (
    fact_rows_by_month,
    open_fact_table,
    read_fact,
    with_fact_keys,
)
from starledger.quality.screening import TRADE_PRECEDENCE
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.parquet_table import ParquetTable, partition_by_id_range
from starledger.sources.raw import read_sources
from starledger.streaming.arrivals import (
    run_available_now,
    read_source_stream,
    write_rejected_rows,
)

# Sentinel that ranks rows with a null batch number below those of any batch.
MIN_BATCH_NO = -(2**63)


class FactSink:
    """Upserts one fact row per trade ID, chosen by highest batch, then by ``TRADE_PRECEDENCE``.

    Streamed rows always replace rows from other loaders. Rejected rows are written under ``root``.
    """

    def __init__(
        self, table: ParquetTable, root: str, accounts: DataFrame, securities: DataFrame
    ):
        self.table, self.root = table, root
        self.dim_account = account_dimension(accounts.distinct())
        self.dim_security = security_dimension(securities.distinct())

    def __call__(self, batch_df: DataFrame, label: Label) -> None:
        has_id = all_present("trade_id")
        rank = F.struct("streamed_batch", *TRADE_PRECEDENCE)
        write_rejected_rows(batch_df.filter(~has_id), self.root, label)
        latest = get_latest_per_key(
            batch_df.filter(has_id), ["trade_id"], ["batch_no", *TRADE_PRECEDENCE]
        )
        dimensions = self.dim_account, self.dim_security
        batch_cols = {"streamed_batch": F.coalesce("batch_no", F.lit(MIN_BATCH_NO))}
        if not self.table.exists():
            upserts = fact_rows_by_month(measured(latest), *dimensions).withColumns(
                batch_cols
            )
            self.table.replace(upserts, label, gathered=True)
            return
        upserts = with_fact_keys(latest, *dimensions).withColumns(batch_cols)
        incoming_keys = batch_df.select(F.col("trade_id").alias("trade_bk"))
        existing = self.table.read_matching(incoming_keys).filter(
            all_present("streamed_batch")
        )
        existing = existing.select("trade_bk", rank.alias("stored_rank"))
        is_stale = rank <= F.col("stored_rank")
        upserts = join_on_keys(
            upserts, existing, self.table.keys, "left_anti", where=is_stale
        )
        self.table.merge(upserts, label)


class CustomerVersionSink:
    """Maintains one version per customer and day, recomputing only the customers in each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        path = files.join(root, "dim_customer")
        key = "customer_bk"
        self.table = ParquetTable(
            spark, path, VERSION_SCHEMA, [key], partition_by_id_range(key)
        )

    def __call__(self, batch_df: DataFrame, label: Label) -> None:
        is_valid = all_present("customer_id", "valid_from")
        write_rejected_rows(batch_df.filter(~is_valid), self.root, label)
        incoming = batch_df.filter(is_valid).withColumnRenamed(
            "customer_id", "customer_bk"
        )
        existing = self.table.read_matching(incoming).select(*incoming.columns)
        versions = get_effective_versions(
            existing.union(incoming), "customer_bk", "customer_history_id"
        )
        version_key = surrogate_key("customer_bk", "valid_from")
        self.table.merge(versions.withColumn("customer_sk", version_key), label)


def stream_fact_trades(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming trade files into the fact table, including late trades and corrections.

    Writes to the warehouse at ``out_dir``, and a rerun processes only new files. Rows without a
    trade ID are quarantined.
    """
    warehouse = resolve_output_folder(spark, out_dir)
    root = files.join(warehouse, "stream_fact_trades")
    table = open_fact_table(spark, warehouse)
    sink = FactSink(
        table, root, *read_sources(spark, source_dir, "accounts", "securities")
    )
    run_available_now(
        read_source_stream(spark, source_dir, "trades", "trades_delta"), sink, root
    )
    return read_fact(table)


def stream_dim_customer(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from the change feed.

    A late version splits the validity interval it falls in. Rows without a customer ID or an
    effective date are quarantined. A rerun with the same ``out_dir`` processes only new files.
    """
    root = files.join(resolve_output_folder(spark, out_dir), "stream_dim_customer")
    sink = CustomerVersionSink(spark, root)
    run_available_now(
        read_source_stream(spark, source_dir, "customer_history"), sink, root
    )
    return format_valid_to_as_string(sink.table.read().drop("customer_history_id"))
