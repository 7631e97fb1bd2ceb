"""Streaming metrics for the trade feed: data quality failures per batch and hourly volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import (
    from_epoch_micros,
    timedelta_to_micros,
    period_number,
)
from starledger.functions.nulls import all_present
from starledger.functions.trading import gross_value
from starledger.operators.frames import sum_by_key, union_all
from starledger.operators.skew import broadcast_if_small
from starledger.quality.screening import (
    build_failure_conditions,
    join_parent_attributes,
)
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.parquet_table import (
    ParquetTable,
    Partitioning,
    partition_by_id_range,
)
from starledger.sources.raw import read_source, read_sources
from starledger.streaming.arrivals import run_available_now, read_source_stream

FAILURES_SCHEMA = """
    batch_no int, row_count bigint, missing_id bigint, unknown_account bigint,
    unknown_security bigint, bad_date bigint, bad_type bigint, before_opened bigint,
    repeated_ids bigint
"""
BATCH_TRADE_KEYS = ["batch_no", "trade_id"]
ID_COUNTS_SCHEMA = "batch_no int, trade_id bigint, sightings bigint"
VOLUME_SCHEMA = """
    hour_start timestamp_ntz, currency string, trade_count bigint, gross_value decimal(28,2)
"""
HOUR = timedelta(hours=1)


class FailureCountSink:
    """Accumulates data quality failures per ``batch_no``, which may span many micro-batches."""

    def __init__(self, root: str, accounts: DataFrame, securities: DataFrame):
        spark = accounts.sparkSession
        self.accounts = accounts
        self.securities = securities
        failures_path = files.join(root, "failures")
        ids_path = files.join(root, "ids")
        by_range = partition_by_id_range("batch_no")
        by_batch = Partitioning("batch", "batch_no", lambda batch_no: batch_no)
        self.table = ParquetTable(
            spark, failures_path, FAILURES_SCHEMA, ["batch_no"], by_range
        )
        self.ids = ParquetTable(
            spark, ids_path, ID_COUNTS_SCHEMA, BATCH_TRADE_KEYS, by_batch
        )

    def __call__(self, batch_df: DataFrame, label: Label) -> None:
        conditions = {
            "missing_id": F.col("trade_id").isNull(),
            **build_failure_conditions(),
        }
        failure_counts = [
            F.count_if(cond).alias(name) for name, cond in conditions.items()
        ]
        new_failures = (
            join_parent_attributes(batch_df, self.accounts, self.securities)
            .groupBy("batch_no")
            .agg(F.count("*").alias("row_count"), *failure_counts)
        )
        id_counts = self._sightings(batch_df.filter(all_present("trade_id")))
        new_duplicates = id_counts.groupBy("batch_no").agg(
            F.count_if((F.col("earlier") < 2) & (F.col("sightings") >= 2)).alias(
                "repeated_ids"
            )
        )
        combined = union_all([self.table.read(), new_failures, new_duplicates])
        # Commit the failure counts first, because they depend on the ID table's pre-merge state.
        self.table.replace(sum_by_key(combined, ["batch_no"]), label)
        self.ids.merge(id_counts, label)

    def _sightings(self, trades: DataFrame) -> DataFrame:
        """Return the updated and previous counts of each incoming trade ID within its batch."""
        existing = self.ids.read_matching(trades)
        incoming = trades.select(*BATCH_TRADE_KEYS, F.lit(1).alias("sightings"))
        combined = union_all(
            [existing.withColumn("earlier", F.col("sightings")), incoming]
        )
        return sum_by_key(combined, BATCH_TRADE_KEYS)


class HourlyVolumeSink:
    """Upserts the hourly totals updated by each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        path = files.join(root, "hourly_volume")
        keys = ["hour_start", "currency"]
        by_year = Partitioning("year", "hour_start", F.year)
        self.table = ParquetTable(
            spark, path, VOLUME_SCHEMA, keys, by_year, match_nulls=True
        )

    def __call__(self, updated_totals: DataFrame, label: Label) -> None:
        # The totals are absolute, so the upsert is idempotent. Skipping a replayed batch by label
        # would leave Spark's state store unwritten for that batch.
        self.table.merge(updated_totals)


def compute_hourly_volume(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate a streaming or static DataFrame of raw trades by hour and currency.

    Streaming state is one row per hour and currency, so it stays small without a watermark.
    """
    currencies = securities.select("security_id", "currency").distinct()
    totals = (
        trades.filter(all_present("trade_timestamp"))
        .join(broadcast_if_small(currencies), "security_id", "left")
        .groupBy(
            period_number(F.col("trade_timestamp"), HOUR).alias("hour"), "currency"
        )
        .agg(F.count("*").alias("trade_count"), gross_value().alias("gross_value"))
    )
    hour_start = from_epoch_micros(F.col("hour") * timedelta_to_micros(HOUR))
    return totals.select(
        hour_start.alias("hour_start"), "currency", "trade_count", "gross_value"
    )


def stream_trade_checks(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the fact table's data quality checks on incoming trades and count failures per batch."""
    root = files.join(resolve_output_folder(spark, out_dir), "stream_trade_checks")
    accounts, securities = read_sources(
        spark, source_dir, "accounts_next", "securities_next"
    )
    sink = FailureCountSink(root, accounts, securities)
    run_available_now(read_source_stream(spark, source_dir, "trades_delta"), sink, root)
    return sink.table.read()


def stream_hourly_volume(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly trade counts and gross values per currency, including late trades."""
    root = files.join(resolve_output_folder(spark, out_dir), "stream_hourly_volume")
    securities = read_source(spark, source_dir, "securities")
    sink = HourlyVolumeSink(spark, root)
    run_available_now(
        compute_hourly_volume(
            read_source_stream(spark, source_dir, "trades"), securities
        ),
        sink,
        root,
    )
    return sink.table.read()
