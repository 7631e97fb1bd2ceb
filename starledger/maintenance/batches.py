"""Numbered batches of raw trades, and the target table they are merged into."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_from_epoch_micros, month_key, month_start
from starledger.operators.incremental import upsert_batches
from starledger.sources.journal import Label, fingerprint
from starledger.sources.parquet_table import ParquetTable, Partitioning


class Batch(NamedTuple):
    """The rows from one extract, and the label that identifies them in a table's journal."""

    number: int
    rows: DataFrame
    label: Label


def split_into_batches(delta: DataFrame) -> list[Batch]:
    """Split rows by ascending ``batch_no``, collecting only batch numbers and fingerprints."""
    return [
        Batch(
            batch_no,
            delta.filter(F.col("batch_no") == batch_no),
            Label(f"batch-{batch_no}", content_hash),
        )
        for batch_no, content_hash in sorted(
            delta.groupBy("batch_no").agg(fingerprint(delta)).collect()
        )
    ]


def get_current_source(trades: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the current source state: each trade's latest version, plus all rows with a null id."""
    return upsert_batches(trades, delta, ["trade_id"], "batch_no").drop("batch_no")


def raw_trade_month() -> Column:
    """Return the first day of a raw trade's month."""
    return month_start(date_from_epoch_micros(F.col("trade_timestamp")))


def partition_by_month(name: str, column: str) -> Partitioning:
    """Partition by the month (yyyymm) of a timestamp in epoch microseconds."""
    return Partitioning(
        name, column, lambda micros: month_key(date_from_epoch_micros(micros))
    )


def open_trade_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ("trade_id",)
) -> ParquetTable:
    """Open a Parquet table of raw trades, partitioned by ``trade_month``."""
    partitioning = partition_by_month("trade_month", "trade_timestamp")
    return ParquetTable(spark, path, schema, keys, partitioning)
