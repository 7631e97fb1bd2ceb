"""Staging views over the raw tables, with no materialization, joins or row filtering."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import dates
from starledger.functions.trading import gross_amount
from starledger.operators.frames import aggregate_into_rows, union_all
from starledger.sources.raw import conform_to_schema, read_extract, read_source


def stage_trades(trades: DataFrame) -> DataFrame:
    """Add ``gross_amount``, the decoded ``trade_timestamp`` and ``trade_date`` to raw trades.

    The raw ``trade_timestamp`` may be epoch microseconds or a timestamp.
    """
    epoch_micros = _get_raw_epoch_micros(trades)
    return trades.select(
        *(name for name in trades.columns if name != "trade_timestamp"),
        gross_amount().alias("gross_amount"),
        dates.from_epoch_micros(epoch_micros).alias("trade_timestamp"),
        dates.date_from_epoch_micros(epoch_micros).alias("trade_date"),
    )


def stage_dated_trades(trades: DataFrame) -> DataFrame:
    """Stage the raw trades that have a non-null timestamp."""
    return stage_trades(trades.filter(F.col("trade_timestamp").isNotNull()))


def stage_trades_between(
    trades: DataFrame,
    first_day: date = dates.CALENDAR_FIRST_DAY,
    last_day: date = dates.CALENDAR_LAST_DAY,
) -> DataFrame:
    """Stage the raw trades in a date range, which defaults to the full calendar.

    The filter is applied to the raw timestamp, before decoding, to allow predicate pushdown.
    """
    in_period = dates.falls_between(_get_raw_epoch_micros(trades), first_day, last_day)
    return stage_trades(trades.filter(in_period))


def register_view(table: str, raw_df: DataFrame) -> DataFrame:
    """Register a raw table's declared columns as the temporary view ``stg_<table>``."""
    conformed_df = conform_to_schema(raw_df, table)
    staged_df = stage_trades(conformed_df) if table == "trades" else conformed_df
    staged_df.createOrReplaceTempView(f"stg_{table}")
    return raw_df.sparkSession.table(f"stg_{table}")


def register_views(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register every raw table as a staging view, and return the views by name."""
    return {
        f"stg_{table}": register_view(table, raw_df)
        for table, raw_df in sources.items()
    }


def describe_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns of each view with their row and null counts, in one scan per view."""

    def describe_view(name: str, view: DataFrame) -> DataFrame:
        column_stats = [
            {
                "view_name": F.lit(name),
                "column_name": F.lit(column),
                "column_no": F.lit(position),
                "row_count": F.count("*"),
                "null_count": F.count("*") - F.count(column),
            }
            for position, column in enumerate(view.columns, start=1)
        ]
        return aggregate_into_rows(view, column_stats)

    return union_all(describe_view(name, view) for name, view in views.items())


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five staging views and report row and null counts for each column."""
    return describe_views(register_views(read_extract(spark, source_dir)))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return the staging view of customers in their current state."""
    return register_view("customers", read_source(spark, source_dir, "customers"))


def stg_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return the staging view of the contact details change feed."""
    return register_view(
        "customer_history", read_source(spark, source_dir, "customer_history")
    )


def stg_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return the staging view of accounts."""
    return register_view("accounts", read_source(spark, source_dir, "accounts"))


def stg_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return the staging view of securities."""
    return register_view("securities", read_source(spark, source_dir, "securities"))


def stg_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return the staging view of trades, with timestamp, date and gross amount."""
    return register_view("trades", read_source(spark, source_dir, "trades"))


def _get_raw_epoch_micros(trades: DataFrame) -> Column:
    raw_type = trades.schema["trade_timestamp"].dataType
    return dates.to_epoch_micros(F.col("trade_timestamp"), raw_type)
