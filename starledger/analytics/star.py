"""Star joins of trades to the account, security and date dimensions, plus reports and exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_key
from starledger.functions.nulls import sum_or_zero
from starledger.functions.trading import gross_value
from starledger.operators.dimensions import calendar
from starledger.operators.joins import enrich
from starledger.operators.skew import estimate_size_bytes
from starledger.plans.dimensions import account_dimension, security_dimension
from starledger.plans.staging import stage_trades_between
from starledger.plans.warehouse import (
    BUSINESS_KEYS,
    FACT_DIMENSIONS,
    ROW_KEYS,
    Warehouse,
)
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.raw import read_sources
from starledger.sources.tables import replace_table

SUMMARY_ATTRIBUTES = ("year", "quarter", "account_type", "asset_class", "currency")
EXPORTED_MEASURES = (
    "trade_bk",
    "trade_timestamp",
    "trade_type",
    "quantity",
    "gross_amount",
)
EXPORTED_ATTRIBUTES = (
    "customer_bk",
    "account_type",
    "ticker",
    "sector",
    "currency",
    "year",
    "quarter",
    "day_name",
    "is_weekend",
)


def join_star(marts: Mapping[str, DataFrame], attributes: Sequence[str]) -> DataFrame:
    """Join the fact table to its dimensions on surrogate keys, adding the requested attributes.

    Trades without a match in all three dimensions are dropped.
    """
    # Hash keys compress poorly, so use the smaller dimension's key before the larger one's shuffle.
    dims_by_size = sorted(
        ("dim_account", "dim_security"),
        key=lambda name: estimate_size_bytes(marts[name]),
    )
    join_order = [*dims_by_size, "dim_date"]
    return _join_dimensions(
        marts["fact_trades"], marts, ROW_KEYS, attributes, join_order
    )


def join_star_from_sources(
    trades: DataFrame,
    accounts: DataFrame,
    securities: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Join raw trades to dimensions built from the sources, adding the requested attributes.

    Joins directly on business keys, since looking up surrogate keys first would run every join
    twice. As a result, duplicate dimension rows cause no fan-out.
    """
    dimensions = {
        "dim_account": account_dimension(accounts),
        "dim_security": security_dimension(securities),
        "dim_date": calendar(trades.sparkSession),
    }
    key_renames = {
        f"{entity}_id": f"{entity}_bk" for entity in ("trade", "account", "security")
    }
    fact = (
        stage_trades_between(trades)
        .withColumnsRenamed(key_renames)
        .withColumn("date_sk", date_key(F.col("trade_date")))
    )
    return _join_dimensions(fact, dimensions, BUSINESS_KEYS, attributes)


def summarise(joined: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate trades by the ``by`` columns. Include ``currency``, as values are not converted."""
    return joined.groupBy(*by).agg(
        F.count("*").alias("trade_count"),
        sum_or_zero("quantity").alias("total_quantity"),
        gross_value().alias("gross_value"),
    )


def trade_summary(
    spark: SparkSession, source_dir: str, by: Sequence[str] = SUMMARY_ATTRIBUTES
) -> DataFrame:
    """Report trade count, quantity and value by quarter, account type, asset class and currency.

    Pass ``by`` to group by any other attributes of the account, security and date dimensions.
    """
    sources = read_sources(spark, source_dir, "trades", "accounts", "securities")
    return summarise(join_star_from_sources(*sources, by), by)


def stored_trade_summary(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    by: Sequence[str] = (
        "year",
        "month_name",
        "is_weekend",
        "account_status",
        "currency",
    ),
) -> DataFrame:
    """Report trading from the stored marts, as an analyst querying the warehouse sees it.

    The warehouse at ``out_dir`` is built only if it does not exist. Fact rows are counted as
    stored, including any fan-out caused by duplicate account or security rows.
    """
    marts = Warehouse(spark, resolve_output_folder(spark, out_dir)).marts_or_build(
        source_dir
    )
    return summarise(join_star(marts, by), by)


def trade_details_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of trades with their account, security and date attributes."""
    sources = read_sources(spark, source_dir, "trades", "accounts", "securities")
    joined = join_star_from_sources(*sources, EXPORTED_ATTRIBUTES)
    path = files.join(resolve_output_folder(spark, out_dir), "trade_details")
    return replace_table(joined.select(*EXPORTED_MEASURES, *EXPORTED_ATTRIBUTES), path)


def _join_dimensions(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    join_keys: Mapping[str, str],
    attributes: Sequence[str],
    join_order: Sequence[str] = FACT_DIMENSIONS,
) -> DataFrame:
    """Join the dimensions in ``join_order``, which does not affect the output column order."""
    columns, columns_by_dim = list(fact.columns), {}
    for name in FACT_DIMENSIONS:
        columns_by_dim[name] = [
            c for c in dimensions[name].columns if c in attributes and c not in columns
        ]
        columns += columns_by_dim[name]
    for name in join_order:
        fact = enrich(fact, dimensions[name], join_keys[name], columns_by_dim[name])
    return fact.select(columns)
