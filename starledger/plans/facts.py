"""The trade fact table, and the incremental load that keeps it up to date."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import (
    date_from_epoch_micros,
    date_key,
    month_key,
    to_epoch_micros,
)
from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import all_present, is_distinct_from
from starledger.operators.joins import skew_aware_join
from starledger.operators.skew import is_broadcastable, materialize_if_shuffled
from starledger.plans.dimensions import account_dimension, security_dimension
from starledger.plans.staging import stage_trades
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.loader import IncrementalLoader
from starledger.sources.parquet_table import ParquetTable, Partitioning
from starledger.sources.raw import read_sources
from starledger.sources.tables import replace_tables

FACT_COLUMNS = {
    "trade_bk": "bigint",
    "account_sk": "string",
    "security_sk": "string",
    "date_sk": "int",
    "trade_type": "string",
    "quantity": "int",
    "price": "double",
    "gross_amount": "double",
    "trade_timestamp": "timestamp_ntz",
}

# The fact table also stores the source IDs, so that null surrogate keys can be backfilled, and the
# batch of each streamed row, which is used to rank it against later arrivals of the same trade.
HELPER_COLUMNS = {
    "account_id": "bigint",
    "security_id": "bigint",
    "streamed_batch": "bigint",
}
STORED_COLUMNS = FACT_COLUMNS | HELPER_COLUMNS


def with_fact_keys(
    trades: DataFrame, dim_account: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Stage raw trades and add the dimension keys alongside the trade columns.

    Account and security keys are looked up rather than rehashed, so that an orphaned trade gets a
    null key. The date key needs no join.
    """
    # Join accounts first and stage last, so that any shuffle for accounts moves the narrowest rows.
    keyed_df = skew_aware_join(
        trades, _select_dimension_keys(dim_account, "account"), ["account_id"]
    )
    return _stage_fact_rows(
        skew_aware_join(
            keyed_df, _select_dimension_keys(dim_security, "security"), ["security_id"]
        )
    )


def fact_rows_by_month(
    trades: DataFrame, dim_account: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Return the rows of ``with_fact_keys`` rebalanced by month, shuffling before keys are added.

    A dimension too large to broadcast is joined to the distinct IDs, not to the trades. Nearly all
    IDs match one row whose surrogate key is the ID's hash, so the trades look up only the
    exceptions. If those are also too large to broadcast, that join runs before the rebalance.
    """
    lookups = {
        entity: _select_dimension_keys(dimension, entity)
        for entity, dimension in (("account", dim_account), ("security", dim_security))
    }
    large_entities = [
        entity
        for entity, lookup_df in lookups.items()
        if not is_broadcastable(lookup_df)
    ]
    trades = materialize_if_shuffled(trades) if large_entities else trades
    lookups |= {
        entity: _find_irregular_keys(trades, lookups[entity])
        for entity in large_entities
    }

    def add_key(df: DataFrame, entity: str) -> DataFrame:
        id_column, sk_column = lookups[entity].columns
        if entity not in large_entities:
            return skew_aware_join(df, lookups[entity], [id_column])
        df = skew_aware_join(
            df, lookups[entity].withColumn("_listed", F.lit(True)), [id_column]
        )
        is_regular = all_present(id_column) & F.col("_listed").isNull()
        resolved_key = F.when(is_regular, surrogate_key(id_column)).otherwise(
            F.col(sk_column)
        )
        return df.withColumn(sk_column, resolved_key).drop("_listed")

    shuffle_entities = [
        entity for entity in large_entities if not is_broadcastable(lookups[entity])
    ]
    epoch_micros = to_epoch_micros(
        F.col("trade_timestamp"), trades.schema["trade_timestamp"].dataType
    )
    rebalanced_df = (
        reduce(add_key, shuffle_entities, trades)
        .withColumn("_month", month_key(date_from_epoch_micros(epoch_micros)))
        .hint("rebalance", "_month")
        .drop("_month")
    )
    return _stage_fact_rows(
        reduce(
            add_key,
            [name for name in lookups if name not in shuffle_entities],
            rebalanced_df,
        )
    )


def build_trade_fact(
    trades: DataFrame, dim_account: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Build fact rows from raw trades.

    No cleansing is applied: unmatched and duplicate trades are kept, and duplicate dimension rows
    fan out their trades, so that the data tests can report them.
    """
    return with_fact_keys(trades, dim_account, dim_security).select(*FACT_COLUMNS)


def open_fact_table(
    spark: SparkSession, root: str, name: str | None = None
) -> ParquetTable:
    """Open the fact table under a warehouse directory, partitioned by ``trade_month`` (yyyymm)."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in STORED_COLUMNS.items()
    )
    partitioning = Partitioning("trade_month", "trade_timestamp", month_key)
    path = files.join(root, "fact_trades")
    sort_columns = ["account_id", "security_id"]
    high_cardinality_columns = [
        "trade_bk",
        "account_sk",
        "account_id",
        "gross_amount",
        "trade_timestamp",
    ]
    return ParquetTable(
        spark,
        path,
        schema,
        ["trade_bk"],
        partitioning,
        name=name,
        order=sort_columns,
        varied=high_cardinality_columns,
    )


def read_fact(table: ParquetTable) -> DataFrame:
    """Read a fact table without its helper columns."""
    return table.read().select(*FACT_COLUMNS)


def create_fact_loader(
    table: ParquetTable, dim_account: DataFrame, dim_security: DataFrame
) -> IncrementalLoader:
    """Create a loader that merges raw trades into a fact table, using the given dimensions' keys."""
    dimensions = {"dim_account": dim_account, "dim_security": dim_security}
    transforms = (
        partial(func, **dimensions) for func in (with_fact_keys, fact_rows_by_month)
    )
    return IncrementalLoader(table, "trade_timestamp", *transforms)


def rebuild_parent_dimensions(
    root: str, accounts: DataFrame, securities: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the ``dim_account`` and ``dim_security`` tables under a warehouse directory."""
    dimensions = {
        "dim_account": account_dimension(accounts),
        "dim_security": security_dimension(securities),
    }
    return replace_tables(accounts.sparkSession, dimensions, root)


def rebuild_dimensions_and_create_loader(
    root: str, accounts: DataFrame, securities: DataFrame
) -> IncrementalLoader:
    """Rebuild both dimensions under ``root``, and create a loader for the fact table there."""
    table = open_fact_table(accounts.sparkSession, root)
    return create_fact_loader(
        table, **rebuild_parent_dimensions(root, accounts, securities)
    )


def load_extract(
    spark: SparkSession, source_dir: str, root: str, *, full_refresh: bool = False
) -> IncrementalLoader:
    """Write an extract's dimensions and load its trades, in full or past the high-water mark."""
    trades, *dimension_sources = read_sources(
        spark, source_dir, "trades", "accounts", "securities"
    )
    loader = rebuild_dimensions_and_create_loader(root, *dimension_sources)
    loader.load(trades, full_refresh=full_refresh)
    return loader


def fact_trades(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the trade fact from a full extract, with account, security and date keys.

    An existing fact table is overwritten; use ``fact_trades_incremental`` to load incrementally.
    """
    root = resolve_output_folder(spark, out_dir)
    return read_fact(load_extract(spark, source_dir, root, full_refresh=True).table)


def _select_dimension_keys(dimension: DataFrame, entity: str) -> DataFrame:
    return dimension.select(F.col(f"{entity}_bk").alias(f"{entity}_id"), f"{entity}_sk")


def _find_irregular_keys(trades: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Find IDs in ``trades`` with no surrogate key, several, or one that is not the ID's hash."""
    id_column, sk_column = lookup_df.columns
    distinct_ids = trades.select(id_column).filter(all_present(id_column)).distinct()
    return materialize(
        distinct_ids.join(lookup_df, id_column, "left")
        .withColumn("_rows", F.count("*").over(Window.partitionBy(id_column)))
        .filter(
            (F.col("_rows") > 1)
            | is_distinct_from(F.col(sk_column), surrogate_key(id_column))
        )
        .drop("_rows")
    )


def _stage_fact_rows(keyed_df: DataFrame) -> DataFrame:
    return (
        stage_trades(keyed_df)
        .withColumnRenamed("trade_id", "trade_bk")
        .withColumn("date_sk", date_key(F.col("trade_date")))
        .withColumn("streamed_batch", F.lit(None).cast("bigint"))
    )
