"""Late-arriving dimension handling for trades loaded before their account or security."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import all_present
from starledger.operators.frames import union_all
from starledger.operators.joins import enrich
from starledger.plans.dimensions import account_dimension, security_dimension
from starledger.plans.facts import (
    fact_rows_by_month,
    open_fact_table,
    rebuild_parent_dimensions,
)
from starledger.plans.staging import stage_trades
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.parquet_table import ParquetTable
from starledger.sources.raw import read_sources
from starledger.sources.tables import replace_table


def backfill_keys(
    df: DataFrame, dim_account: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Fill only the null surrogate keys from the dimensions, counting them in ``keys_filled``."""
    df = df.withColumn("keys_filled", F.lit(0))
    for entity, dim_df in (("account", dim_account), ("security", dim_security)):
        id_col, sk_col = f"{entity}_id", f"{entity}_sk"
        lookup_df = dim_df.select(
            F.col(f"{entity}_bk").alias(id_col), F.col(sk_col).alias("found")
        )
        is_filled = F.col(sk_col).isNull() & F.col("found").isNotNull()
        updates = {
            "keys_filled": F.col("keys_filled") + is_filled.cast("int"),
            sk_col: F.coalesce(sk_col, "found"),
        }
        df = (
            enrich(df, lookup_df, id_col, ["found"], "left")
            .withColumns(updates)
            .drop("found")
        )
    return df


def repair_keys(
    table: ParquetTable, dim_account: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Backfill surrogate keys in the fact table and report every row that was missing one.

    Only month partitions containing repaired trades are rewritten. The report is persisted with
    the repair, so a retry returns the same report if the fact table has not changed since.
    """
    report_df = backfill_keys(table.read(~_has_both_keys()), dim_account, dim_security)
    report_df = materialize(report_df.withColumn("resolved", _has_both_keys()))
    repaired_df = report_df.filter(F.col("keys_filled") > 0)
    # The unresolved rows are the same before and after the repair, so they give it a stable label.
    label_dfs = [
        report_df.filter(~F.col("resolved")).drop("keys_filled"),
        dim_account,
        dim_security,
    ]
    path = table.journal.folder(Label.of("repair", union_all(label_dfs)), "report")
    if repaired_df.isEmpty():
        return (
            table.spark.read.parquet(path)
            if files.exists(table.spark, path)
            else report_df
        )
    report_df = replace_table(report_df, path)
    table.rewrite(
        repaired_df, lambda df: _backfill_incomplete_rows(df, dim_account, dim_security)
    )
    return report_df


def find_missing_members(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> DataFrame:
    """Return account and security IDs referenced by trades but missing from the parent tables."""

    def find_orphan_keys(entity: str, parent_df: DataFrame) -> DataFrame:
        id_col = f"{entity}_id"
        trade_stats_df = (
            stage_trades(trades.filter(F.col(id_col).isNotNull()))
            .groupBy(id_col)
            .agg(
                F.count("*").alias("trade_count"),
                F.min("trade_date").alias("first_trade_date"),
                F.max("trade_date").alias("last_trade_date"),
            )
        )
        return trade_stats_df.join(
            parent_df.select(id_col).distinct(), id_col, "left_anti"
        ).select(
            F.lit(f"dim_{entity}").alias("model"),
            F.col(id_col).alias("business_key"),
            surrogate_key(id_col).alias("surrogate_key"),
            "trade_count",
            "first_trade_date",
            "last_trade_date",
        )

    return union_all(
        [
            find_orphan_keys("account", accounts),
            find_orphan_keys("security", securities),
        ]
    )


def repair_fact_keys(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill null surrogate keys from the next extracts and report each trade that had one.

    Updates the fact and dimension tables of the warehouse at ``out_dir``. If the fact table does
    not exist, it is built first with one row per trade.
    """
    trades, accounts, securities, accounts_next, securities_next = read_sources(
        spark,
        source_dir,
        "trades",
        "accounts",
        "securities",
        "accounts_next",
        "securities_next",
    )
    root = resolve_output_folder(spark, out_dir)
    table = open_fact_table(spark, root)
    if not table.exists():
        dim_dfs = account_dimension(accounts.distinct()), security_dimension(
            securities.distinct()
        )
        table.replace(fact_rows_by_month(trades, *dim_dfs), gathered=True)
    report_df = repair_keys(
        table, **rebuild_parent_dimensions(root, accounts_next, securities_next)
    )
    return report_df.select(
        "trade_bk",
        "trade_timestamp",
        "account_sk",
        "security_sk",
        "keys_filled",
        "resolved",
    )


def missing_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing accounts and securities referenced by trades, for follow-up at the source.

    Each row includes the future surrogate key and the count and date range of the affected trades.
    """
    return find_missing_members(
        *read_sources(spark, source_dir, "trades", "accounts", "securities")
    )


def _backfill_incomplete_rows(df: DataFrame, *dim_dfs: DataFrame) -> DataFrame:
    """Backfill rows with a missing surrogate key; complete rows bypass the joins."""
    backfilled_df = backfill_keys(df.filter(~_has_both_keys()), *dim_dfs).drop(
        "keys_filled"
    )
    return df.filter(_has_both_keys()).unionByName(backfilled_df)


def _has_both_keys() -> Column:
    return all_present("account_sk", "security_sk")
