"""Incremental updates to dimension tables, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import is_distinct_from
from starledger.operators.changes import diff_extracts
from starledger.operators.frames import union_all
from starledger.operators.incremental import upsert_batch
from starledger.operators.joins import semi_join
from starledger.plans.dimensions import (
    account_dimension,
    build_customer_versions,
    format_valid_to_as_string,
)
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.journal import Label
from starledger.sources.parquet_table import ParquetTable, partition_by_id_range
from starledger.sources.raw import read_sources
from starledger.sources.tables import replace_table

ACCOUNT_SCHEMA = """
    account_sk string, account_bk bigint, customer_bk bigint, account_type string,
    account_status string, opened_date date
"""
VERSION_SCHEMA = """
    customer_sk string, customer_bk bigint, customer_history_id bigint, email string,
    address_line string, city string, postcode string, valid_from date, valid_to date,
    is_current boolean
"""


def upsert_members(table: ParquetTable, members: DataFrame) -> DataFrame:
    """Upsert one row per key into an SCD Type 1 dimension, writing only new or changed rows.

    Nothing is deleted. Returns the full dimension with each row's ``outcome``: inserted,
    updated, unchanged, or retained (no longer in ``members``). This report is persisted,
    so a retry with nothing left to write returns the same report.
    """
    old = F.col("old")
    new = F.col("new")
    outcome = F.col("outcome")
    existing = table.read().select(*table.keys, F.struct(*members.columns).alias("old"))
    incoming = members.select(*table.keys, F.struct(*members.columns).alias("new"))
    outcome_expr = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(is_distinct_from(old, new), "updated")
        .otherwise("unchanged")
    )
    compared = existing.join(incoming, table.keys, "full")
    compared = compared.select(
        F.coalesce(new, old).alias("row"), outcome_expr.alias("outcome")
    )
    report = materialize(compared.select("row.*", outcome))
    changes = report.filter(outcome.isin("inserted", "updated"))
    path = table.journal.folder(Label.of("members", members), "report")
    if changes.isEmpty():
        return (
            table.spark.read.parquet(path)
            if files.exists(table.spark, path)
            else report
        )
    report = replace_table(report, path)
    table.merge(changes)
    return report


def apply_feed_rows(table: ParquetTable, delta: DataFrame) -> None:
    """Apply new, back-dated and corrected change feed rows to the stored customer versions.

    Only affected customers are recomputed and written: those referenced in ``delta``, and those
    that a corrected row previously belonged to.
    """
    feed = (
        table.read()
        .withColumnRenamed("customer_bk", "customer_id")
        .select(*delta.columns)
    )
    affected_rows = semi_join(feed, delta, table.keys).unionByName(delta)
    affected_history = semi_join(feed, affected_rows, ["customer_id"], null_safe=True)
    table.merge(
        build_customer_versions(upsert_batch(affected_history, delta, table.keys))
    )


def dim_account_upsert(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the next account extract into the dimension, retaining accounts it no longer contains.

    A full rebuild would drop those accounts and orphan their historical trades.
    """
    accounts, accounts_next = read_sources(
        spark, source_dir, "accounts", "accounts_next"
    )
    path = files.join(resolve_output_folder(spark, out_dir), "merged_dim_account")
    table = ParquetTable(
        spark, path, ACCOUNT_SCHEMA, ["account_bk"], partition_by_id_range("account_bk")
    )
    if not table.exists():
        table.replace(account_dimension(accounts.distinct()))
    return upsert_members(table, account_dimension(accounts_next.distinct()))


def dim_customer_incremental(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the customer versions, then apply later feed rows to close or split validity intervals.

    The result matches a full rebuild from the entire change feed.
    """
    history, delta = read_sources(
        spark, source_dir, "customer_history", "customer_history_delta"
    )
    path = files.join(resolve_output_folder(spark, out_dir), "customer_versions")
    partitioning = partition_by_id_range("customer_bk")
    table = ParquetTable(
        spark, path, VERSION_SCHEMA, ["customer_history_id"], partitioning
    )
    if not table.exists():
        table.replace(build_customer_versions(history))
    apply_feed_rows(table, delta)
    return format_valid_to_as_string(table.read())


def extract_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes between two extracts of accounts and securities.

    This provides an audit trail for SCD Type 1 dimensions, which overwrite without keeping history.
    """

    def diff_table(table_name: str) -> DataFrame:
        old, new = read_sources(spark, source_dir, table_name, f"{table_name}_next")
        changes = diff_extracts(old, new, key=old.columns[0])
        return changes.select(F.lit(table_name).alias("table_name"), "*")

    return union_all([diff_table("accounts"), diff_table("securities")])
