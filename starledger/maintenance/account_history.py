"""An SCD Type 2 account dimension, derived from successive full extracts instead of a change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import is_distinct_from
from starledger.maintenance.dimension_updates import ACCOUNT_SCHEMA
from starledger.operators.dimensions import build_validity_columns
from starledger.operators.frames import create_literal_df
from starledger.operators.joins import skew_aware_join
from starledger.plans.dimensions import account_dimension, format_valid_to_as_string
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.parquet_table import ParquetTable, partition_by_id_range
from starledger.sources.raw import read_source

HISTORY_SCHEMA = f"""
    account_version_sk string, {ACCOUNT_SCHEMA}, valid_from date, valid_to date, is_current boolean
"""
STATE_COLUMNS = [column.split()[0] for column in ACCOUNT_SCHEMA.split(",")]


def open_history_table(spark: SparkSession, root: str) -> ParquetTable:
    """Open the account history table under a warehouse folder."""
    path = files.join(root, "dim_account_history")
    keys = ["account_bk", "valid_from"]
    return ParquetTable(
        spark, path, HISTORY_SCHEMA, keys, partition_by_id_range("account_bk")
    )


def list_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        extract_date
        for (extract_date,) in extracts.select("extract_date").distinct().collect()
    )


def build_account_versions(extracts: DataFrame) -> DataFrame:
    """Build one version per run of consecutive extracts in which an account is unchanged.

    A version ends at the first extract in which the account has changed or is missing.
    """
    dates = list_extract_dates(extracts)
    date_pairs = list(zip(dates, [*dates[1:], None]))
    next_dates = create_literal_df(
        extracts.sparkSession, date_pairs, "extract_date date, next_date date"
    )
    snapshots = skew_aware_join(
        account_dimension(extracts.distinct()), next_dates, ["extract_date"]
    )
    window = Window.partitionBy("account_bk").orderBy("extract_date")
    state = F.struct(*STATE_COLUMNS)
    was_absent = is_distinct_from(
        F.lag("next_date").over(window), F.col("extract_date")
    )
    intervals = (
        snapshots.withColumn(
            "starts", was_absent | is_distinct_from(F.lag(state).over(window), state)
        )
        .withColumn("run", F.count_if("starts").over(window))
        .groupBy(*STATE_COLUMNS, "run")
        .agg(
            F.min("extract_date").alias("valid_from"),
            F.max_by("next_date", "extract_date").alias("ends"),
        )
    )
    return _as_versions(intervals)


def merge_extract(table: ParquetTable, accounts: DataFrame, extract_date: date) -> None:
    """Idempotently merge a full extract, closing outdated versions and opening new ones."""
    if extract_date < (_get_last_change_date(table) or extract_date):
        raise ValueError(
            f"The history already has changes after {extract_date}; rebuild it instead"
        )
    current = table.read(F.col("is_current")).select(
        F.struct(*STATE_COLUMNS).alias("state"), "valid_from"
    )
    incoming = (
        account_dimension(accounts)
        .select(F.struct(*STATE_COLUMNS).alias("state"))
        .distinct()
    )
    closed = current.join(incoming, "state", "left_anti").withColumn(
        "ends", F.lit(extract_date)
    )
    opened = incoming.join(current, "state", "left_anti").withColumn(
        "valid_from", F.lit(extract_date)
    )
    changes = closed.unionByName(opened, allowMissingColumns=True)
    table.merge(_as_versions(changes.select("state.*", "valid_from", "ends")))


def dim_account_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build or update the account history, with a version per change between dated full extracts.

    This lets past trades resolve the account type and owner as of the trade date. If a history
    already exists, only extracts after its last change are merged.
    """
    extracts = read_source(spark, source_dir, "account_extracts")
    table = open_history_table(spark, resolve_output_folder(spark, out_dir))
    if (last_change_date := _get_last_change_date(table)) is None:
        table.replace(build_account_versions(extracts))
    else:
        for extract_date in list_extract_dates(
            extracts.filter(F.col("extract_date") > last_change_date)
        ):
            merge_extract(
                table,
                extracts.filter(F.col("extract_date") == extract_date),
                extract_date,
            )
    return format_valid_to_as_string(table.read())


def _as_versions(intervals: DataFrame) -> DataFrame:
    version_key = surrogate_key("account_bk", "valid_from").alias("account_version_sk")
    return (
        intervals.select(version_key, "*")
        .withColumns(build_validity_columns(F.col("ends")))
        .drop("ends")
    )


def _get_last_change_date(table: ParquetTable) -> date | None:
    change_date = F.when(F.col("is_current"), F.col("valid_from")).otherwise(
        F.col("valid_to")
    )
    return table.read().agg(F.max(change_date)).first()[0]
