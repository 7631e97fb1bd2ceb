"""Read raw tables by logical name.

A source folder stores each table as ``<name>.parquet`` (extract layout) or ``<name>/`` (landing
zone layout). Jobs work the same with either layout.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.functions.dates import to_epoch_micros
from starledger.operators.frames import count_table_rows
from starledger.operators.incremental import upsert_batch
from starledger.runtime import files
from starledger.runtime.session import run_concurrently
from starledger.sources.schemas import SCHEMAS, SOURCE_TABLES


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns declared in its schema."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match a raw table's declared schema.

    Undeclared columns are dropped. Missing columns raise an error, since filling them with nulls
    would hide a broken extract. Narrower integers are widened, and timestamp-typed trade times
    are converted to epoch microseconds so that all jobs see the same representation.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the declared columns {', '.join(missing)}"
        )
    if "trade_timestamp" in schema.names:
        source_type = df.schema["trade_timestamp"].dataType
        micros = to_epoch_micros(F.col("trade_timestamp"), source_type)
        df = df.withColumn("trade_timestamp", micros)
    return df.to(schema)


def resolve_source_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Return the path of a table in ``source_dir``, preferring the extract layout."""
    extract_path = files.join(source_dir, f"{table}.parquet")
    return (
        extract_path
        if files.exists(spark, extract_path)
        else files.join(source_dir, table)
    )


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return conform_to_schema(
        spark.read.parquet(resolve_source_path(spark, source_dir, table)), table
    )


def read_sources(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """Return several raw tables in the given order, listing their files concurrently."""
    return list(
        run_concurrently(
            spark, partial(read_source, spark, source_dir), tables
        ).values()
    )


def read_extract(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read the five tables of a full extract, keyed by table name."""
    return dict(zip(SOURCE_TABLES, read_sources(spark, source_dir, *SOURCE_TABLES)))


def read_incremental_extract(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Read the five source tables for an incremental run.

    Accounts and securities are full snapshots, while trades contain only the delta. The customer
    history delta is upserted into the initial change feed on ``customer_history_id``.
    """
    incremental_names = [
        table for table in SCHEMAS if table.endswith(("_next", "_delta"))
    ]
    names = ["customers", "customer_history", *incremental_names]
    tables = dict(zip(names, read_sources(spark, source_dir, *names)))
    history = tables["customer_history"]
    history_delta = tables["customer_history_delta"]
    return {
        "customers": tables["customers"],
        "customer_history": upsert_batch(
            history, history_delta, ["customer_history_id"]
        ),
        "accounts": tables["accounts_next"],
        "securities": tables["securities_next"],
        "trades": tables["trades_delta"],
    }


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each raw table as a basic completeness check on an extract."""
    return count_table_rows(read_extract(spark, source_dir))
