"""Load the source tables into the catalog as typed tables, and read them by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import from_epoch_micros
from starledger.operators.frames import union_all
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.runtime.session import run_concurrently
from starledger.sources.raw import conform_to_schema, read_extract
from starledger.sources.schemas import SOURCE_TABLES
from starledger.sources.tables import replace_table

# The column used to compute each table's date range. The securities table has none.
DATE_COLUMN_BY_TABLE = {
    "customers": "joined_date",
    "customer_history": "valid_from",
    "accounts": "opened_date",
    "trades": "trade_timestamp",
}


def load_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    prefix: str = "source_",
) -> dict[str, DataFrame]:
    """Create or replace the catalog table ``<prefix><name>`` for each raw table.

    Rows are loaded unchanged, except that trade time is stored as a timestamp without time zone.
    A prefix such as ``"ops."`` puts the tables in a database.
    """

    def load_table(name: str) -> DataFrame:
        df = conform_to_schema(tables[name], name)
        if "trade_timestamp" in df.columns:
            df = df.withColumn(
                "trade_timestamp", from_epoch_micros(F.col("trade_timestamp"))
            )
        return replace_table(df, files.join(folder, name), prefix + name)

    return run_concurrently(spark, load_table, tables)


def read_named_sources(
    spark: SparkSession, schema: str, overrides: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the five sources from a catalog schema; ``overrides`` maps sources to other tables."""
    table_names = {source: source for source in SOURCE_TABLES} | dict(overrides or {})
    return {
        source: conform_to_schema(
            spark.table(f"{schema}.{table_names[source]}"), source
        )
        for source in table_names
    }


def get_date_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the earliest and latest date of each loaded table."""

    def summarize_table(name: str) -> DataFrame:
        date_column = (
            F.col(DATE_COLUMN_BY_TABLE[name])
            if name in DATE_COLUMN_BY_TABLE
            else F.lit(None)
        ).cast("date")
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )

    return union_all(map(summarize_table, tables))


def load_source_tables(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the five source tables into the catalog and report their row counts and date ranges.

    By default the load runs twice, so the report shows that a reload overwrites the tables
    instead of appending to them. Pass ``loads=1`` for routine use.
    """
    folder = files.join(resolve_output_folder(spark, out_dir), "source")
    tables = read_extract(spark, source_dir)
    loaded_tables = load_tables(spark, tables, folder)
    for _ in range(loads - 1):
        loaded_tables = load_tables(spark, tables, folder)
    return get_date_ranges(loaded_tables)
