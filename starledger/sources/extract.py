"""Full extracts of the source system."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import union_all
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.runtime.session import run_concurrently
from starledger.sources.raw import resolve_source_path
from starledger.sources.schemas import SOURCE_TABLES
from starledger.sources.tables import replace_table


def extract_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], extract_dir: str
) -> DataFrame:
    """Copy each table unchanged to ``<extract_dir>/<name>.parquet``, overwriting any earlier copy.

    The tables can come from any Spark source, such as partitioned JDBC scans. Each is read once
    and counted during the write. The manifest lists that count alongside the row count and size
    of the written files; it is saved to ``<extract_dir>/manifest`` and returned.
    """

    def extract_table(name: str) -> DataFrame:
        path = files.join(extract_dir, f"{name}.parquet")
        observation = Observation()
        extracted = replace_table(
            tables[name].observe(observation, F.count("*").alias("rows")), path
        )
        return extracted.agg(
            F.lit(name).alias("table_name"),
            F.lit(observation.get["rows"]).cast("long").alias("source_rows"),
            F.count("*").alias("extracted_rows"),
            F.lit(path).alias("path"),
            F.lit(files.get_size_bytes(spark, path)).cast("long").alias("size_bytes"),
        )

    manifest = union_all(run_concurrently(spark, extract_table, tables).values())
    return replace_table(manifest, files.join(extract_dir, "manifest"))


def extract_source_tables(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full extract of the five source tables and return its manifest."""
    tables = run_concurrently(
        spark,
        lambda name: spark.read.parquet(resolve_source_path(spark, source_dir, name)),
        SOURCE_TABLES,
    )
    return extract_tables(spark, tables, resolve_output_folder(spark, out_dir))
