"""Full-refresh table writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starledger.runtime import files
from starledger.runtime.session import run_concurrently

# Name prefixes of the data, marker and temporary files that Spark writes.
TABLE_FILE_PREFIXES = ("part-", "_", ".")

# Marks a folder that is fully overwritten on each write and so cannot be a streaming source.
FULL_REFRESH_MARKER = "_REPLACED_IN_FULL"


def replace_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return a DataFrame that reads it back.

    If ``name`` is set, the table is also created or replaced in the session catalog. Spark's
    overwrite clears the folder first, so the path is validated: it must be new or contain a
    table with the same layout, and it must not be an input of ``df``.
    """
    if files.reads_from(df, path):
        raise ValueError(
            f"Replacing {path} would destroy the data that it is computed from"
        )
    if not all(
        entry.startswith(TABLE_FILE_PREFIXES)
        for entry in files.list_folder(df.sparkSession, path)
    ):
        raise ValueError(
            f"Replacing {path} would destroy files that are not part of a table"
        )
    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    writer = writer.option("compression", files.COMPRESSION)
    spark = df.sparkSession
    if name is None:
        writer.save()
    else:
        writer.saveAsTable(name)
    files.create_marker(spark, files.join(path, FULL_REFRESH_MARKER))
    return spark.table(name) if name else spark.read.schema(df.schema).parquet(path)


def replace_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite tables concurrently at ``<folder>/<name>``, optionally as ``<schema>.<name>``."""

    def write_table(name: str) -> DataFrame:
        return replace_table(
            tables[name], files.join(folder, name), schema and f"{schema}.{name}"
        )

    return run_concurrently(spark, write_table, tables)


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create a schema in the session catalog if it does not exist, located under ``folder``."""
    location = files.join(folder, "_schema").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
