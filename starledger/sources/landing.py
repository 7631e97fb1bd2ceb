"""The landing zone, where extracts are published for the warehouse to read."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import union_all
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.erasure import ErasureList
from starledger.sources.raw import read_extract, read_sources
from starledger.sources.tables import replace_tables


@dataclass(frozen=True)
class LandingZone:
    """Raw tables at ``<root>/<prefix>/<table>/``, on any file system that Spark can write to."""

    spark: SparkSession
    root: str
    prefix: str = "raw"

    @property
    def folder(self) -> str:
        """The folder containing the landed tables, usable as any batch job's source folder."""
        return files.join(self.root, self.prefix)

    @property
    def erased(self) -> ErasureList:
        """The list of customers whose PII is redacted from all published tables."""
        return ErasureList(self.spark, self.root)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite only the given tables. Executors write directly to the landing zone."""
        replace_tables(self.spark, self.erased.redact(tables), self.folder)

    def tables(self) -> dict[str, DataFrame]:
        """Read the five landed tables by logical name, with their declared schemas."""
        return read_extract(self.spark, self.folder)

    def inventory(self) -> DataFrame:
        """Report the prefix, row count, distinct id count and size of each landed table."""

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            size_bytes = files.get_size_bytes(self.spark, files.join(self.folder, name))
            return df.agg(
                F.lit(name).alias("table_name"),
                F.lit(files.join(self.prefix, name) + "/").alias("prefix"),
                F.count("*").alias("row_count"),
                F.count_distinct(df.columns[0]).alias("distinct_ids"),
                F.lit(size_bytes).cast("long").alias("size_bytes"),
            )

        return union_all(
            summarize_table(name, df) for name, df in self.tables().items()
        )


def land_raw_zone(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Land a full extract, then overwrite accounts and securities with their next snapshots.

    Return the landing zone's inventory.
    """
    zone = LandingZone(spark, resolve_output_folder(spark, out_dir), prefix)
    zone.publish(read_extract(spark, source_dir))
    accounts, securities = read_sources(
        spark, source_dir, "accounts_next", "securities_next"
    )
    zone.publish({"accounts": accounts, "securities": securities})
    return zone.inventory()
