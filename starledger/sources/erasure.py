"""The customer erasure list, used to redact PII from all tables in a landing zone or warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import create_literal_df
from starledger.operators.joins import enrich, anti_join
from starledger.runtime import files
from starledger.sources.schemas import PII_COLUMNS

ID_SCHEMA = "customer_id bigint"


@dataclass(frozen=True)
class ErasureList:
    """A list, persisted under ``root``, of customer ids whose PII must not be stored there."""

    spark: SparkSession
    root: str

    def ids(self) -> DataFrame:
        """Read every ``customer_id`` in the erasure list."""
        if not files.exists(self.spark, self._path):
            return create_literal_df(self.spark, [], ID_SCHEMA)
        return self.spark.read.schema(ID_SCHEMA).parquet(self._path)

    def add(self, customers: DataFrame) -> None:
        """Add customers. The list is append-only, so an interrupted write cannot lose entries."""
        ids = customers.select("customer_id").distinct()
        anti_join(ids, self.ids(), ["customer_id"]).write.mode("append").parquet(
            self._path
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``erased`` column by joining on ``customer_id`` or ``customer_bk``."""
        join_key = "customer_id" if "customer_id" in df.columns else "customer_bk"
        erased_ids = self.ids().toDF(join_key).withColumn("erased", F.lit(True))
        return enrich(df, erased_ids, join_key, ["erased"], "left").fillna(
            False, "erased"
        )

    def redact(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Set erased customers' PII columns to null in every table that has them."""

        def redact_table(df: DataFrame) -> DataFrame:
            pii_columns = set(PII_COLUMNS).intersection(df.columns)
            redacted_columns = {
                name: F.when(~F.col("erased"), F.col(name)) for name in pii_columns
            }
            return (
                self.flag(df).withColumns(redacted_columns).drop("erased")
                if pii_columns
                else df
            )

        if not files.exists(self.spark, self._path):
            return dict(tables)
        return {name: redact_table(df) for name, df in tables.items()}

    @property
    def _path(self) -> str:
        return files.join(self.root, "erased_customers")
