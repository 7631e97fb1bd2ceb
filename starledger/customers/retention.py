"""PII erasure for former customers, preserving their trading history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import EPOCH_DAY, timedelta_to_micros
from starledger.functions.nulls import all_present, null_as_false
from starledger.operators.joins import enrich
from starledger.plans.dimensions import format_valid_to_as_string
from starledger.plans.end_to_end import Platform
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder, scratch_scope
from starledger.sources.raw import read_extract
from starledger.sources.tables import replace_table


def find_former_customers(
    accounts: DataFrame, trades: DataFrame, cutoff: date
) -> DataFrame:
    """Return customers whose accounts are all closed and whose trades all predate ``cutoff``."""
    is_before_cutoff = null_as_false(
        F.col("trade_timestamp") < timedelta_to_micros(cutoff - EPOCH_DAY)
    )
    recent_trades = trades.filter(~is_before_cutoff).withColumn("in_use", F.lit(True))
    is_closed_and_inactive = (
        null_as_false(F.col("account_status") == "Closed") & F.col("in_use").isNull()
    )
    return (
        enrich(
            accounts.filter(all_present("customer_id")),
            recent_trades,
            "account_id",
            ["in_use"],
            "left",
        )
        .groupBy("customer_id")
        .agg(F.every(is_closed_and_inactive).alias("has_left"))
        .filter("has_left")
        .select("customer_id")
    )


def erase_customers(platform: Platform, customers: DataFrame) -> None:
    """Redact the customers' PII from all stored tables and suppress it in future loads.

    The erasure lists are updated first, so a retry or the next run completes a partial erasure.
    """
    spark = platform.spark
    landing_zone = platform.landing_zone
    warehouse = platform.warehouse
    raw_tables = ("customers", "customer_history")
    paths = [
        *(files.join(platform.extract_dir, f"{table}.parquet") for table in raw_tables),
        *(files.join(landing_zone.folder, table) for table in raw_tables),
        files.join(warehouse.root, "dim_customer"),
    ]
    with scratch_scope():
        customers = materialize(customers)
        landing_zone.erased.add(customers)
        warehouse.erased.add(customers)
        tables_by_path = {
            path: spark.read.parquet(path)
            for path in paths
            if files.exists(spark, path)
        }
        for path, redacted in warehouse.erased.redact(tables_by_path).items():
            replace_table(materialize(redacted), path)
    if warehouse.schema:
        spark.catalog.refreshTable(f"{warehouse.schema}.dim_customer")


def erase_former_customers(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Permanently erase former customers' PII and return the dimension with an erasure flag.

    The source is reloaded after the erasure to show that a rebuild does not restore the PII.
    """
    platform = Platform(spark, resolve_output_folder(spark, out_dir))
    landing_zone = platform.landing_zone
    warehouse = platform.warehouse
    sources = read_extract(spark, source_dir)

    def land_and_build() -> None:
        # The build's scratch tables may also contain PII, so they must be cleaned up.
        with scratch_scope():
            landing_zone.publish(sources)
            warehouse.build(landing_zone.tables())

    land_and_build()
    erase_customers(
        platform, find_former_customers(sources["accounts"], sources["trades"], cutoff)
    )
    land_and_build()
    return warehouse.erased.flag(
        format_valid_to_as_string(warehouse.marts()["dim_customer"])
    )
