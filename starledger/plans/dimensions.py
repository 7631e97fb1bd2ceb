"""The account, security and customer dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.dimensions import build_scd1, build_scd2
from starledger.operators.joins import skew_aware_join
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.raw import read_source, read_sources
from starledger.sources.schemas import CONTACT_COLUMNS
from starledger.sources.tables import replace_table

# The customer attributes that do not change, and so are not in the change feed.
STATIC_ATTRIBUTES = ("first_name", "last_name", "date_of_birth", "joined_date")
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def account_dimension(accounts: DataFrame) -> DataFrame:
    """Build the SCD Type 1 account dimension; ``customer_bk`` references the account's owner."""
    business_keys = {"account_id": "account_bk", "customer_id": "customer_bk"}
    return build_scd1(accounts, "account_id", "account_sk", business_keys)


def security_dimension(securities: DataFrame) -> DataFrame:
    """Build the SCD Type 1 security dimension."""
    return build_scd1(
        securities, "security_id", "security_sk", {"security_id": "security_bk"}
    )


def build_customer_versions(history: DataFrame) -> DataFrame:
    """Convert each change feed row to a version with a surrogate key and validity interval."""
    change_feed = history.withColumnRenamed("customer_id", "customer_bk")
    return build_scd2(
        change_feed, "customer_bk", "customer_sk", entry="customer_history_id"
    )


def build_customer_dimension(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension.

    The change feed is the driving table: customers without history are excluded, and history rows
    without a matching customer have null static attributes.
    """
    static_df = customers.select(
        F.col("customer_id").alias("customer_bk"), *STATIC_ATTRIBUTES
    )
    return skew_aware_join(
        build_customer_versions(history), static_df, ["customer_bk"]
    ).select(
        "customer_sk",
        "customer_bk",
        *STATIC_ATTRIBUTES,
        *CONTACT_COLUMNS,
        *VALIDITY_COLUMNS
    )


def format_valid_to_as_string(versions: DataFrame) -> DataFrame:
    """Cast ``valid_to`` to string for clients such as pandas, whose timestamps overflow at year 9999."""
    return versions.withColumn("valid_to", F.col("valid_to").cast("string"))


def dim_account(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the account dimension table: current state per account, with a hashed surrogate key."""
    dimension = account_dimension(read_source(spark, source_dir, "accounts"))
    return replace_table(
        dimension, files.join(resolve_output_folder(spark, out_dir), "dim_account")
    )


def dim_security(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the security dimension table: current state per security, with a hashed surrogate key."""
    dimension = security_dimension(read_source(spark, source_dir, "securities"))
    return replace_table(
        dimension, files.join(resolve_output_folder(spark, out_dir), "dim_security")
    )


def dim_customer(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension table: one row per version of a customer's attributes."""
    history, customers = read_sources(
        spark, source_dir, "customer_history", "customers"
    )
    path = files.join(resolve_output_folder(spark, out_dir), "dim_customer")
    return format_valid_to_as_string(
        replace_table(build_customer_dimension(history, customers), path)
    )
