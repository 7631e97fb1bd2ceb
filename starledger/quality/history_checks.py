"""Checks that the customer change feed is valid input for an SCD Type 2 dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.customers.history import get_latest_versions
from starledger.functions.nulls import (
    all_present,
    is_distinct_from,
    concat_matched_names,
)
from starledger.sources.raw import read_sources
from starledger.sources.schemas import CONTACT_COLUMNS


def find_history_mismatches(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each customer's current row with their latest version, and return the mismatches."""

    def select_contact_details(df: DataFrame, alias: str) -> DataFrame:
        return df.select("customer_id", F.struct(*CONTACT_COLUMNS).alias(alias))

    current = F.col("current")
    latest = F.col("latest")
    missing_reason = F.when(latest.isNull(), "no_history").when(
        current.isNull(), "no_customer"
    )
    differences = {
        name: is_distinct_from(current[name], latest[name]) for name in CONTACT_COLUMNS
    }
    return (
        select_contact_details(customers, "current")
        .join(
            select_contact_details(get_latest_versions(history), "latest"),
            "customer_id",
            "full",
        )
        .filter(is_distinct_from(current, latest))
        .select(
            "customer_id",
            missing_reason.otherwise("differs").alias("issue"),
            F.when(missing_reason.isNull(), concat_matched_names(differences)).alias(
                "differing_columns"
            ),
        )
    )


def find_interval_violations(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with invalid histories, with undated, empty and current version counts.

    No sort is needed: all but one version per ``valid_from`` date have zero-length intervals, and
    the current versions are those with a null ``valid_from`` plus the latest dated one.
    """
    version_count = F.count("*")
    dated_count = F.count("valid_from")
    distinct_dates = F.count_distinct("valid_from")
    version_stats = (
        history.filter(all_present("customer_id"))
        .groupBy("customer_id")
        .agg(
            version_count.alias("versions"),
            (version_count - dated_count).alias("undated_versions"),
            (dated_count - distinct_dates).alias("empty_versions"),
            (version_count - dated_count + F.least(distinct_dates, F.lit(1))).alias(
                "current_versions"
            ),
            F.min("valid_from").alias("first_from"),
        )
    )
    return (
        version_stats.join(
            customers.select("customer_id", "joined_date"), "customer_id", "left"
        )
        .withColumn(
            "uncovered_days",
            F.greatest(F.datediff("first_from", "joined_date"), F.lit(0)),
        )
        .filter(F.greatest("undated_versions", "empty_versions", "uncovered_days") > 0)
        .drop("first_from", "joined_date")
        .withColumnRenamed("customer_id", "customer_bk")
    )


def reconcile_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers whose current row and latest version differ, or who are missing either."""
    return find_history_mismatches(
        *read_sources(spark, source_dir, "customers", "customer_history")
    )


def check_version_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers with ambiguous versions or a gap from ``joined_date`` to the first version."""
    return find_interval_violations(
        *read_sources(spark, source_dir, "customer_history", "customers")
    )
