"""Views of the customer change feed: current details, attribute changes and counts by city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.dates import end_of_month_number, month_number
from starledger.functions.nulls import all_present, is_distinct_from, sum_or_zero
from starledger.operators.changes import changed_fields
from starledger.operators.dimensions import get_changed_versions
from starledger.operators.frames import get_latest_per_key
from starledger.operators.ordered import SplitWindow
from starledger.plans.dimensions import (
    VALIDITY_COLUMNS,
    build_customer_dimension,
    format_valid_to_as_string,
)
from starledger.sources.raw import read_source, read_sources
from starledger.sources.schemas import CONTACT_COLUMNS

# Sort order for a customer's versions; the highest values identify the latest.
VERSION_ORDER = ("valid_from", "customer_history_id")


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return each customer's latest feed record unmodified; a null ``valid_from`` ranks lowest."""
    versions = history.filter(all_present("customer_id"))
    latest = get_latest_per_key(versions, ["customer_id"], VERSION_ORDER)
    return latest.select(
        "customer_id", "customer_history_id", *CONTACT_COLUMNS, "valid_from"
    )


def detect_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between a customer's consecutive dated versions."""
    versions = history.filter(all_present("customer_id", "valid_from"))
    version_window = SplitWindow(
        ["customer_id"], [F.col(name) for name in VERSION_ORDER]
    )
    current = F.struct(*CONTACT_COLUMNS, "valid_from")
    previous = F.col("previous")
    # No deduplication needed: duplicate rows sort next to each other and produce no changes.
    with_previous = version_window.apply(
        versions, lambda df: version_window.lag(df, "previous", current)
    )
    change = F.explode(changed_fields(previous, current, CONTACT_COLUMNS))
    changes = with_previous.filter(previous.isNotNull()).withColumn("change", change)
    return changes.select(
        "customer_history_id",
        F.col("change.column_name").alias("attribute"),
        "customer_id",
        F.col("valid_from").alias("changed_on"),
        "change.old_value",
        "change.new_value",
        F.datediff("valid_from", previous["valid_from"]).alias("days_since_previous"),
    )


def count_residents_per_month(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers per city at each month end, and arrivals since the previous month end.

    Residence intervals are pre-aggregated by city and month range before being exploded into
    months, which avoids generating a row per customer per month.
    """
    start_month = month_number(F.lit(first_month))
    end_month = month_number(F.lit(last_month))
    versions = (
        history.filter(all_present("customer_id", "valid_from"))
        .select("customer_id", "city", *VERSION_ORDER)
        .withColumn("since", month_number(F.col("valid_from")))
        .filter(F.col("since") <= end_month)
    )
    month_window = Window.partitionBy("customer_id").orderBy("since")
    city = F.struct("city")
    interval_counts = (
        get_latest_per_key(versions, ["customer_id", "since"], VERSION_ORDER)
        .withColumn(
            "until", F.coalesce(F.lead("since").over(month_window) - 1, end_month)
        )
        .withColumn(
            "is_arrival", is_distinct_from(city, F.lag(city).over(month_window))
        )
        .filter(F.col("until") >= start_month)
        .groupBy("city", "since", "until")
        .agg(
            F.count("*").alias("customers"), F.count_if("is_arrival").alias("arrivals")
        )
    )
    month = F.col("month")
    return (
        interval_counts.withColumn(
            "month", F.explode(F.sequence(F.greatest("since", start_month), "until"))
        )
        .groupBy(end_of_month_number(month).alias("month_end"), "city")
        .agg(
            F.sum("customers").alias("customer_count"),
            sum_or_zero(F.when(month == F.col("since"), F.col("arrivals"))).alias(
                "arrivals"
            ),
        )
    )


def latest_customer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each customer's current contact details from the change feed alone."""
    return get_latest_versions(read_source(spark, source_dir, "customer_history"))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension rows flagged as current.

    A customer with a fully dated history has exactly one. Undated versions are also current.
    """
    history, customers = read_sources(
        spark, source_dir, "customer_history", "customers"
    )
    return (
        build_customer_dimension(history, customers)
        .filter("is_current")
        .drop("valid_to", "is_current")
    )


def dim_customer_compacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history without zero-length or unchanged versions."""
    history = read_source(spark, source_dir, "customer_history")
    versions = get_changed_versions(
        history, "customer_id", "customer_history_id", CONTACT_COLUMNS
    )
    return format_valid_to_as_string(versions).select(
        F.col("customer_id").alias("customer_bk"),
        "version_no",
        *CONTACT_COLUMNS,
        *VALIDITY_COLUMNS
    )


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return contact attribute changes between consecutive versions, with old and new values."""
    return detect_attribute_changes(read_source(spark, source_dir, "customer_history"))


def customers_by_city_monthly(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Count customers and arrivals per city, using the versions valid as of each month end."""
    history = read_source(spark, source_dir, "customer_history")
    return count_residents_per_month(history, first_month, last_month)
