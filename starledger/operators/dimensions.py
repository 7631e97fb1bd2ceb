"""Builders for SCD Type 1, SCD Type 2 and date dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import dates
from starledger.functions.keys import surrogate_key
from starledger.functions.nulls import all_present, is_distinct_from, nulls_last
from starledger.operators.frames import get_latest_per_key
from starledger.operators.ordered import SplitWindow

# Sentinel ``valid_to`` for open-ended versions.
OPEN_END_DATE = date(9999, 12, 31)


def build_scd1(
    df: DataFrame, key: str, sk_col: str, renames: Mapping[str, str]
) -> DataFrame:
    """Build an SCD Type 1 dimension by prepending a surrogate key hashed from the business key.

    Duplicate keys are preserved so that data quality checks can report them.
    """
    return df.select(surrogate_key(key).alias(sk_col), "*").withColumnsRenamed(
        dict(renames)
    )


def build_scd2(feed_df: DataFrame, key: str, sk_col: str, entry: str) -> DataFrame:
    """Build an SCD Type 2 dimension with one version per change feed row.

    A version is effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Same-day
    versions share a surrogate key and are ordered by ``entry``, so all but the last have empty
    intervals. Versions with a null ``valid_from`` sort last and do not expire earlier ones: they
    and the last dated version are all marked current.
    """
    window = SplitWindow([key], [*nulls_last("valid_from"), F.col(entry)])
    versions_df = window.apply(
        feed_df, lambda df: window.lead(df, "_next_from", F.col("valid_from"))
    )
    return (
        versions_df.select(surrogate_key(key, "valid_from").alias(sk_col), "*")
        .withColumns(build_validity_columns(F.col("_next_from")))
        .drop("_next_from")
    )


def get_effective_versions(feed_df: DataFrame, key: str, entry: str) -> DataFrame:
    """Return the latest version by ``entry`` for each key and day, with validity intervals.

    Rows with a null key or ``valid_from`` are dropped. Deduplicating first limits the window's
    input to one row per key and day, regardless of the feed's size.
    """
    valid_df = feed_df.filter(all_present(key, "valid_from"))
    return _add_validity_intervals(
        get_latest_per_key(valid_df, [key, "valid_from"], [entry]), key
    )


def get_changed_versions(
    feed_df: DataFrame, key: str, entry: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the effective versions that change a tracked column, numbered by ``version_no``."""
    window = Window.partitionBy(key).orderBy("valid_from")
    attributes = F.struct(*tracked_cols)
    changes_df = (
        get_effective_versions(feed_df, key, entry)
        .withColumn(
            "_changed", is_distinct_from(attributes, F.lag(attributes).over(window))
        )
        .filter("_changed")
        .drop("_changed")
    )
    return _add_validity_intervals(changes_df, key).withColumn(
        "version_no", F.row_number().over(window)
    )


def build_date_spine(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Generate one ``date_day`` row per day from ``first_day`` to ``last_day``, inclusive."""
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("date_day")
    )


def calendar(
    spark: SparkSession,
    first_day: date = dates.CALENDAR_FIRST_DAY,
    last_day: date = dates.CALENDAR_LAST_DAY,
    month_format: str = "MM",
) -> DataFrame:
    """Build the date dimension.

    ``month_name`` defaults to a zero-padded number such as "03"; use "MMMM" for the full name.
    """
    day = F.col("date_day")
    return build_date_spine(spark, first_day, last_day).select(
        dates.date_key(day).alias("date_sk"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, month_format).alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.day_of_week(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def build_validity_columns(end_date: Column) -> dict[str, Column]:
    """Derive ``valid_to`` and ``is_current`` from a version's end date (null if open-ended)."""
    return {
        "valid_to": F.coalesce(end_date, F.lit(OPEN_END_DATE)),
        "is_current": end_date.isNull(),
    }


def _add_validity_intervals(daily_versions_df: DataFrame, key: str) -> DataFrame:
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return daily_versions_df.withColumns(build_validity_columns(next_valid_from))
