"""Joins from a large, skewed table to a table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.nulls import all_of
from starledger.operators.sieve import flag_bloom_matches, apply_bloom_filter
from starledger.operators.skew import (
    estimate_size_bytes,
    find_hot_keys,
    fits_one_partition,
    is_broadcastable,
    measured,
    materialize_if_shuffled,
)

SALT_COLUMN = "_salt"

# Salted keys are hash-partitioned, so many small groups balance better than a few large ones.
SALTS_PER_PARTITION = 4

# A lookup table over this many times the size of the left side is Bloom-filtered before the shuffle.
BLOOM_FILTER_SIZE_RATIO = 100

# In a point-in-time join, keys with many versions are also joined on a cyclic time bucket.
VERSION_COUNT_THRESHOLD = 16
PERIOD_DAYS, PERIODS_PER_CYCLE = 16, 64


def join_on_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named columns and an optional extra condition, keeping the left key columns."""
    right_aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined_df = df.join(
        table.withColumnsRenamed(right_aliases), all_of(conditions), how
    )
    return joined_df.drop(*right_aliases.values())


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` without sending all rows of a hot key to one task.

    The result matches a plain join; ``how`` is inner, left, left_semi or left_anti. A table
    that passes the size check is broadcast, and ``df`` is not shuffled at all.
    Spark overestimates sizes after filters and aggregates, so a table that seems too large is
    materialized and checked again. If it is still too large, the hot keys of ``df`` are salted.
    Detecting them takes a pass over ``df``, which is materialized first if that would repeat a
    shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if is_broadcastable(table):
        table = F.broadcast(table)
    elif not fits_one_partition(df):
        table = measured(table)
        if is_broadcastable(table):
            table = F.broadcast(table)
        else:
            df, table, keys = _salt_hot_keys(materialize_if_shuffled(df), table, keys)
    elif estimate_size_bytes(table) > BLOOM_FILTER_SIZE_RATIO * estimate_size_bytes(df):
        table = apply_bloom_filter(table, df, keys)
    return join_on_keys(df, table, keys, how, where=where, null_safe=null_safe).drop(
        SALT_COLUMN
    )


def enrich(
    df: DataFrame,
    table: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add ``columns`` from a lookup table in which rows that share a key are exact duplicates.

    The lookup is deduplicated to avoid join fan-out. By default, unmatched rows are dropped.
    """
    return skew_aware_join(df, table.select(key, *columns).distinct(), [key], how)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Keep the rows whose key occurs in ``other``."""
    return skew_aware_join(
        df, other.select(*keys).distinct(), keys, "left_semi", null_safe=null_safe
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is null or does not occur in ``other``."""
    return skew_aware_join(df, other.select(*keys).distinct(), keys, "left_anti")


def point_in_time_join(
    events: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left-join each event to the version of its key that is valid on its ``date_column``.

    ``versions`` is an SCD Type 2 dimension with ``valid_from``, ``valid_to`` and ``is_current``.
    Most keys have few versions, and their events are compared with all of them. For the other keys,
    versions are exploded into the time buckets they overlap, and an event is compared only with
    those in its own bucket. A single join handles both cases.
    """

    def is_valid_on(column: str) -> Column:
        is_not_expired = F.col("is_current") | (F.col(column) < F.col("valid_to"))
        return (F.col("valid_from") <= F.col(column)) & is_not_expired

    def get_period(column: str) -> Column:
        return F.floor(F.unix_date(column) / PERIOD_DAYS)

    effective_versions = versions.filter(is_valid_on("valid_from"))
    cast_key = F.col(key).try_cast(events.schema[key].dataType)
    versions = measured(effective_versions.withColumn(key, cast_key))
    high_churn_keys = (
        versions.groupBy(key).count().filter(F.col("count") > VERSION_COUNT_THRESHOLD)
    )

    # Bloom filter false positives are harmless, because the key is flagged on both sides.
    first_period = get_period("valid_from")
    cycle_end = get_period("valid_from") + PERIODS_PER_CYCLE - 1
    last_period = F.least(
        F.when(~F.col("is_current"), get_period("valid_to")), cycle_end
    )
    version_periods = F.when(
        F.col("_crowded"), F.sequence(first_period, last_period)
    ).otherwise(F.array(F.lit(0)))
    event_period = F.when(F.col("_crowded"), get_period(date_column)).otherwise(0)
    bucketed_dfs = [
        flag_bloom_matches(df, high_churn_keys, [key], "_crowded")
        .withColumn("_period", period)
        .withColumn("_period", F.pmod("_period", F.lit(PERIODS_PER_CYCLE)))
        .drop("_crowded")
        for df, period in (
            (events, event_period),
            (versions, F.explode(version_periods)),
        )
    ]
    return skew_aware_join(
        *bucketed_dfs, [key, "_period"], where=is_valid_on(date_column)
    ).drop("_period")


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Salt the hot keys of ``df`` and replicate their ``table`` rows for every salt value."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df, table, keys
    num_salts = hot_keys.slices(scaled_by=SALTS_PER_PARTITION)
    # The input partition ID spreads even identical rows and, unlike a random number, stays the
    # same when a task is retried.
    salt = F.pmod(F.spark_partition_id(), num_salts)
    # Equal values of different integer types hash differently.
    table = table.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        df.withColumn(SALT_COLUMN, salt),
        table.withColumn(SALT_COLUMN, exploded_salts),
        [*keys, SALT_COLUMN],
    )
