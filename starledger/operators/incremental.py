"""High-water marks and key-based upserts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import timedelta_to_micros, to_epoch_micros
from starledger.operators.frames import union_all
from starledger.operators.joins import skew_aware_join, anti_join
from starledger.operators.sieve import apply_bloom_filter, exclude_bloom_matches
from starledger.operators.skew import (
    is_broadcastable,
    measured,
    materialize_if_shuffled,
)


def get_high_water_mark(df: DataFrame, timestamp_col: str) -> int | None:
    """Return the maximum timestamp in epoch microseconds, or None if there is no non-null value."""
    max_micros = to_epoch_micros(
        F.max(timestamp_col), df.schema[timestamp_col].dataType
    )
    return df.agg(max_micros).first()[0]


def filter_after_high_water_mark(
    df: DataFrame,
    timestamp_col: str,
    high_water_mark: int | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return rows strictly after ``high_water_mark - lookback``, or all rows if the mark is None.

    For an epoch microsecond column, the predicate is pushed down to the scan and skips old files.
    """
    if lookback < timedelta(0):
        raise ValueError("The lookback cannot be negative")
    if high_water_mark is None:
        return df
    micros = to_epoch_micros(F.col(timestamp_col), df.schema[timestamp_col].dataType)
    return df.filter(micros > high_water_mark - timedelta_to_micros(lookback))


def upsert_batch(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch, replacing all target rows with matching keys and inserting new rows.

    Null keys never match, and duplicates within the batch are preserved.
    """
    return anti_join(target_df, batch_df, keys).unionByName(batch_df)


def upsert_batches(
    target_df: DataFrame, batches_df: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Upsert all batches in one join, equivalent to ``upsert_batch`` in ascending batch order.

    ``batch_col`` identifies each row's source batch and is null for rows from the target.
    """
    last_batch_df = measured(
        batches_df.groupBy(*keys).agg(F.max(batch_col).alias("_last_batch"))
    )
    is_superseded = ~F.col(batch_col).eqNullSafe(F.col("_last_batch"))

    def upsert_into(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            union_all([df, batches_df]),
            last_batch_df,
            keys,
            "left_anti",
            where=is_superseded,
        )

    if is_broadcastable(last_batch_df):
        return upsert_into(target_df)
    # Most target rows match no batch, so use a Bloom filter to avoid shuffling them.
    upserted_df = materialize_if_shuffled(
        upsert_into(apply_bloom_filter(target_df, last_batch_df, keys))
    )
    return union_all(
        [exclude_bloom_matches(target_df, last_batch_df, keys), upserted_df]
    )
