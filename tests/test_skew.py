"""Test that skew handling redistributes hot keys without changing results."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.frames import create_literal_df
from starledger.operators.joins import join_on_keys, skew_aware_join
from starledger.operators.ordered import BLOCK, SplitWindow, compute_lower_median
from starledger.operators.sieve import apply_bloom_filter, exclude_bloom_matches
from starledger.operators.skew import (
    estimate_size_bytes,
    find_hot_keys,
    is_broadcastable,
    measured,
)
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_source
from tests.support import assert_same_rows, large_scale_session, get_physical_plan

ROWS = 6000


def skewed(spark):
    """Return a DataFrame whose keys are one third 7, one third null and one third evenly spread."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500 + 10
    )
    return spark.range(ROWS, numPartitions=16).withColumn("key", key)


def test_hot_keys_include_null(at_scale):
    df = skewed(at_scale)
    hot_keys = find_hot_keys(df, ["key"])
    assert {7, None} <= {row.key for row in df.filter(hot_keys.is_hot()).collect()}
    assert sorted(hot_keys.slices_by_bucket.values()) == [6, 6]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, how, null_safe):
    lookup_rows = [(7, 0), (7, 3000), (None, 10), (11, 0), (11, 0), (9, 0)]
    lookup_df = create_literal_df(at_scale, lookup_rows, "key int, floor int")
    options = {"where": F.col("id") >= F.col("floor"), "null_safe": null_safe}
    salted_df = skew_aware_join(skewed(at_scale), lookup_df, ["key"], how, **options)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df, join_on_keys(skewed(at_scale), lookup_df, ["key"], how, **options)
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    session = large_scale_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "48")
    joined_df = skew_aware_join(
        skewed(session), session.range(600).toDF("key"), ["key"]
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < ROWS / 8


def test_small_tables_are_broadcast(spark):
    plan = get_physical_plan(
        skew_aware_join(skewed(spark), spark.range(600).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_highly_compressed_duplicates_are_detected_as_hot_and_not_broadcast(spark):
    duplicates_df = materialize(
        spark.range(10_000_000, numPartitions=2).select(F.lit(7).alias("key"))
    )
    assert estimate_size_bytes(duplicates_df) < 1024**2
    assert not is_broadcastable(duplicates_df) and find_hot_keys(duplicates_df, ["key"])


def test_chained_large_joins_are_not_recomputed(at_scale):
    lookup_df = at_scale.range(600).select(
        F.col("id").alias("key"), (F.col("id") % 9).alias("next")
    )
    joined_df = skew_aware_join(
        skew_aware_join(skewed(at_scale), lookup_df, ["key"]),
        lookup_df.toDF("next", "last"),
        ["next"],
    )
    assert get_physical_plan(joined_df).count("Join") == 1 and joined_df.count() == ROWS


def test_bloom_filter_separates_matching_and_non_matching_rows(spark):
    df = skewed(spark)
    keys_df = create_literal_df(spark, [(7,), (None,), (11,)], "key int")
    is_match = F.col("key").isNull() | F.col("key").isin(7, 11)
    assert_same_rows(apply_bloom_filter(df, keys_df, ["key"]), df.filter(is_match))
    assert_same_rows(exclude_bloom_matches(df, keys_df, ["key"]), df.filter(~is_match))


def test_only_derived_tables_are_materialized_for_size_estimation(at_scale, small_dir):
    trades_df = read_source(at_scale, small_dir, "trades")
    assert (
        measured(trades_df.select("account_id")).inputFiles() == trades_df.inputFiles()
    )
    securities_df = trades_df.select("security_id").distinct()
    assert (
        estimate_size_bytes(measured(securities_df))
        < estimate_size_bytes(securities_df) / 5
    )


def test_skew_aware_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed(spark), skewed(spark), ["key"], "full")


def test_split_window_matches_python_reference(at_scale):
    rng = random.Random(1)
    keys = [rng.choice([1, 1, None, rng.randrange(2, 60)]) for _ in range(900)]
    rows = [(key, rng.choice([50, rng.randrange(100)])) for key in keys]
    window = SplitWindow(["key"], [F.col("place")])
    value = F.col("place") * 37 % 11

    def add_window_columns(df):
        df = window.running_sum(df, total=value - 5)
        df = window.running_max(df, peak=value)
        return window.lag(df, "before", F.col("place"))

    expected = []
    for key in set(keys):
        sort_keys = sorted(sort_key for row_key, sort_key in rows if row_key == key)
        values = [sort_key * 37 % 11 for sort_key in sort_keys]
        running_sums, running_maxes = accumulate(v - 5 for v in values), accumulate(
            values, max
        )
        expected += [
            (key, *row)
            for row in zip(sort_keys, running_sums, running_maxes, [None, *sort_keys])
        ]
    input_df = create_literal_df(at_scale, rows, "key int, place int")
    assert_same_rows(window.apply(input_df, add_window_columns), expected)


def test_split_window_distributes_identical_rows_across_blocks(at_scale):
    duplicates_df = skewed(at_scale).select("key", F.lit(0).alias("place"))
    window = SplitWindow(["key"], [F.col("place")])
    max_group_sizes = []

    def add_row_numbers(df):
        group_cols = [name for name in ("key", BLOCK) if name in df.columns]
        max_group_sizes.append(
            df.groupBy(group_cols).count().agg(F.max("count")).first()[0]
        )
        return window.running_sum(df, number=F.lit(1))

    row_numbers_df = (
        window.apply(duplicates_df, add_row_numbers).filter("key = 7").select("number")
    )
    assert_same_rows(row_numbers_df, [(n + 1,) for n in range(ROWS // 3)])
    assert max(max_group_sizes) < ROWS / 12


def test_salts_and_blocks_are_deterministic_after_shuffle_output_loss(spark):
    session = large_scale_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    window = SplitWindow(["key"], [F.col("id")])
    numbered_df = window.apply(
        skewed(session), lambda df: window.running_sum(df, n=F.lit(1))
    )
    joined_df = skew_aware_join(numbered_df, session.range(600).toDF("key"), ["key"])
    spark_env = spark.sparkContext._jsc.sc().env()

    def iter_rows_with_shuffle_loss():
        """Yield rows one partition at a time, periodically unregistering all shuffle output."""
        for index, row in enumerate(joined_df.toLocalIterator()):
            if index % 1500 == 0:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
            yield row

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        iter_rows_with_shuffle_loss(), skewed(session).withColumn("n", row_number)
    )


def test_lower_median(any_scale):
    rng = random.Random(2)
    groups = {
        0: [rng.randrange(900) for _ in range(1000)],
        1: [5],
        2: [9, 1],
        3: [4, 4, 8, 8],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = compute_lower_median(
        create_literal_df(any_scale, rows, "key int, value int"), ["key"], "value"
    )
    assert_same_rows(
        medians_df, [(key, statistics.median_low(v)) for key, v in groups.items()]
    )
