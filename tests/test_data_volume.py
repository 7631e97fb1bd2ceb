"""Tests for shuffle volume, materialized data size and task size."""

from pyspark.sql import functions as F

from starledger.analytics.investors import trading_by_city
from starledger.operators import skew
from starledger.operators.incremental import upsert_batches
from starledger.plans import end_to_end, publishing
from starledger.quality import source_audit
from starledger.quality.mart_tests import early_trade_counts
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_extract
from starledger.streaming.arrivals import run_available_now, read_source_stream
from tests.support import assert_same_rows, get_physical_plan, count_shuffled_rows

TASK_SIZE_SETTINGS = ("spark.sql.files.maxPartitionBytes", skew.PARTITION_BYTES_SETTING)


def test_unused_trade_columns_are_pruned_before_materializing(
    at_scale, awkward_dir, monkeypatch
):
    materialized_columns = set()

    def spy_materialize(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(skew, "materialize", spy_materialize)
    trading_by_city(at_scale, awkward_dir)
    assert "price" in materialized_columns and not materialized_columns & {
        "trade_id",
        "trade_timestamp",
        "gross_amount",
    }


def test_upsert_batches_shuffles_only_affected_rows(at_scale):
    target_df, actual = at_scale.range(50_000), []
    batches_df = at_scale.range(49_990, 50_010).withColumn("batch", F.lit(1))

    def run_upsert():
        actual.extend(upsert_batches(target_df, batches_df, ["id"], "batch").collect())

    assert count_shuffled_rows(at_scale, run_upsert) < 1000
    assert_same_rows(actual, [(n, None if n < 49_990 else 1) for n in range(50_010)])


def test_mart_profile_shuffles_one_value_per_row(spark):
    df = spark.range(9).selectExpr(
        "id", "nullif(id % 3, 0) AS third", "string(id % 2) AS half"
    )
    profile_df = publishing.profile_columns("mart", df).drop("model")
    assert "Expand" not in get_physical_plan(profile_df)
    assert_same_rows(
        profile_df, [("id", 9, 0, 9), ("third", 9, 3, 2), ("half", 9, 0, 2)]
    )


def test_stream_uses_small_partitions_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    original_sizes = [spark.conf.get(name) for name in TASK_SIZE_SETTINGS]
    observed_sizes = set()

    def sink(batch_df, _):
        observed_sizes.update(map(batch_df.sparkSession.conf.get, TASK_SIZE_SETTINGS))

    run_available_now(
        read_source_stream(spark, awkward_dir, "trades"), sink, str(tmp_path)
    )
    assert (
        observed_sizes == {str(16 * 1024**2)}
        and [spark.conf.get(name) for name in TASK_SIZE_SETTINGS] == original_sizes
    )


def test_only_accounts_with_early_trades_are_aggregated_by_day(at_scale):
    key_expr = "string(id % 50) AS account_sk"
    day_expr = "date_add(date'2024-01-01', int(id / 50))"
    opened_date_expr = "if(id = 7, date'2024-01-04', date'2024-01-01') AS opened_date"
    trades_df = at_scale.range(0, 50_000, 1, 2).selectExpr(
        key_expr, f"{day_expr} AS trade_timestamp"
    )
    marts = {
        "fact_trades": trades_df,
        "dim_account": at_scale.range(50).selectExpr(key_expr, opened_date_expr),
    }
    actual = []
    assert (
        count_shuffled_rows(
            at_scale, lambda: actual.extend(early_trade_counts(marts).collect())
        )
        < 5000
    )
    assert sum(row.n_records for row in actual) == 3


def test_source_profile_uses_small_partitions(spark, monkeypatch):
    observed_sizes = set()

    def spy_materialize(df):
        observed_sizes.update(map(spark.conf.get, TASK_SIZE_SETTINGS))
        return materialize(df)

    monkeypatch.setattr(source_audit, "materialize", spy_materialize)
    profile_df = source_audit.profile_columns(spark, {"numbers": spark.range(5)})
    assert (
        observed_sizes == {str(16 * 1024**2)} and profile_df.first().distinct_count == 5
    )


def test_pipeline_runs_mart_tests_with_small_partitions(
    spark, empty_dir, tmp_path, monkeypatch
):
    observed_sizes = set()

    def fake_replace_table(*_):
        observed_sizes.update(map(spark.conf.get, TASK_SIZE_SETTINGS))

    monkeypatch.setattr(end_to_end, "replace_table", fake_replace_table)
    platform = end_to_end.Platform(spark, str(tmp_path))
    end_to_end.Run(platform, read_extract(spark, empty_dir), "1").execute()
    assert observed_sizes == {str(16 * 1024**2)}
