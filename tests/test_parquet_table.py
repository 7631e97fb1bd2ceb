"""Test ParquetTable merges, retries and crash recovery using plain Parquet reads."""

import random

import pytest
from pyspark.sql import functions as F

from starledger.operators.frames import create_literal_df
from starledger.runtime import files
from starledger.sources.journal import BatchConflictError, Journal, Label
from starledger.sources.parquet_table import ParquetTable, Partitioning
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    count_shuffled_rows,
    collect_stage_metrics,
)

SCHEMA = "id int, value int"
TENS_PARTITIONING = Partitioning("tens", "value", lambda value: F.floor(value / 10))
INITIAL_ROWS = [(1, 10), (1, 11), (2, 20), (None, 30), (3, None)]


def open_table(spark, path, keys=("id",), **options):
    return ParquetTable(spark, path, SCHEMA, keys, TENS_PARTITIONING, **options)


def read_as_plain_parquet(table):
    return table.spark.read.parquet(table.path).drop("tens")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    target_table = open_table(spark, tmp_path / "a table")
    target_table.replace(rows(*INITIAL_ROWS))
    return target_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = open_table(spark, tmp_path / "absent")
    assert not missing_table.exists() and missing_table.read().isEmpty()


def test_initial_load_does_not_overwrite_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="would destroy"):
        open_table(spark, tmp_path).replace(rows())


def test_merge_replaces_all_rows_per_key_and_never_matches_null_keys(table, rows):
    table.merge(rows((1, 99), (None, 30), (4, 1), (4, 1)))
    assert_same_rows(
        read_as_plain_parquet(table),
        [*INITIAL_ROWS[2:], (1, 99), (None, 30), (4, 1), (4, 1)],
    )


def test_deletes_match_null_keys_and_preserve_upserts_in_same_merge(table, rows):
    table.merge(rows((2, 21)), deletes=rows((None, 0), (1, 0), (2, 0)))
    assert_same_rows(read_as_plain_parquet(table), [(2, 21), (3, None)])


def test_match_nulls_enables_null_safe_merge(spark, table, rows):
    null_safe_table = open_table(spark, table.path, match_nulls=True)
    null_safe_table.merge(rows((None, 31)))
    assert_same_rows(null_safe_table.read(F.col("id").isNull()), [(None, 31)])


def test_merge_without_keys_appends(spark, table, rows):
    open_table(spark, table.path, keys=[]).merge(rows(*INITIAL_ROWS))
    assert_same_rows(read_as_plain_parquet(table), INITIAL_ROWS * 2)


def test_labelled_merge_is_idempotent_and_rejects_conflicting_batch(table, rows):
    batch_df = rows((None, 1))
    conflicting_df = rows((1, None))
    for _ in range(2):
        table.merge(batch_df, Label.checked("batch--1", batch_df))
    with pytest.raises(BatchConflictError):
        table.merge(conflicting_df, Label.checked("batch--1", conflicting_df))
    assert_same_rows(read_as_plain_parquet(table), [*INITIAL_ROWS, (None, 1)])


def test_merge_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.merge(rows(), Label("../elsewhere"))


def test_merge_rewrites_only_partitions_with_replaced_rows(table, rows, tmp_path):
    files_before = list_data_files(tmp_path)
    table.merge(rows((1, 12), (7, 21)))
    files_after = list_data_files(tmp_path)
    assert {file.parent.name for file in files_before - files_after} == {"tens=1"}
    written_partitions = {
        str(file.parent.relative_to(table.path)) for file in files_after - files_before
    }
    assert written_partitions == {"tens=1", "tens=2"}
    assert "Join" not in get_physical_plan(table.read())


def test_empty_overwrite_preserves_schema(table, rows):
    table.replace(table.read().filter("id > 99"))
    assert (
        read_as_plain_parquet(table).dtypes == rows().dtypes
        and read_as_plain_parquet(table).isEmpty()
    )


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, table, rows):
    failing_col = F.when(F.col("id") < 900, 0).otherwise(
        F.raise_error(F.lit("executor lost"))
    )
    failing_df = spark.range(1000, numPartitions=20).withColumn("value", failing_col)
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="executor lost"):
            write(failing_df, Label("batch-1"))
    table.stage_merge(rows((1, 98)), Label("batch-1"))
    assert_same_rows(read_as_plain_parquet(table), INITIAL_ROWS)

    open_table(spark, table.path).merge(rows((1, 99)), Label("batch-1"))
    assert_same_rows(read_as_plain_parquet(table), [*INITIAL_ROWS[2:], (1, 99)])


@pytest.mark.parametrize("step", [(files, "move_contents"), (Journal, "finish")])
def test_next_run_completes_interrupted_publish(spark, table, rows, step):
    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    batch = [(1, 12), (2, 31), (None, 50)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(*step, inject_failure)
        table.merge(rows(*batch), Label("batch-1"))
    open_table(spark, table.path).merge(rows(*batch), Label("batch-1"))
    assert_same_rows(read_as_plain_parquet(table), [*INITIAL_ROWS[3:], *batch])


def test_random_merges_match_python_reference(any_scale, table):
    rng, expected, target_table = (
        random.Random(5),
        INITIAL_ROWS,
        open_table(any_scale, table.path),
    )
    for _ in range(4):
        ids = rng.choices([*range(8), None], k=rng.randrange(6))
        batch = [(row_id, rng.randrange(40)) for row_id in ids]
        expected = [
            row for row in expected if row[0] is None or row[0] not in ids
        ] + batch
        target_table.merge(create_literal_df(any_scale, batch, SCHEMA))
        assert_same_rows(read_as_plain_parquet(target_table), expected)


def test_merge_without_broadcast_shuffles_batch_but_not_target(at_scale, tmp_path):
    target_table = open_table(at_scale, tmp_path / "large")
    target_table.replace(at_scale.range(200_000).withColumn("value", F.col("id") % 40))
    batch_df = at_scale.range(199_950, 200_050).withColumn("value", F.lit(0))
    assert count_shuffled_rows(at_scale, lambda: target_table.merge(batch_df)) < 3000
    assert read_as_plain_parquet(target_table).count() == 200_050


def test_large_merge_writes_unchanged_rows_about_once(at_scale, tmp_path):
    target_table = open_table(at_scale, tmp_path / "large")
    initial_df = at_scale.range(50_000).withColumn("value", F.col("id") % 40)
    target_table.replace(initial_df)
    stages = collect_stage_metrics(
        at_scale, lambda: target_table.merge(initial_df.filter("id < 40"))
    )
    assert sum(stage.outputRecords() for stage in stages) < 52_000
    assert_same_rows(read_as_plain_parquet(target_table), initial_df)


@pytest.mark.parametrize("write", ["merge", "replace"])
def test_large_load_interrupted_between_file_moves_loses_no_rows(
    at_scale, tmp_path, write
):
    def move_then_fail(*args, original_move=files.move_contents):
        original_move(*args)
        raise RuntimeError("stopped by the test")

    target_table = open_table(at_scale, tmp_path / "large")
    initial_df = at_scale.range(2000).withColumn("value", F.col("id") % 40)
    batch_df = initial_df.filter("id < 1000").withColumn("value", 49 - F.col("value"))
    target_table.replace(initial_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "move_contents", move_then_fail)
        getattr(target_table, write)(batch_df, Label("batch-1"))
    assert open_table(at_scale, target_table.path).has_taken(Label("batch-1"))
    expected_df = (
        batch_df.union(initial_df.filter("id >= 1000"))
        if write == "merge"
        else batch_df
    )
    assert_same_rows(read_as_plain_parquet(target_table), expected_df)


@pytest.mark.parametrize("change", [None, "rows", "table"])
def test_prepared_merge_is_reused_unless_inputs_changed(spark, table, rows, change):
    uncommitted_load = table.prepare_merge(rows((1, 12)), Label("batch-1"))
    reopened_table = open_table(spark, table.path)
    added_rows = [(5, 15)] if change == "table" else []
    if added_rows:
        reopened_table.merge(rows(*added_rows))
    row = (1, 13) if change == "rows" else (1, 12)
    retried_load = reopened_table.prepare_merge(rows(row), Label("batch-1"))
    reopened_table.commit(retried_load)
    assert (retried_load == uncommitted_load) == (change is None)
    assert_same_rows(
        read_as_plain_parquet(table), [*INITIAL_ROWS[2:], *added_rows, row]
    )
