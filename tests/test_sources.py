"""Test reading, extracting and landing raw tables, and scratch storage cleanup."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.runtime import scratch
from starledger.sources.catalog import load_source_tables
from starledger.sources.extract import extract_source_tables
from starledger.sources.landing import LandingZone, land_raw_zone
from starledger.sources.raw import MissingColumnsError, conform_to_schema, read_source
from starledger.sources.schemas import SOURCE_TABLES
from starledger.sources.tables import replace_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_raw_df,
    make_trade,
    write_tables,
)


def test_conform_to_schema_reorders_upcasts_and_drops_columns(spark):
    expected_df = make_raw_df(spark, "trades", [make_trade(1, "2024-03-15")])
    input_df = expected_df.select(
        F.lit("x").alias("extra"), *reversed(expected_df.columns)
    )
    conformed_df = conform_to_schema(
        input_df.withColumn("trade_id", F.col("trade_id").cast("int")), "trades"
    )
    assert conformed_df.dtypes == expected_df.dtypes
    assert_same_rows(conformed_df, expected_df)


def test_read_source_raises_on_missing_column(spark, tmp_path):
    make_raw_df(spark, "accounts", []).drop("opened_date").write.parquet(
        str(tmp_path / "accounts")
    )
    with pytest.raises(MissingColumnsError, match="opened_date"):
        read_source(spark, tmp_path, "accounts")


def test_extract_matches_source_and_is_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    for _ in range(2):
        manifest = extract_source_tables(
            spark, awkward_dir, tmp_path / "new folder"
        ).collect()
    assert sorted(row.table_name for row in manifest) == sorted(SOURCE_TABLES)
    for row in manifest:
        assert row.source_rows == row.extracted_rows == len(awkward[row.table_name])
        assert row.size_bytes == sum(
            file.stat().st_size for file in list_data_files(row.path)
        )
        extracted_table = pq.read_table(row.path)
        assert extracted_table.schema.equals(
            pq.read_schema(f"{awkward_dir}/{row.table_name}.parquet")
        )
        assert_same_rows(extracted_table, awkward[row.table_name])


def test_empty_tables_are_extracted_and_landed(spark, empty_dir):
    manifest_df = extract_source_tables(spark, empty_dir)
    assert_same_rows(manifest_df.select("source_rows", "extracted_rows"), [(0, 0)] * 5)
    inventory_df = land_raw_zone(spark, empty_dir)
    assert_same_rows(inventory_df.select("row_count", "distinct_ids"), [(0, 0)] * 5)


def test_extract_cannot_overwrite_source(spark, tmp_path):
    source_dir = write_tables(tmp_path / "with space", trades=[make_trade(1, None)])
    with pytest.raises(ValueError, match="would destroy"):
        extract_source_tables(spark, source_dir, source_dir)
    with pytest.raises(ValueError, match="not part of a table"):
        replace_table(spark.range(1), source_dir)
    assert read_source(spark, source_dir, "trades").count() == 1


def test_later_extracts_overwrite_only_matching_landing_tables(
    spark, awkward, awkward_dir, tmp_path
):
    inventory = land_raw_zone(spark, awkward_dir, tmp_path, prefix="in").collect()
    zone = LandingZone(spark, tmp_path, "in")
    landed_tables = zone.tables()
    assert len(inventory) == len(SOURCE_TABLES)
    for name, prefix, row_count, distinct_ids, size_bytes in inventory:
        expected = awkward.get(f"{name}_next", awkward[name])
        assert_same_rows(landed_tables[name], expected)
        assert (prefix, row_count) == (f"in/{name}/", len(expected))
        assert (
            distinct_ids == len({row[0] for row in expected} - {None})
            and size_bytes > 0
        )

    files_before = list_data_files(tmp_path)
    zone.publish({"accounts": make_raw_df(spark, "accounts", [(1,)])})
    assert {file.parent.name for file in list_data_files(tmp_path) ^ files_before} == {
        "accounts"
    }


def test_loaded_tables_are_registered_in_catalog_and_readable_as_sources(
    at_scale, awkward, awkward_dir, tmp_path
):
    load_source_tables(at_scale, awkward_dir, tmp_path)
    assert at_scale.table("source_trades").dtypes[-1] == (
        "trade_timestamp",
        "timestamp_ntz",
    )
    for table in SOURCE_TABLES:
        assert_same_rows(
            read_source(at_scale, tmp_path / "source", table), awkward[table]
        )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists() and outer_scope_df.count() == 3
    assert str(scoped_dir.parent) in (
        shared_dir or spark.sparkContext.getCheckpointDir()
    )
