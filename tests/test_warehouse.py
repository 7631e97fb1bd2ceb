"""Test warehouse reruns, crash recovery, key repair, publishing and PII erasure."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from starledger.customers.retention import erase_former_customers
from starledger.maintenance import upkeep
from starledger.maintenance.late_keys import repair_fact_keys
from starledger.plans.end_to_end import Platform, warehouse_run_history
from starledger.plans.publishing import publish_sql_warehouse
from starledger.plans.warehouse import BuildOptions, Warehouse, build_warehouse
from starledger.quality.mart_tests import check_marts, quality_report
from starledger.sources.parquet_table import ParquetTable
from starledger.sources.raw import read_extract
from tests.clean import CLEAN_SOURCE, OPENED_DATE
from tests.support import (
    assert_same_rows,
    list_data_files,
    compute_expected_result,
    get_physical_plan,
    make_raw_df,
    collect_rows,
    make_trade,
    write_tables,
)

ORPHAN_TRADE = make_trade(3, "2024-01-05", account=11)
INCREMENTAL_SOURCE = CLEAN_SOURCE | {
    "trades": [*CLEAN_SOURCE["trades"], ORPHAN_TRADE],
    "trades_delta": [
        (*make_trade(1, "2028-02-01"), 1),
        (*make_trade(4, "2024-03-15"), 1),
    ],
    "accounts_next": [*CLEAN_SOURCE["accounts"], (11, 1, "ISA", "Active", OPENED_DATE)],
    "securities_next": CLEAN_SOURCE["securities"],
}


def sources(spark, **overrides):
    return {
        name: make_raw_df(spark, name, rows)
        for name, rows in (CLEAN_SOURCE | overrides).items()
    }


def collect_failures(report_df):
    return collect_rows(
        report_df.filter("failures > 0").select("column_name", "test", "failures")
    )


def stop(*_, **__):
    raise RuntimeError("stopped by the test")


@pytest.mark.parametrize("time, lookback", [(None, 0), ("2024-03-16", 168)])
def test_fact_build_is_idempotent(spark, tmp_path, time, lookback):
    tables = sources(spark, trades=[make_trade(1, time), make_trade(None, time)])
    for _ in range(3):
        marts = Warehouse(spark, tmp_path).build(
            tables, BuildOptions(timedelta(hours=lookback))
        )
        assert_same_rows(marts["fact_trades"].select("trade_bk"), [(1,), (None,)])


def test_refresh_interrupted_between_models_can_be_retried(spark, tmp_path):
    Warehouse(spark, tmp_path).build(sources(spark))
    new_trades = [
        make_trade(2, "2024-05-01", account=11),
        make_trade(None, "2024-05-01"),
    ]
    updated_sources = sources(
        spark, accounts=INCREMENTAL_SOURCE["accounts_next"], trades=new_trades
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ParquetTable, "commit", stop)
        Warehouse(spark, tmp_path).build(updated_sources)
    marts = Warehouse(spark, tmp_path).build(updated_sources)
    joined_df = marts["fact_trades"].join(marts["dim_account"], "account_sk")
    assert_same_rows(
        joined_df.select("trade_bk", "account_bk"), [(1, 10), (2, 11), (None, 10)]
    )


def test_repaired_fact_passes_quality_checks_in_three_scans(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **INCREMENTAL_SOURCE)
    output_dir = tmp_path / "marts"
    build_warehouse(spark, source_dir, output_dir)
    assert collect_failures(quality_report(spark, source_dir, output_dir)) == [
        ("account_sk", "not_null", 1)
    ]
    for _ in range(2):
        report_df = repair_fact_keys(spark, source_dir, output_dir)
        assert_same_rows(
            report_df.select("trade_bk", "keys_filled", "resolved"), [(3, 1, True)]
        )

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    check_results_df = check_marts(Warehouse(session, output_dir).marts())
    assert collect_failures(check_results_df) == []
    assert (
        len(
            re.findall(
                r"FileScan .*/fact_trades\]", get_physical_plan(check_results_df)
            )
        )
        == 3
    )


def test_maintenance_recovers_from_failure_before_last_job(
    spark, awkward_dir, tmp_path
):
    job = upkeep.maintain_warehouse_fact
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(upkeep, "repair_keys", stop)
        job(spark, awkward_dir, tmp_path)
    columns = job(spark, awkward_dir, tmp_path).columns
    fact_df = spark.read.parquet(str(tmp_path / "fact_trades"))
    assert_same_rows(fact_df.select(columns), compute_expected_result(job, awkward_dir))


def test_published_marts_are_queryable_by_name_after_merge(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **INCREMENTAL_SOURCE)
    profile = collect_rows(
        publish_sql_warehouse(spark, source_dir, tmp_path / "out", "ops", "sales")
    )
    assert len(profile) == 45
    assert {
        ("fact_trades", "account_sk", 3, 1, 1),
        ("dim_date", "year", 2922, 0, 8),
    } < set(profile)
    updated_trade_df = spark.sql(
        "SELECT trade_bk, date_sk FROM sales.fact_trades WHERE trade_month = 202802"
    )
    assert_same_rows(updated_trade_df, [(1, 20280201)])
    assert "PartitionFilters: [isnotnull(trade_month" in get_physical_plan(
        updated_trade_df
    )
    assert spark.table("ops.trades").count() == 3


def test_run_history_reports_new_and_resolved_failures(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **INCREMENTAL_SOURCE)
    for _ in range(2):
        history_df = warehouse_run_history(spark, source_dir, tmp_path / "platform")
    assert history_df.count() == 72
    assert_same_rows(
        history_df.filter("failures > 0 OR failures_change != 0").drop("model"),
        [
            (1, "account_sk", "not_null", 3, 1, None),
            (2, "account_sk", "not_null", 4, 1, 0),
            (2, "date_sk", "relationships", 4, 1, 1),
            (3, "account_sk", "not_null", 4, 0, -1),
            (3, "date_sk", "relationships", 4, 0, -1),
        ],
    )


def test_erased_pii_is_absent_from_all_data_files_after_rebuild(spark, tmp_path):
    # Customer names and emails are synthetic test data.
    customer_names = {1: "stays", 2: "leaves"}
    tables = {
        "customers": [
            (customer_id, name) for customer_id, name in customer_names.items()
        ],
        "customer_history": [
            (customer_id, customer_id, f"{name}@mail.example")
            for customer_id, name in customer_names.items()
        ],
        "accounts": [
            (10, 2, "ISA", "Closed"),
            (11, 1, "ISA", "Closed"),
            (12, 1, "ISA", None),
        ],
    }
    source_dir = write_tables(tmp_path / "source", **CLEAN_SOURCE | tables)
    output_dir = tmp_path / "platform"
    versions_df = erase_former_customers(spark, source_dir, output_dir).select(
        "first_name", "erased"
    )
    assert_same_rows(versions_df, [("stays", False), (None, True)])

    marts = Platform(spark, str(output_dir)).warehouse.build(
        read_extract(spark, source_dir)
    )
    assert marts["fact_trades"].count() == len(CLEAN_SOURCE["trades"])
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in list_data_files(output_dir)
        ]
    )
    assert "stays" in file_contents and "leaves" not in file_contents
