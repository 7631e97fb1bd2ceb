"""Tests for incremental loads, backfills and key repairs, using hand-computed cases."""

from datetime import date, datetime, timedelta

import pytest

from starledger.maintenance.account_history import dim_account_history
from starledger.maintenance.batches import Batch, open_trade_table
from starledger.maintenance.dimension_updates import (
    dim_account_upsert,
    dim_customer_incremental,
)
from starledger.maintenance.fact_loads import (
    LoggedFactLoader,
    fact_load_resume,
    fact_trades_full_refresh,
    fact_trades_incremental,
)
from starledger.maintenance.late_keys import repair_fact_keys
from starledger.maintenance.trade_tables import (
    MonthlyTotals,
    compute_monthly_totals,
    reload_period,
)
from starledger.operators.incremental import filter_after_high_water_mark
from starledger.plans.dimensions import account_dimension, security_dimension
from starledger.plans.facts import create_fact_loader, open_fact_table, read_fact
from starledger.sources.journal import Label
from starledger.sources.schemas import TRADES_SCHEMA
from tests.support import (
    assert_same_rows,
    compute_expected_result,
    micros,
    query_duckdb,
    make_raw_df,
    make_trade,
    write_tables,
)

HIGH_WATER_MARK = "2024-03-15 10:00"
EXISTING_TRADES = [make_trade(1, "2024-02-29"), make_trade(2, HIGH_WATER_MARK)]
INCOMING_TRADES = [
    make_trade(1, "2024-04-01", price=2.0),
    make_trade(2, HIGH_WATER_MARK, price=2.0),
    make_trade(3, "2024-03-15 10:00:00.000001"),
    make_trade(4, HIGH_WATER_MARK),
    make_trade(5, "2024-03-14 10:00:00.000001"),
    make_trade(6, "2024-03-14 10:00"),
    make_trade(7, None),
]


@pytest.fixture
def trades(spark):
    return lambda rows: make_raw_df(spark, "trades", rows)


@pytest.fixture
def loader(spark, tmp_path, trades):
    dim_account = account_dimension(make_raw_df(spark, "accounts", [(10,)]))
    dim_security = security_dimension(make_raw_df(spark, "securities", [(1,)]))
    fact_loader = create_fact_loader(
        open_fact_table(spark, tmp_path), dim_account, dim_security
    )
    fact_loader.load(trades(EXISTING_TRADES))
    return fact_loader


def read_prices(loader):
    return loader.table.read().select("trade_bk", "price")


def test_load_filters_by_high_water_mark_and_is_idempotent(loader, trades):
    for _ in range(2):
        loader.load(trades([*INCOMING_TRADES, make_trade(None, "2024-03-20")]))
        assert_same_rows(
            read_prices(loader), [(1, 2.0), (2, 1.0), (3, 1.0), (None, 1.0)]
        )


def test_lookback_loads_recent_late_trades_and_corrections(loader, trades):
    loader.load(trades(INCOMING_TRADES), lookback=timedelta(days=1))
    assert_same_rows(
        read_prices(loader), [(1, 2.0), (2, 2.0), (3, 1.0), (4, 1.0), (5, 1.0)]
    )


def test_correction_can_lower_high_water_mark(loader, trades):
    loader.load(trades([make_trade(2, "2024-01-31")]), lookback=timedelta(days=90))
    assert loader.mark() == micros("2024-02-29")


def test_nanosecond_timestamp_advances_high_water_mark_without_error(loader, trades):
    corrupt_trade = (*make_trade(8, None)[:-1], micros(HIGH_WATER_MARK) * 1000)
    loader.load(trades([corrupt_trade]))
    loader.load(trades(INCOMING_TRADES), lookback=timedelta(days=7))
    assert loader.mark() == corrupt_trade[-1]
    assert_same_rows(read_prices(loader), [(1, 1.0), (2, 1.0), (8, 1.0)])


def test_loads_newer_row_added_to_previously_loaded_batch(spark, tmp_path):
    for batch in (
        [make_trade(5, "2024-04-01")],
        [make_trade(5, "2024-04-01"), make_trade(6, "2024-04-02")],
    ):
        source_dir = write_tables(
            tmp_path, trades=EXISTING_TRADES, trades_delta=[(*row, 1) for row in batch]
        )
        fact_df = fact_trades_incremental(spark, source_dir, tmp_path / "marts")
    assert_same_rows(fact_df.select("trade_bk"), [(1,), (2,), (5,), (6,)])


def test_source_dropped_by_full_refresh_can_be_reloaded(loader, trades):
    for _ in range(2):
        loader.load(trades(EXISTING_TRADES), full_refresh=True)
        loader.load(
            trades([make_trade(3, HIGH_WATER_MARK)]), lookback=timedelta(days=1)
        )
    assert_same_rows(read_prices(loader), [(1, 1.0), (2, 1.0), (3, 1.0)])


def test_negative_lookback_is_rejected(trades):
    with pytest.raises(ValueError, match="negative"):
        filter_after_high_water_mark(
            trades([]), "trade_timestamp", 0, timedelta(hours=-1)
        )


def test_truncated_fact_table_loads_all_trades(loader, trades):
    loader.load(trades([]), full_refresh=True)
    assert loader.mark() is None
    loader.load(trades(INCOMING_TRADES))
    assert read_prices(loader).count() == len(INCOMING_TRADES)


def test_uncommitted_batch_leaves_high_water_mark_and_log_unchanged(
    loader, trades, tmp_path
):
    logged_loader = LoggedFactLoader(loader, str(tmp_path / "log"))
    batch = Batch(1, trades(INCOMING_TRADES), Label("batch-1"))
    logged_loader.prepare(batch)
    assert (
        loader.mark() == micros(HIGH_WATER_MARK)
        and logged_loader.log([batch]).isEmpty()
    )
    logged_loader.load(batch)
    logged_loader.load(batch)
    assert_same_rows(
        logged_loader.log([batch]),
        [(1, datetime.fromisoformat(HIGH_WATER_MARK), 7, 2, 1, 3)],
    )


def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir, tmp_path):
    for _ in range(2):
        log_df = fact_load_resume(spark, awkward_dir, tmp_path)
    assert_same_rows(log_df, compute_expected_result(fact_load_resume, awkward_dir))
    fact_df = read_fact(open_fact_table(spark, tmp_path))
    assert_same_rows(
        fact_df, compute_expected_result(fact_trades_incremental, awkward_dir)
    )


def test_backfill_preserves_other_periods_and_can_clear_target_period(
    spark, trades, tmp_path
):
    outside_period = [
        make_trade(1, "2024-02-29"),
        make_trade(None, "2024-03-01"),
        make_trade(2, None),
    ]
    inside_period = [make_trade(1, "2024-03-02"), make_trade(None, "2024-03-31 23:59")]
    backfill_rows = [make_trade(3, "2024-03-05"), make_trade(None, "2024-03-06")]
    period = date(2024, 3, 2), date(2024, 3, 31)
    table = open_trade_table(spark, tmp_path / "trades", TRADES_SCHEMA)
    table.replace(
        trades([*outside_period, *inside_period, make_trade(3, "2021-01-01")])
    )
    for _ in range(2):
        reload_period(
            table, trades([*backfill_rows, make_trade(9, "2024-04-01")]), *period
        )
        assert_same_rows(table.read(), outside_period + backfill_rows)
    reload_period(table, trades([]), *period)
    assert_same_rows(table.read(), outside_period)


def test_totals_count_batch_once_when_interrupted_between_commits(
    spark, trades, tmp_path, monkeypatch
):
    batch = [
        make_trade(1, "2024-04-01", quantity=5),
        make_trade(None, None, security=None),
    ]
    interrupted = MonthlyTotals(spark, tmp_path)
    interrupted.apply(trades(EXISTING_TRADES), Label("initial"))
    monkeypatch.setattr(interrupted.trades, "commit", lambda load: None)
    interrupted.apply(trades(batch), Label("batch-1"))

    resumed = MonthlyTotals(spark, tmp_path)
    resumed.apply(trades(batch), Label("batch-1"))
    assert_same_rows(resumed.trades.read(), [EXISTING_TRADES[1], *batch])
    assert_same_rows(
        resumed.totals.read(),
        compute_monthly_totals(trades([EXISTING_TRADES[1], *batch])),
    )


def test_key_repair_writes_surrogate_keys_and_preserves_rows_and_measures(
    spark, awkward_dir, tmp_path
):
    expected_sql = """
        SELECT trade_id, quantity, price, md5(a.id::VARCHAR), md5(s.id::VARCHAR)
        FROM trades
        LEFT JOIN (SELECT account_id AS id FROM accounts
                   UNION SELECT account_id FROM accounts_next) a ON a.id = account_id
        LEFT JOIN (SELECT security_id AS id FROM securities
                   UNION SELECT security_id FROM securities_next) s ON s.id = security_id
    """
    repair_fact_keys(spark, awkward_dir, tmp_path)
    fact_df = read_fact(open_fact_table(spark, tmp_path))
    assert_same_rows(
        fact_df.select("trade_bk", "quantity", "price", "account_sk", "security_sk"),
        query_duckdb(awkward_dir, expected_sql),
    )


def test_incremental_customer_load_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        versions_df = dim_customer_incremental(spark, awkward_dir, tmp_path)
    assert_same_rows(
        versions_df, compute_expected_result(dim_customer_incremental, awkward_dir)
    )


def test_retried_upsert_returns_same_report(spark, awkward_dir, tmp_path):
    for _ in range(2):
        report_df = dim_account_upsert(spark, awkward_dir, tmp_path)
    assert_same_rows(
        report_df, compute_expected_result(dim_account_upsert, awkward_dir)
    )
    stored_df = spark.read.parquet(str(tmp_path / "merged_dim_account")).drop(
        "id_range"
    )
    assert_same_rows(stored_df, report_df.drop("outcome"))


def test_incremental_account_history_matches_full_build(spark, awkward, tmp_path):
    for max_year in (2022, 2025, 2025):
        extracts = [
            row for row in awkward["account_extracts"] if row[-1].year <= max_year
        ]
        source_dir = write_tables(tmp_path, account_extracts=extracts)
        history_df = dim_account_history(spark, source_dir, tmp_path / "marts")
    assert_same_rows(
        history_df, compute_expected_result(dim_account_history, source_dir)
    )


def test_full_refresh_overwrites_existing_rows(
    spark, loader, trades, awkward_dir, tmp_path
):
    loader.load(trades(INCOMING_TRADES))
    refreshed_df = fact_trades_full_refresh(spark, awkward_dir, tmp_path)
    assert_same_rows(
        refreshed_df, compute_expected_result(fact_trades_full_refresh, awkward_dir)
    )
