"""Test report jobs on small trade datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from starledger.jobs import JOBS
from tests.support import assert_same_rows, make_trade, write_tables

ISA = (10, 1, "ISA", "Active", date(2020, 1, 1))
PENSION = (10, 2, "Pension", "Active", None)
SOURCE = {
    "accounts": [ISA],
    "securities": [
        (1, "AAA", "Shares", "Equity", "Energy", "GBP"),
        (2, "BBB", "Gilts", "Bond", None, "GBP"),
    ],
    "trades": [
        make_trade(1, "2025-04-05", quantity=100, price=10.0),
        make_trade(2, "2025-11-03", "SELL", quantity=40, price=5.0),
        make_trade(3, "2025-12-01", quantity=50, price=2.0, security=2),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **SOURCE | tables)
    )


def test_holdings_are_valued_at_latest_price(run):
    expected = [(1, "GBP", "Equity", 1, 300, 0.75), (1, "GBP", "Bond", 1, 100, 0.25)]
    assert_same_rows(run("portfolio_valuation"), expected)


def test_assets_are_forward_filled_for_months_without_trades(run):
    assets = run("month_end_assets").orderBy("month_end").collect()
    assert assets[0].month_end == date(2025, 4, 30)
    assert [row.market_value for row in assets] == [1000] * 7 + [300, 400]


def test_isa_allowance_nets_sale_proceeds_and_includes_dates_beyond_calendar(run):
    future_trade = make_trade(4, "2028-04-06", quantity=3000, price=10.0)
    assert_same_rows(
        run("isa_allowance_usage", trades=[*SOURCE["trades"], future_trade]),
        [
            (10, 2024, 1000, 1000, False),
            (10, 2025, -100, 0, False),
            (10, 2028, 30000, 29900, True),
        ],
    )


def test_backdated_address_change_restates_only_trades_from_effective_date(run):
    restated_df = run(
        "restated_trades",
        customer_history=[(1, 1, None, None, "York", None, date(2020, 1, 1))],
        customer_history_delta=[(2, 1, None, None, "Hull", None, date(2025, 12, 1))],
    )
    assert_same_rows(restated_df, [(3, date(2025, 12, 1), 1, 1, "York", 2, "Hull")])


def test_skips_trades_not_after_high_watermark(run):
    incoming_trades = [
        make_trade(5, "2025-12-01"),
        make_trade(6, "2025-12-02"),
        make_trade(7, None),
        SOURCE["trades"][0],
    ]
    skipped_df = run(
        "skipped_trades", trades_delta=[(*row, 1) for row in incoming_trades]
    )
    assert_same_rows(skipped_df.select("trade_id"), [(5,), (7,), (1,)])


def test_gross_value_preserves_precision_for_large_prices(run):
    trades = [
        make_trade(1, "2025-01-02", quantity=3, price=1e16),
        make_trade(2, "2025-01-02", price=0.01),
    ]
    summary_df = run("trade_summary", trades=trades)
    assert summary_df.first().gross_value == Decimal("30000000000000000.01")


def test_trades_before_first_extract_use_earliest_account_state(run):
    extracts = [(*ISA, date(2025, 6, 30)), (*PENSION, date(2025, 12, 1))]
    assert_same_rows(
        run("misattributed_trading", account_extracts=extracts),
        [
            (2025, "GBP", "ISA", "Pension", True, 2, 1, 1200),
            (2025, "GBP", "Pension", "Pension", False, 1, 1, 100),
        ],
    )


def test_value_at_risk_is_third_largest_loss(run):
    # The price drops 50% over a weekend, then 25%, 10% and 1%.
    prices = {
        "05": 800.0,
        "06": 400.0,
        "09": 300.0,
        "10": 270.0,
        "11": 267.3,
        "22": 1.0,
    }
    trades = [
        make_trade(1, f"2025-12-{day}", quantity=2, price=price)
        for day, price in prices.items()
    ]
    assert_same_rows(
        run("account_value_at_risk", trades=trades), [(10, "GBP", 2673.0, 267.3)]
    )
