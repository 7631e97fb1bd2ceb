"""Test cost basis and return calculations against plain Python reference implementations."""

from collections import defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest

from starledger.portfolio.cost_basis import (
    average_cost_basis,
    compute_fifo_gains,
    fifo_realised_gains,
)
from starledger.portfolio.valuation import money_weighted_return
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_raw_df,
    collect_rows,
    make_trade,
)

VALID_TRADES_SQL = """
    SELECT account_id, security_id, trade_type = 'BUY', quantity, price::DECIMAL(18, 2),
           make_timestamp(trade_timestamp)
    FROM trades
    WHERE account_id + security_id + trade_timestamp IS NOT NULL
      AND trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
    ORDER BY trade_timestamp, trade_type, trade_id NULLS LAST, price, quantity
"""


@pytest.fixture(
    params=[
        ("spark", "small_dir"),
        ("at_scale", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


def group_trades_by_holding(source_dir):
    holdings = defaultdict(list)
    for account, security, *details in collect_rows(
        query_duckdb(source_dir, VALID_TRADES_SQL)
    ):
        holdings[account, security].append(details)
    return holdings


def test_fifo_gains_match_hand_calculated_values(spark):
    trades = [
        make_trade(1, "2022-01-01", "SELL", 4, 9.0),
        make_trade(2, "2023-01-01", "BUY", 10, 1.0),
        make_trade(3, "2023-06-01", "SELL", 12, 5.0),
        make_trade(4, "2023-06-01", "BUY", 10, 2.0),
        make_trade(5, "2024-01-01", "SELL", 9, 3.0),
        make_trade(6, "2024-02-01", "BUY", 5, 7.0),
    ]
    assert_same_rows(
        compute_fifo_gains(make_raw_df(spark, "trades", trades)).drop(
            "account_id", "security_id"
        ),
        [(2022, 0, 4, 0, 0, 0), (2023, 12, 0, 60, 14, 46), (2024, 8, 1, 24, 16, 8)],
    )


def test_fifo_gains_match_lot_queue_reference(setting):
    totals = defaultdict(
        lambda: {"matched": 0, "unmatched": 0, "proceeds": 0, "cost": 0}
    )
    for holding, trades in group_trades_by_holding(setting[1]).items():
        lots = deque()
        for is_buy, units, price, trade_time in trades:
            if is_buy:
                lots.append((units, price))
                continue
            year_totals = totals[*holding, trade_time.year]
            while units and lots:
                lot_units, lot_price = lots.popleft()
                matched_units = min(units, lot_units)
                if matched_units < lot_units:
                    lots.appendleft((lot_units - matched_units, lot_price))
                units -= matched_units
                year_totals["matched"] += matched_units
                year_totals["proceeds"] += matched_units * price
                year_totals["cost"] += matched_units * lot_price
            year_totals["unmatched"] += units
    assert_same_rows(
        fifo_realised_gains(*setting),
        [
            (*key, *year_totals.values(), year_totals["proceeds"] - year_totals["cost"])
            for key, year_totals in totals.items()
        ],
    )


def test_average_cost_matches_exact_arithmetic_reference(setting):
    expected = []
    for holding, trades in group_trades_by_holding(setting[1]).items():
        units_held = 0
        book_cost = Fraction(0)
        cost_of_sales = Fraction(0)
        for is_buy, units, price, _ in trades:
            if is_buy:
                units_held = units_held + units
                book_cost = book_cost + units * Fraction(price)
            elif units_held:
                sale_cost = book_cost * min(units, units_held) / units_held
                units_held = max(units_held - units, 0)
                book_cost = book_cost - sale_cost
                cost_of_sales = cost_of_sales + sale_cost
        average_cost = float(book_cost / units_held) if units_held else None
        expected.append(
            (*holding, units_held, float(book_cost), average_cost, float(cost_of_sales))
        )
    actual = average_cost_basis(*setting).collect()
    assert_same_rows(actual, expected)
    assert all(row.book_cost == 0 for row in actual if row.units_held == 0)


def test_money_weighted_returns_solve_irr_equation(setting):
    currency_by_security = dict(
        collect_rows(
            query_duckdb(setting[1], "SELECT security_id, currency FROM securities")
        )
    )
    trades = [
        row
        for row in collect_rows(query_duckdb(setting[1], VALID_TRADES_SQL))
        if row[1] in currency_by_security
    ]
    latest_prices = {
        row[1]: row[4] for row in sorted(trades, key=lambda row: (row[5], row[4]))
    }
    cash_flows = defaultdict(lambda: defaultdict(Decimal))
    closing_values = defaultdict(Decimal)
    for account, security, is_buy, units, price, trade_time in trades:
        key, signed_units = (account, currency_by_security[security]), (
            units if is_buy else -units
        )
        cash_flows[key][(trades[-1][5].date() - trade_time.date()).days] -= (
            signed_units * price
        )
        cash_flows[key][0] += signed_units * latest_prices[security]
        closing_values[key] += signed_units * latest_prices[security]

    def brackets_root(key, *rates):
        value_at_low, value_at_high = (
            sum(
                float(amount) * (1 + rate) ** (days / 365)
                for days, amount in cash_flows[key].items()
            )
            for rate in rates
        )
        return value_at_low < 0 < value_at_high or value_at_high < 0 < value_at_low

    returns = collect_rows(money_weighted_return(*setting))
    assert_same_rows(
        [row[:3] for row in returns],
        [(*key, closing_values[key]) for key in closing_values],
    )
    for account, currency, _, rate in returns:
        assert (rate is not None) == brackets_root((account, currency), -0.9, 10)
        assert rate is None or brackets_root(
            (account, currency), rate - 1e-7, rate + 1e-7
        )
