"""A minimal source dataset that passes every data quality test."""

from datetime import date

from tests.support import make_trade

OPENED_DATE = date(2023, 1, 10)
CLEAN_SOURCE = {
    "customers": [(1,)],
    "customer_history": [(1, 1, None, None, "York", None, OPENED_DATE)],
    "accounts": [(10, 1, "ISA", "Active", OPENED_DATE)],
    "securities": [(1, "AAA", "Instrument", "Equity", "Energy", "GBP")],
    "trades": [
        make_trade(1, "2023-01-10"),
        make_trade(2, "2024-03-16 23:59:59", side=None),
    ],
}
