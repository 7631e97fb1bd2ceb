"""A small source dataset with ties, nulls, duplicates, orphan keys and boundary values.

All names, addresses and emails are synthetic. Values are sampled from small pools so that
collisions that are rare in real data occur frequently. The data is also skewed: one customer
accounts for a third of the change feed, and one holding for a third of the trades.
"""

import random
from datetime import date, timedelta

from tests.support import micros

BOUNDARY_TIMES = [
    "1969-12-31 23:59:59.999999",
    "1970-01-01",
    "2019-12-31 23:59:59.999999",
    "2020-01-01",
    "2020-12-31 12:00",
    "2023-02-28 09:00",
    "2023-03-01 09:00",
    "2024-02-29 23:45",
    "2024-03-01 00:15",
    "2024-03-01 00:45:00.000001",
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
    "2025-09-30 23:59:59.999999",
    "2025-10-01",
    "2025-11-21 10:00",
    "2025-11-22 10:00",
    "2025-12-12 21:00",
    "2025-12-12 21:00:00.000001",
    "2025-12-19 21:00",
]
LATER_TIMES = {
    1: ["2025-12-19 21:00:00.000001", "2025-12-31 23:59:59.999999"],
    2: ["2025-12-31 23:59:59.999999", "2026-01-01", "2026-01-02"],
    4: ["2025-12-30"],
    7: ["2026-01-02", "2027-12-31 23:59:59.999999", "2028-01-01"],
}
CITIES = ["Ambleford", "ambleford", "Ambleford ", "Øsby", "", None]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random edge-case rows for all raw tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date():
        typical = date(2020, 11, 30) + timedelta(days=31 * rng.randrange(64))
        return choice([typical] * 6 + [date(2024, 3, 1), date(2024, 12, 31), None])

    def random_timestamp():
        typical = micros("2021-01-04") + rng.randrange(250) * micros("1970-01-08 00:20")
        return choice([typical] * 5 + [micros(choice(BOUNDARY_TIMES))] * 5 + [None])

    def random_contact():
        email = f"user{rng.randrange(900)}@mail.example"
        street = f"{rng.randrange(400)} Élm Row"
        return (
            choice([email, email, email.upper(), f" {email}", "", None]),
            choice([street, street, street.lower(), " ", None]),
            choice(CITIES),
            choice(["QA1 1AA", "qa1 1aa", "QB2 2BB", "", None]),
        )

    def random_history_row(entry_id):
        shared_contact = (None, "", "Ambleford", None)
        customer_id = choice([1, rng.randrange(2, 33)] * 3 + [None])
        return (
            entry_id,
            customer_id,
            *choice([random_contact(), shared_contact]),
            random_date(),
        )

    def random_account(account_id):
        account_type = choice(["ISA", "Pension", "Dealing", "isa", None])
        customer_id = (
            1 if account_id == 1 else choice([rng.randrange(1, 33)] * 6 + [2, None])
        )
        status = choice(["Active", "Active", "Closed", "Frozen", None])
        return (account_id, customer_id, account_type, status, random_date())

    def random_security(security_id):
        return (
            security_id,
            choice(["AAA", "BBB", None]),
            f"Instrument {security_id}",
            choice(["Equity", "ETF", "Fund", "Bond", "Bond", "equity", None]),
            choice(["Energy", "Retail", "", None]),
            choice(["GBP", "GBP", "GBP", "USD", "gbp", None]),
        )

    def random_trade(trade_id, trade_time):
        holding_key = (choice([*range(1, 34), None]), choice([*range(1, 17), None]))
        return (
            choice([trade_id] * 12 + [None]),
            *choice([(1, 1), holding_key, holding_key]),
            choice(["BUY"] * 8 + ["SELL"] * 5 + ["buy", "", None]),
            choice([1, 2, 3, 5, 8, 40] * 4 + [0, -3, 1_500_000_000, None]),
            choice(
                [0.01, 0.1, 1.15, 2.3, 4.6, 19.99] * 3
                + [33_878.01, 0.0, -0.0, -1.5, None]
            ),
            trade_time,
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_next_extract(rows, make_row, new_ids):
        retained_rows = [
            choice([row, row, make_row(row[0])]) for row in rows if rng.random() < 0.9
        ]
        return with_duplicates(retained_rows + [make_row(new_id) for new_id in new_ids])

    birth_dates = [
        date(1960, 2, 29),
        date(1984, 2, 29),
        date(1993, 3, 1),
        date(1900, 1, 1),
        None,
    ]
    customers = [
        (
            n,
            choice(["Ana", "Bo", "", None]),
            choice(["Lume", "Osk", None]),
            choice([*birth_dates, random_date()]),
        )
        + (*random_contact(), choice(["UK", None]), random_date())
        for n in range(1, 31)
    ]
    accounts = [random_account(n) for n in range(1, 31)]
    securities = [random_security(n) for n in [*range(1, 15), None]]
    trades = [
        random_trade(5_000_000_000 + rng.randrange(1500), random_timestamp())
        for _ in range(700)
    ]
    delta_trades = [
        (
            *choice(
                [
                    choice(trades),
                    random_trade(trade_id, random_timestamp()),
                    *[random_trade(trade_id, later_time)] * 2,
                ]
            ),
            batch_no,
        )
        for batch_no, times in LATER_TIMES.items()
        for later_time in map(micros, rng.choices(times, k=70))
        for trade_id in [5_000_001_300 + rng.randrange(300)]
    ]
    return {
        "customers": customers,
        "customer_history": with_duplicates(
            [random_history_row(n) for n in range(150)]
        ),
        "customer_history_delta": with_duplicates(
            [random_history_row(n) for n in range(135, 165)]
        ),
        "accounts": with_duplicates(accounts),
        "accounts_next": make_next_extract(accounts, random_account, [31, 32]),
        "securities": with_duplicates(securities),
        "securities_next": make_next_extract(securities, random_security, [15]),
        "trades": with_duplicates(trades),
        "trades_delta": with_duplicates(delta_trades),
        "account_extracts": [
            (*row, date(year, 12, 31))
            for year in range(2021, 2026)
            for row in make_next_extract(accounts, random_account, [])
        ],
    }
