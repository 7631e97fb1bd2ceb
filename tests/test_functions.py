"""Tests for key, date, money and rate functions, using hand-computed values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from starledger.functions import dates
from starledger.functions.keys import surrogate_key
from starledger.functions.rates import internal_rate_of_return
from starledger.functions.trading import gross_value
from starledger.operators.frames import create_literal_df
from starledger.plans.staging import stage_trades
from tests.support import (
    assert_same_rows,
    micros,
    make_raw_df,
    collect_rows,
    make_trade,
)

TIMES = [
    "1969-12-31 23:59:59.999999",
    "1970-01-01",
    "2004-06-01 00:00:00.000001",
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "9999-12-31 23:59:59.999999",
]


def test_surrogate_key_hashes_values_as_strings(spark):
    df = create_literal_df(
        spark, [(1, date(2021, 3, 1)), (None, None)], "id bigint, day date"
    )
    value_hashes, null_hashes = collect_rows(
        df.select(surrogate_key("id"), surrogate_key("id", "day"))
    )
    assert value_hashes == (
        "c4ca4238a0b923820dcc509a6f75849b",
        "cafdec97edadfa4218062050182c8db3",
    )
    assert null_hashes[0] == "f14cc5cdce0420f4a5a6b6d9d7b85f39" != null_hashes[1]


def test_epoch_micros_round_trip_in_any_time_zone(any_scale):
    df = create_literal_df(any_scale, [(micros(time),) for time in TIMES], "raw bigint")
    decoded = dates.from_epoch_micros(F.col("raw"))
    result_df = df.select(
        decoded,
        dates.date_from_epoch_micros(F.col("raw")),
        dates.to_epoch_micros(decoded, TimestampNTZType()),
    )
    times = map(datetime.fromisoformat, TIMES)
    assert collect_rows(result_df) == [
        (time, time.date(), micros(str(time))) for time in times
    ]


@pytest.mark.parametrize(
    ("data_type", "zone"), [("timestamp_ntz", None), ("timestamp", UTC)]
)
def test_staging_accepts_timestamps_and_epoch_micros(any_scale, data_type, zone):
    rows = [
        (2, 1.5, datetime.fromisoformat(time).replace(tzinfo=zone)) for time in TIMES
    ]
    schema = f"quantity int, price double, trade_timestamp {data_type}"
    timestamp_df = create_literal_df(any_scale, rows, schema)
    micros_df = make_raw_df(
        any_scale,
        "trades",
        [make_trade(1, time, quantity=2, price=1.5) for time in TIMES],
    )
    assert_same_rows(
        stage_trades(timestamp_df), stage_trades(micros_df.select(timestamp_df.columns))
    )


def test_to_epoch_micros_rejects_string_type(spark):
    with pytest.raises(TypeError, match="string"):
        dates.to_epoch_micros(F.col("time"), StringType())


@pytest.mark.parametrize(
    ("day", "age"),
    [
        ("2000-02-28", None),
        ("2000-02-29", 0),
        ("2023-02-28", 22),
        ("2023-03-01", 23),
        ("2024-02-29", 24),
    ],
)
def test_age_for_leap_day_birth_date(spark, day, age):
    years = dates.completed_years(
        F.lit(date(2000, 2, 29)), F.lit(date.fromisoformat(day))
    )
    assert spark.range(1).select(years).first()[0] == age


def test_gross_value_is_exact_beyond_double_precision(spark):
    large_trade = make_trade(1, None, quantity=2_147_483_647, price=99_999_999.99)
    trades_df = make_raw_df(
        spark,
        "trades",
        [large_trade] * 1000 + [make_trade(2, None, quantity=3, price=0.1)],
    )
    expected_total = 1000 * 2_147_483_647 * Decimal("99999999.99") + Decimal("0.30")
    assert trades_df.agg(gross_value()).first()[0] == expected_total


def test_internal_rate_of_return_requires_sign_change(spark):
    cases = [
        ([(-100.0, 2.0), (121.0, 0.0)], 0.1),
        ([(100.0, 1.0), (-50.0, 0.0)], -0.5),
        ([(-1.0, 2000.0), (1.01**2000, 0.0)], 0.01),
        ([(-100.0, 1.0), (1.0, 0.0)], None),
        ([(-100.0, 1.0), (5000.0, 0.0)], None),
        ([(5.0, 1.0)], None),
        ([], None),
    ]
    schema = "flows array<struct<amount double, years double>>, rate double"
    df = create_literal_df(spark, cases, schema)
    for actual, expected in (
        df.coalesce(1).select(internal_rate_of_return(F.col("flows")), "rate").collect()
    ):
        assert actual == pytest.approx(expected, abs=1e-9)
