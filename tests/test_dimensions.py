"""Tests for SCD Type 2 dimensions, the calendar dimension and the point-in-time join."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.operators.dimensions import (
    OPEN_END_DATE,
    calendar,
    get_changed_versions,
    build_date_spine,
    build_scd2,
)
from starledger.operators.frames import create_literal_df
from starledger.operators.joins import point_in_time_join
from starledger.plans.dimensions import build_customer_dimension
from tests.support import assert_same_rows, make_raw_df, collect_rows

FEED_SCHEMA = "entry int, key int, city string, valid_from date"
START = date(2024, 1, 1)

feeds = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, None]),
        st.sampled_from(["York", "Bath", None]),
        st.none() | st.dates(START, START + timedelta(days=5)),
    ),
    max_size=25,
).map(lambda rows: [(entry, *row) for entry, row in enumerate(rows)])


def test_customer_dimension_has_expected_versions(spark):
    days = [date(2021, 3, 1), date(2022, 6, 15), date(2024, 2, 29), date(2023, 1, 10)]
    feed = zip([1, 1, 1, 2], ["Leeds", "York", "York", "Bath"], days)
    history = [
        (entry, key, None, None, city, None, day)
        for entry, (key, city, day) in enumerate(feed)
    ]
    # The names are made up for the test.
    customers_df = make_raw_df(spark, "customers", [(1, "Ana"), (3, "Bo")])
    dim_customer = build_customer_dimension(
        make_raw_df(spark, "customer_history", history), customers_df
    )
    assert_same_rows(
        dim_customer.select(
            "customer_sk", "first_name", "city", "valid_to", "is_current"
        ),
        [
            ("cafdec97edadfa4218062050182c8db3", "Ana", "Leeds", days[1], False),
            ("5b488a47cd932bc14cf774d44b36e9ac", "Ana", "York", days[2], False),
            ("3a101f12f1a4628e1102c0d9da3b37a0", "Ana", "York", OPEN_END_DATE, True),
            ("5a5bdea04787b0fc6d0edd838fe6ee80", None, "Bath", OPEN_END_DATE, True),
        ],
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(feeds)
def test_changed_versions_are_contiguous_without_consecutive_duplicates(spark, feed):
    versions_df = get_changed_versions(
        create_literal_df(spark, feed, FEED_SCHEMA), "key", "entry", ["city"]
    )
    rows = versions_df.orderBy("version_no").collect()
    for key in (1, 2):
        key_versions = [row for row in rows if row.key == key]
        days = [day for _, feed_key, _, day in feed if feed_key == key and day]
        assert [row.valid_from for row in key_versions[:1]] == sorted(days)[:1]
        assert [row for row in key_versions if row.is_current] == key_versions[-1:]
        for earlier, later in zip(key_versions, key_versions[1:]):
            assert earlier.valid_from < earlier.valid_to == later.valid_from
            assert earlier.city != later.city


def test_point_in_time_join_matches_brute_force_lookup(any_scale):
    long_history = [(1, START + timedelta(days=n * n // 20)) for n in range(60)]
    other_changes = [
        (1, None),
        (2, START),
        (2, START + timedelta(days=40)),
        (3, None),
        (None, START),
    ]
    feed = [
        (entry, key, f"city {entry}", day)
        for entry, (key, day) in enumerate(long_history + other_changes)
    ]
    days = [None, OPEN_END_DATE, *(START + timedelta(days=n) for n in range(-2, 190))]
    events = [(key, day) for key in (1, 1, 2, 3, 4, None) for day in days]

    def get_entry_as_of(key, day):
        if key is None or day is None:
            return None
        key_versions = [
            (start, entry)
            for entry, feed_key, _, start in feed
            if feed_key == key and start
        ]
        candidates = [(start, entry) for start, entry in key_versions if start <= day]
        return max(candidates)[1] if candidates else None

    versions_df = build_scd2(
        create_literal_df(any_scale, feed + feed[::7], FEED_SCHEMA),
        "key",
        "sk",
        "entry",
    )
    events_df = create_literal_df(any_scale, events, "key int, day date")
    assert_same_rows(
        point_in_time_join(events_df, versions_df, "key", "day").select(
            "key", "day", "entry"
        ),
        [(key, day, get_entry_as_of(key, day)) for key, day in events],
    )


def test_calendar(any_scale):
    days = {row[0]: row[2:] for row in collect_rows(calendar(any_scale))}
    assert (len(days), min(days), max(days)) == (2922, 20200101, 20271231)
    assert sum(attributes[-1] for attributes in days.values()) == 834
    assert days[20240229] == (2024, 1, 2, "02", 29, 4, "Thursday", False)
    assert days[20240317] == (2024, 1, 3, "03", 17, 0, "Sunday", True)
    assert days[20241230] == (2024, 4, 12, "12", 30, 1, "Monday", False)


def test_calendar_options(spark):
    assert collect_rows(calendar(spark, START, START, "MMMM").select("month_name")) == [
        ("January",)
    ]
    assert build_date_spine(spark, START, START - timedelta(days=3)).isEmpty()
