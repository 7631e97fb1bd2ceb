"""Tests for the ML models, using held-out data and small cases with known results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.learning.alerts import (
    AlertRules,
    generate_alerts,
    score_trading_days,
    unusual_trading_alerts,
)
from starledger.learning.closure import (
    account_closure_scores,
    build_account_profiles,
    score_out_of_fold,
)
from starledger.learning.recommendations import PRIOR_PEERS, security_recommendations
from starledger.learning.segments import SHARE_COLUMNS, account_segments
from starledger.sources.raw import read_sources
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_raw_df,
    collect_rows,
    make_trade,
    write_tables,
)

MODELS = [
    account_segments,
    account_closure_scores,
    security_recommendations,
    unusual_trading_alerts,
]


def get_purchases_by_account(source_dir):
    """Return two {account: {security: sector}} mappings: purchases before 2025 and from 2025 on."""
    sql = """
        SELECT account_id, security_id, sector, year(make_timestamp(trade_timestamp)) >= 2025
        FROM trades JOIN securities USING (security_id)
        WHERE trade_type = 'BUY' AND account_id IS NOT NULL AND trade_timestamp IS NOT NULL
    """
    train = defaultdict(dict)
    holdout = defaultdict(dict)
    for account, security, sector, is_holdout in collect_rows(
        query_duckdb(source_dir, sql)
    ):
        (holdout if is_holdout else train)[account][security] = sector
    return train, holdout


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_empty_and_single_row_input(spark, job, empty_dir, tmp_path):
    assert job(spark, empty_dir).isEmpty()
    single_row_tables = {
        "accounts": [(10, 1, "ISA", "Active")],
        "securities": [(1, "AAA", "Instrument", "Bond")],
        "trades": [make_trade(1, "2024-01-01")],
    }
    expects_row = job in (account_segments, account_closure_scores)
    assert (
        len(job(spark, write_tables(tmp_path, **single_row_tables)).dropna().collect())
        == expects_row
    )


def test_segments_are_compact_clusters_of_exact_asset_class_shares(spark, medium_dir):
    shares_sql = """
        SELECT account_id, avg((asset_class = 'Equity')::INT), avg((asset_class = 'ETF')::INT),
               avg((asset_class = 'Fund')::INT), avg((asset_class = 'Bond')::INT)
        FROM trades JOIN (SELECT DISTINCT * FROM securities) USING (security_id)
        WHERE account_id IS NOT NULL AND asset_class IN ('Equity', 'ETF', 'Fund', 'Bond')
        GROUP BY account_id
    """
    result = account_segments(spark, medium_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), query_duckdb(medium_dir, shares_sql)
    )
    points = np.column_stack([result[name] for name in SHARE_COLUMNS])
    segments = result["segment"].to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_closure_score_auc_and_calibration_on_held_out_accounts(spark, medium_dir):
    trade_counts_sql = """
        SELECT a.account_id, account_status = 'Closed', count(trades.account_id)
        FROM (SELECT DISTINCT * FROM accounts) a LEFT JOIN trades USING (account_id)
        WHERE account_status IN ('Active', 'Closed') GROUP BY ALL
    """
    result = account_closure_scores(spark, medium_dir).toArrow()
    assert_same_rows(
        result.drop_columns("closure_score"), query_duckdb(medium_dir, trade_counts_sql)
    )
    scores = result["closure_score"].to_numpy()
    is_closed = result["is_closed"].to_numpy()
    assert (scores[is_closed][:, None] > scores[~is_closed]).mean() >= 0.75
    assert scores.mean() == pytest.approx(is_closed.mean(), abs=0.01)
    assert 0 <= scores.min() and scores.max() <= 1


def test_account_label_does_not_leak_into_its_own_score(spark, awkward_dir):
    profiles_df = build_account_profiles(
        *read_sources(spark, awkward_dir, "accounts", "trades")
    )
    is_test_account = (
        F.col("account_id") == profiles_df.agg(F.min("account_id")).first()[0]
    )
    flipped_df = profiles_df.withColumn(
        "is_closed", F.col("is_closed") != is_test_account
    )
    before, after = (
        score_out_of_fold(df).filter(is_test_account).first()
        for df in (profiles_df, flipped_df)
    )
    assert before.is_closed != after.is_closed
    assert before.closure_score == pytest.approx(after.closure_score, abs=1e-6)


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, medium_dir
):
    train, holdout = get_purchases_by_account(medium_dir)
    buyer_counts = Counter(
        security for purchases in train.values() for security in purchases
    )
    popular_securities = sorted(
        buyer_counts, key=lambda security: (-buyer_counts[security], security)
    )
    baseline_hits = sum(
        security in holdout[account]
        for account, purchases in train.items()
        for security in [
            candidate for candidate in popular_securities if candidate not in purchases
        ][:5]
    )
    recommendations = security_recommendations(spark, medium_dir).collect()
    assert (
        sum(row.security_id in holdout[row.account_id] for row in recommendations)
        > baseline_hits
    )


def test_recommendations_match_brute_force_scoring(any_scale, awkward_dir):
    train, _ = get_purchases_by_account(awkward_dir)

    def get_top_sector(purchases):
        counts = Counter(purchases.values())
        return max(
            counts, key=lambda sector: (counts[sector], sector is not None, sector)
        )

    expected = []
    buyer_counts = Counter(
        security for purchases in train.values() for security in purchases
    )
    for account, purchases in train.items():
        peers = [
            other
            for other in train.values()
            if get_top_sector(other) == get_top_sector(purchases)
        ]
        weights = [
            sum(security in peer for peer in peers)
            + PRIOR_PEERS * buyer_counts[security] / len(train)
            for security in buyer_counts.keys() - purchases.keys()
        ]
        top_weights = enumerate(sorted(weights, reverse=True)[:5], start=1)
        expected += [
            (account, rank, weight / (len(peers) + PRIOR_PEERS))
            for rank, weight in top_weights
        ]
    recommendations = security_recommendations(any_scale, awkward_dir).collect()
    assert_same_rows(
        [(row.account_id, row.place, row.score) for row in recommendations], expected
    )
    assert not any(row.security_id in train[row.account_id] for row in recommendations)
    assert len({(row.account_id, row.security_id) for row in recommendations}) == len(
        recommendations
    )


def test_daily_scores_match_sliding_window_over_preceding_days(spark, awkward_dir):
    sliding_window_sql = """
        SELECT account_id, currency, make_timestamp(trade_timestamp)::DATE AS day, count(*) AS n,
               (n - avg(n) OVER earlier) / greatest(stddev_pop(n) OVER earlier, 1)
        FROM trades LEFT JOIN (SELECT DISTINCT * FROM securities) USING (security_id)
        WHERE account_id + security_id IS NOT NULL AND day IS NOT NULL
          AND trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
        GROUP BY account_id, currency, day
        WINDOW earlier AS (PARTITION BY account_id, currency ORDER BY day
                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier >= 2
    """
    rules = AlertRules(baseline_days=7, min_baseline_days=2)
    scored_df = score_trading_days(
        *read_sources(spark, awkward_dir, "trades", "securities"), rules
    )
    columns = ["account_id", "currency", "trade_date", "trade_count", "count_score"]
    assert scored_df.filter("baseline_days = 0 AND value_score IS NOT NULL").count() > 0
    with_baseline_df = scored_df.filter("baseline_days >= 2").select(columns)
    assert_same_rows(with_baseline_df, query_duckdb(awkward_dir, sliding_window_sql))


def test_alerts_flag_only_injected_anomalies(spark):
    baseline_dates = [
        str(date(2024, 1, 1) + timedelta(weeks=week)) for week in range(12)
    ]
    final_day_orders = {
        1: [("BUY", 100)],
        2: [("BUY", 50_000)],
        3: [("BUY", 10)] * 10,
        4: [("SELL", 400)],
        5: [("SELL", 400)],
        6: [("BUY", 400)],
        7: [("SELL", -9_000_000), ("SELL", None), (None, 9_000_000)],
    }
    trades = [
        make_trade(1, "2028-06-05", quantity=9_000_000, account=new_account)
        for new_account in (8, None)
    ]
    for account, orders in final_day_orders.items():
        trades += [
            make_trade(1, day, quantity=100, account=account)
            for day in [*baseline_dates, None]
        ]
        trades += [
            make_trade(1, "2024-06-03", *order, account=account) for order in orders
        ]
    # The emails are made up for the test. Customer 5's differs only in case and whitespace.
    email_changes = {
        4: "new@mail.example",
        5: "OLD@mail.example ",
        6: "new@mail.example",
    }
    history = [
        (n, n, "old@mail.example", None, None, None, date(2024, 5, 25))
        for n in final_day_orders
    ]
    history += [
        (10 + n, n, email, None, None, None, date(2024, 6, 1))
        for n, email in email_changes.items()
    ]
    alerts_df = generate_alerts(
        make_raw_df(spark, "trades", trades),
        make_raw_df(spark, "accounts", [(n, n) for n in final_day_orders] * 2),
        make_raw_df(spark, "securities", [(1,)] * 2),
        make_raw_df(spark, "customer_history", history),
    )
    assert_same_rows(
        alerts_df.select("account_id", "trade_date", "reasons"),
        [
            (2, date(2024, 6, 3), "high_value"),
            (8, date(2028, 6, 5), "high_value"),
            (3, date(2024, 6, 3), "many_trades"),
            (4, date(2024, 6, 3), "selling_after_contact_change"),
        ],
    )
