"""Test that sketch estimates match exact results within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from starledger.analytics import sketches
from tests.support import assert_same_rows, micros, query_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_error_bounds(spark, source_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, time)::DATE, count(*), count(DISTINCT account_id)
        FROM (SELECT *, make_timestamp(trade_timestamp) AS time,
                     unnest(['month', 'quarter', 'year']) AS grain FROM trades)
        WHERE account_id IS NOT NULL AND year(time) BETWEEN 2020 AND 2027 GROUP BY ALL
    """
    expected = sorted(collect_rows(query_duckdb(source_dir, exact_sql)))
    estimates = sorted(collect_rows(sketches.approx_active_accounts(spark, source_dir)))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for estimate, row in zip(estimates, expected):
        assert estimate[3] == pytest.approx(row[3], rel=0.03, abs=1)


def test_sketches_stay_small_and_merge_at_high_cardinality(spark):
    trade_time = F.when(F.col("id") < 200_000, micros("2024-01-15")).otherwise(
        micros("2024-02-15")
    )
    trades_df = spark.range(400_000).withColumns(
        {
            "account_id": F.col("id") % 300_000,
            "trade_timestamp": trade_time,
            "quantity": F.lit(1),
            "price": F.lit(1.0),
        }
    )
    monthly_sketches_df = sketches.build_monthly_account_sketches(trades_df)
    assert all(len(row.accounts) < 33 * 1024 for row in monthly_sketches_df.collect())
    yearly_estimate = sketches.estimate_active_accounts(
        monthly_sketches_df, ["year"]
    ).first()
    assert yearly_estimate.active_accounts == pytest.approx(300_000, rel=0.03)


def test_quantile_estimates_are_within_rank_error_bounds(spark, source_dir):
    exact_sql = """
        SELECT asset_class, currency, list(quantity * price ORDER BY quantity * price)
        FROM trades JOIN (SELECT DISTINCT * FROM securities) USING (security_id)
        WHERE quantity > 0 AND price > 0 GROUP BY ALL
    """
    groups = {
        row[:2]: row[2] for row in collect_rows(query_duckdb(source_dir, exact_sql))
    }
    estimates = sketches.approx_trade_size_quantiles(spark, source_dir).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 5 * len(groups)
    for asset_class, currency, percentile, count, estimate in estimates:
        values = groups[asset_class, currency]
        min_rank = max(math.floor(count * (percentile - 0.2) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.2) / 100), count)
        assert (
            count == len(values)
            and values[min_rank - 1] <= estimate <= values[max_rank - 1]
        )


def test_heavy_hitters_match_exact_counts(spark, source_dir):
    exact_sql = """
        SELECT key_type, key_id, count(*) AS n, sum(n) OVER (PARTITION BY key_type) AS total
        FROM (SELECT unnest(['account', 'security']) AS key_type,
                     unnest([account_id, security_id]) AS key_id FROM trades)
        WHERE key_id IS NOT NULL GROUP BY key_type, key_id QUALIFY n * 200 >= total
    """
    assert_same_rows(
        sketches.approx_heavy_hitters(spark, source_dir),
        query_duckdb(source_dir, exact_sql),
    )
