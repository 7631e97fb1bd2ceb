"""Tests for surrogate key lookup on a full trade extract with too many accounts to broadcast."""

import pytest
from pyspark.sql import functions as F

from starledger.functions.keys import surrogate_key
from starledger.plans.facts import STORED_COLUMNS, fact_rows_by_month, with_fact_keys
from starledger.runtime.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, make_raw_df, make_trade


@pytest.mark.parametrize("threshold", ["20000", "-1"])
def test_fact_rows_by_month_matches_plain_key_lookup(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    ids_df = session.range(5000).union(session.range(2)).toDF("account_bk")
    key_overrides = F.when(F.col("account_bk") == 2, "own key").when(
        F.col("account_bk") == 3, None
    )
    account_sk = key_overrides.otherwise(surrogate_key("account_bk"))
    dim_account = materialize(ids_df.withColumn("account_sk", account_sk))
    dim_security = materialize(
        dim_account.filter("account_bk < 5").toDF("security_bk", "security_sk")
    )
    referenced_ids = [1, 2, 3, 4, 9999, None]
    times = ["2025-01-05", "2025-02-05", None]
    rows = [
        make_trade(1, time, account=a, security=s)
        for a in referenced_ids
        for s in referenced_ids
        for time in times
    ]
    actual_df, expected_df = (
        add_keys(
            make_raw_df(session, "trades", rows), dim_account, dim_security
        ).select(*STORED_COLUMNS)
        for add_keys in (fact_rows_by_month, with_fact_keys)
    )
    assert (get_physical_plan(actual_df).count("Exchange hashpartitioning") == 1) == (
        threshold != "-1"
    )
    assert_same_rows(actual_df, expected_df)
