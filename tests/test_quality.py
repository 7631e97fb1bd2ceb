"""Test that each data quality check passes on clean rows and flags only its own violations."""

from pyspark.sql import functions as F

from starledger.operators.checks import CustomCheck, NotNull, Relationship
from starledger.plans.warehouse import plan_marts
from starledger.quality.mart_tests import check_marts
from starledger.quality.screening import quarantine_trades
from tests.clean import CLEAN_SOURCE
from tests.support import assert_same_rows, make_raw_df, make_trade


def plan_marts_with_extra_trades(spark, *extra_trades):
    tables = {**CLEAN_SOURCE, "trades": [*CLEAN_SOURCE["trades"], *extra_trades]}
    return plan_marts(
        {name: make_raw_df(spark, name, rows) for name, rows in tables.items()}
    )


def test_clean_marts_pass_all_checks(spark):
    assert [
        row.passed for row in check_marts(plan_marts_with_extra_trades(spark)).collect()
    ] == [True] * 24


def test_each_violation_fails_only_its_own_check(spark):
    marts = plan_marts_with_extra_trades(
        spark,
        make_trade(4, "2023-01-09 23:59:59"),
        make_trade(5, "2024-03-17", account=99),
        make_trade(6, "2024-02-29", side="HOLD", security=99),
        make_trade(6, "2028-01-01", side="HOLD", price=-1.0, quantity=None),
    )

    def find_negative_prices(tables):
        return tables["fact_trades"].filter("price < 0")

    extra_checks = [
        NotNull("fact_trades", "quantity"),
        CustomCheck("fact_trades", "price", "positive", find_negative_prices),
    ]
    failed_checks_df = check_marts(marts, extra_checks).filter(~F.col("passed"))
    assert_same_rows(
        failed_checks_df.select("column_name", "test", "failures"),
        [
            ("trade_timestamp", "not_before_opened", 1),
            ("account_sk", "not_null", 1),
            ("security_sk", "not_null", 1),
            ("trade_type", "accepted_values", 1),
            ("trade_bk", "unique", 1),
            ("date_sk", "relationships", 1),
            ("quantity", "not_null", 1),
            ("price", "positive", 1),
        ],
    )


def test_row_check_returns_violating_model_rows(spark):
    marts = plan_marts_with_extra_trades(
        spark, make_trade(7, "2028-01-01"), make_trade(8, None)
    )
    orphans_df = Relationship(
        "fact_trades", "date_sk", "dim_date", "date_sk"
    ).violations(marts)
    assert_same_rows(orphans_df, marts["fact_trades"].filter("trade_bk = 7"))


def test_clean_and_quarantined_trades_reconcile_with_input(
    at_scale, awkward, awkward_dir, tmp_path
):
    for _ in range(2):
        quarantined_df = quarantine_trades(at_scale, awkward_dir, tmp_path)
    clean_df = at_scale.read.parquet(str(tmp_path / "clean_trades"))
    assert not clean_df.isEmpty()
    assert_same_rows(clean_df.union(quarantined_df.drop("reasons")), awkward["trades"])
