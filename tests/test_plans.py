"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from starledger.jobs import JOBS
from starledger.operators.incremental import filter_after_high_water_mark
from starledger.plans.warehouse import plan_trade_marts
from starledger.sources.raw import read_sources
from tests.support import get_physical_plan

REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("analytics", "customers", "portfolio")
]
NUMPY_JOBS = {"co_traded_securities", "money_weighted_return"}


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_trades_scan(df) -> str:
    (scan,) = [
        line for line in get_physical_plan(df).splitlines() if "/trades.parquet" in line
    ]
    return scan


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_unscalable_operators(spark, awkward_dir, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)
    assert bool(re.search("ArrowEvalPython|MapInArrow", plan)) == (name in NUMPY_JOBS)


def test_high_water_mark_filter_is_pushed_down_through_both_joins(verbose, small_dir):
    trades_df, *lookup_dfs = read_sources(
        verbose, small_dir, "trades", "accounts", "securities"
    )
    fact_df = plan_trade_marts(
        filter_after_high_water_mark(trades_df, "trade_timestamp", 1234), *lookup_dfs
    )["fact_trades"]
    assert "GreaterThan(trade_timestamp,1234)" in get_trades_scan(fact_df)
    assert "hashpartitioning" not in get_physical_plan(fact_df)


def test_calendar_bounds_are_pushed_down_and_columns_are_pruned(verbose, small_dir):
    scan = get_trades_scan(JOBS["weekday_hour_activity"](verbose, small_dir))
    assert "GreaterThanOrEqual(trade_timestamp,1577836800000000)" in scan
    assert scan.endswith("struct<trade_type:string,trade_timestamp:bigint>")


@pytest.mark.parametrize(
    "name",
    [
        "fifo_realised_gains",
        "average_cost_basis",
        "account_positions",
        "current_customers",
    ],
)
def test_jobs_shuffle_once_without_hot_keys(spark, small_dir, name):
    assert (
        get_physical_plan(JOBS[name](spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
