"""Tests for comparing business keys between two warehouse builds."""

from starledger.operators.frames import create_literal_df
from starledger.plans.warehouse import compare_builds
from tests.support import count_shuffled_rows


def test_packs_adjacent_keys_to_reduce_shuffle_and_counts_edge_case_keys(spark):
    def make_keys_df(start, end, *edge_case_keys):
        sequential_df = spark.range(start, end).selectExpr(
            "'fact_trades' AS model", "id AS key"
        )
        rows = [("fact_trades", key) for key in edge_case_keys]
        return sequential_df.union(
            create_literal_df(spark, rows, "model string, key bigint")
        )

    before_df = make_keys_df(0, 50_000, None, 5, -1, -(2**63), 2**40)
    after_df = make_keys_df(100, 50_300, None, None, -1, -65, 2**63 - 1, 2**63 - 1)
    report_rows = []
    report_df = compare_builds(before_df, after_df)
    assert (
        count_shuffled_rows(spark, lambda: report_rows.extend(report_df.collect()))
        < 5000
    )
    assert ("fact_trades", 50_005, 50_206, 302, 102) in map(tuple, report_rows)
