"""Test joining a stored fact table to an account dimension too large to broadcast."""

from starledger.analytics.star import join_star
from starledger.runtime.scratch import materialize
from tests.support import assert_same_rows, collect_stage_metrics


def test_account_join_does_not_shuffle_security_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40000")
    account_sk_expr = "string(id % 9000) AS account_sk"
    security_sk_expr = "md5(string(id % 997)) AS security_sk"
    tables = {
        "fact_trades": session.range(90_000).selectExpr(
            account_sk_expr, security_sk_expr, "1 AS date_sk"
        ),
        "dim_account": session.range(9000).selectExpr(
            account_sk_expr, "id % 2 AS status"
        ),
        "dim_security": session.range(997).selectExpr(
            security_sk_expr, "'GBP' AS currency"
        ),
        "dim_date": session.range(1).selectExpr("1 AS date_sk", "2025 AS year"),
    }
    marts = {name: materialize(df) for name, df in tables.items()}
    group_cols = ["status", "currency"]
    joined_df = join_star(marts, group_cols)
    actual = []
    stages = collect_stage_metrics(
        session, lambda: actual.extend(joined_df.groupBy(group_cols).count().collect())
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 25 * 90_000
    assert joined_df.columns == [*tables["fact_trades"].columns, *group_cols]
    assert_same_rows(actual, [(0, "GBP", 45_000), (1, "GBP", 45_000)])
