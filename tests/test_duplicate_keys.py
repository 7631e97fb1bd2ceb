"""Tests for broadcast size in duplicate matching. All customer data is synthetic."""

from starledger.customers.duplicates import _build_similarity_keys
from starledger.runtime.scratch import materialize
from tests.support import get_physical_plan


def test_similarity_keys_above_threshold_are_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    candidates_df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS customer_id",
        "concat('abcdefghijklmnop', id) AS first_name",
        "'qrstuvwxyz' AS last_name",
        "'19800102' AS birth_date",
        "'email' AS kind",
        "'shared' AS contact",
    )
    assert "Broadcast" not in get_physical_plan(
        _build_similarity_keys(materialize(candidates_df))
    )
