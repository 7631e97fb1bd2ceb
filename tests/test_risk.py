"""Test that value at risk is computed without exploding holdings into one row per scenario."""

import pytest

from starledger.portfolio import risk
from tests.support import assert_same_rows, compute_expected_result, get_physical_plan


@pytest.mark.parametrize("falls_per_pass", [2**22, 900])
def test_scenarios_are_aggregated_without_explode_for_any_pass_count(
    spark, awkward_dir, monkeypatch, falls_per_pass
):
    monkeypatch.setattr(risk, "FALLS_PER_PASS", falls_per_pass)
    result_df = risk.account_value_at_risk(spark, awkward_dir)
    assert "Generate" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df, compute_expected_result(risk.account_value_at_risk, awkward_dir)
    )
