"""Tests for incremental monthly totals when the same trade is corrected repeatedly."""

from datetime import date

from starledger.maintenance.trade_tables import MonthlyTotals
from starledger.sources.journal import Label
from tests.support import assert_same_rows, list_data_files, make_raw_df, make_trade


def test_corrections_retract_only_latest_rows_without_rewriting_trade_files(
    spark, tmp_path
):
    batches = [
        [
            make_trade(1, "2025-01-05"),
            make_trade(1, "2025-01-06"),
            make_trade(None, "2025-01-07"),
        ],
        [make_trade(1, "2025-02-05", quantity=2)] * 2
        + [make_trade(None, "2025-01-07")],
        [make_trade(1, "2025-03-05", quantity=5)],
    ]
    monthly_totals = MonthlyTotals(spark, str(tmp_path))
    existing_files = set()
    for batch_id in (0, 1, 1, 2):
        monthly_totals.apply(
            make_raw_df(spark, "trades", batches[batch_id]), Label(f"load-{batch_id}")
        )
        assert existing_files <= list_data_files(tmp_path / "trades")
        existing_files = list_data_files(tmp_path / "trades")
    expected = [(date(2025, 1, 1), 1, 2, 2, 2), (date(2025, 3, 1), 1, 1, 5, 5)]
    assert_same_rows(monthly_totals.totals.read(), expected)
