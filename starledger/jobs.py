"""Registry of jobs that can be run by name.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame.
Jobs that write tables also take ``out_dir``, which defaults to scratch space.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starledger.analytics import (
    account_changes,
    activity,
    investors,
    securities,
    sketches,
    star,
)
from starledger.customers import attribution, duplicates, history, households, retention
from starledger.learning import alerts, closure, forecast, recommendations, segments
from starledger.maintenance import (
    account_history,
    dimension_updates,
    drift,
    fact_loads,
    late_keys,
    trade_tables,
    upkeep,
)
from starledger.plans import (
    dimensions,
    end_to_end,
    facts,
    publishing,
    staging,
    warehouse,
)
from starledger.portfolio import allowances, cost_basis, positions, risk, valuation
from starledger.quality import history_checks, mart_tests, screening, source_audit
from starledger.sources import catalog, extract, landing, raw
from starledger.streaming import accounts, marts, monitoring

_ALL_JOBS = (
    catalog.load_source_tables,
    extract.extract_source_tables,
    landing.land_raw_zone,
    raw.source_row_counts,
    dimensions.dim_account,
    dimensions.dim_security,
    dimensions.dim_customer,
    end_to_end.run_end_to_end,
    end_to_end.warehouse_run_history,
    facts.fact_trades,
    staging.stage_sources,
    staging.stg_customers,
    staging.stg_customer_history,
    staging.stg_accounts,
    staging.stg_securities,
    staging.stg_trades,
    warehouse.build_warehouse,
    warehouse.refresh_warehouse,
    publishing.publish_sql_warehouse,
    dimension_updates.dim_account_upsert,
    dimension_updates.dim_customer_incremental,
    dimension_updates.extract_changes,
    account_history.dim_account_history,
    drift.trades_after_mark,
    drift.skipped_trades,
    drift.lookback_recovery,
    drift.reconcile_loaded_trades,
    fact_loads.fact_trades_incremental,
    fact_loads.fact_trades_lookback,
    fact_loads.fact_load_resume,
    fact_loads.fact_trades_full_refresh,
    late_keys.repair_fact_keys,
    late_keys.missing_dimension_members,
    trade_tables.merge_trades,
    trade_tables.backfill_trade_period,
    trade_tables.monthly_totals_incremental,
    upkeep.maintain_warehouse_fact,
    history_checks.reconcile_customer_history,
    history_checks.check_version_intervals,
    mart_tests.quality_report,
    mart_tests.check_unique,
    mart_tests.check_accepted_values,
    mart_tests.check_not_null,
    mart_tests.check_relationships,
    mart_tests.trades_before_account_opened,
    screening.deduplicate_trades,
    screening.quarantine_trades,
    screening.price_outliers,
    source_audit.source_rule_report,
    source_audit.source_column_profile,
    attribution.trades_with_customer_version,
    attribution.restated_trades,
    duplicates.duplicate_customer_matches,
    history.latest_customer_details,
    history.current_customers,
    history.dim_customer_compacted,
    history.customer_change_log,
    history.customers_by_city_monthly,
    households.linked_customers,
    retention.erase_former_customers,
    activity.trade_calendar_rollup,
    activity.daily_trading_series,
    activity.weekday_hour_activity,
    activity.trading_calendar,
    investors.trading_by_city,
    investors.trading_by_age_band,
    investors.customer_overview,
    investors.cohort_activity,
    investors.account_milestones,
    account_changes.misattributed_trading,
    securities.trades_with_ticker,
    securities.recent_trades,
    securities.sector_net_flows,
    securities.top_securities_by_month,
    securities.daily_price_bars,
    securities.co_traded_securities,
    sketches.approx_active_accounts,
    sketches.approx_trade_size_quantiles,
    sketches.approx_heavy_hitters,
    star.trade_summary,
    star.stored_trade_summary,
    star.trade_details_export,
    allowances.isa_allowance_usage,
    cost_basis.fifo_realised_gains,
    cost_basis.average_cost_basis,
    positions.account_positions,
    positions.daily_positions,
    valuation.portfolio_valuation,
    valuation.month_end_assets,
    valuation.money_weighted_return,
    risk.account_value_at_risk,
    alerts.unusual_trading_alerts,
    closure.account_closure_scores,
    forecast.daily_volume_forecast,
    recommendations.security_recommendations,
    segments.account_segments,
    accounts.stream_positions,
    accounts.stream_trading_sessions,
    marts.stream_fact_trades,
    marts.stream_dim_customer,
    monitoring.stream_trade_checks,
    monitoring.stream_hourly_volume,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
