"""Anomaly detection on daily trading activity, relative to each account's baseline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.money import money
from starledger.functions.nulls import concat_matched_names
from starledger.functions.trading import gross_value, is_sell, trade_cents
from starledger.operators.dimensions import get_changed_versions
from starledger.operators.joins import enrich, skew_aware_join, point_in_time_join
from starledger.operators.skew import measured
from starledger.plans.dimensions import VALIDITY_COLUMNS
from starledger.plans.staging import stage_dated_trades
from starledger.portfolio.positions import filter_priced_movements
from starledger.sources.raw import read_sources
from starledger.sources.schemas import CONTACT_COLUMNS


@dataclass(frozen=True)
class AlertRules:
    """Baseline settings and z-score thresholds for alerts."""

    baseline_days: int = 60
    # Shorter histories are padded to this many days with the averages for their currency.
    min_baseline_days: int = 5
    value_limit: float = 4.0
    count_limit: float = 5.0
    # A lower threshold applies to sell-heavy days soon after a change of contact details.
    days_after_change: int = 14
    value_limit_after_change: float = 2.0
    min_sold_share: float = 0.8
    # Standard deviation floors, so low-variance accounts are not flagged for minor deviations.
    min_log_value_spread: float = 0.5
    min_count_spread: float = 1.0


def score_trading_days(
    trades: DataFrame, securities: DataFrame, rules: AlertRules
) -> DataFrame:
    """Compute daily z-scores per account and currency against a rolling baseline of active days.

    An account's own baseline uses only prior days, so current or future data cannot mask anomalies.
    New accounts start from the currency-wide baseline, whose weight decreases as they trade.
    Values are log-transformed because trade sizes vary multiplicatively.
    """
    priced_trades = stage_dated_trades(filter_priced_movements(trades))
    daily_totals = (
        enrich(priced_trades, securities, "security_id", ["currency"], "left")
        .groupBy("account_id", "currency", "trade_date")
        .agg(
            F.count("*").alias("trade_count"),
            gross_value().alias("gross_value"),
            money(F.sum(F.when(is_sell(), trade_cents()))).alias("sold_value"),
        )
    )
    measures = ["log_value", "trade_count"]
    daily_stats = measured(daily_totals.withColumn("log_value", F.log1p("gross_value")))
    account_baselines = _with_baselines(daily_stats, measures, rules.baseline_days)
    return _pad_short_baselines(
        rules.min_baseline_days, account_baselines, daily_stats, measures
    ).select(
        *daily_totals.columns,
        "baseline_days",
        F.expm1("mean_log_value").alias("usual_value"),
        _z_score("log_value", rules.min_log_value_spread).alias("value_score"),
        _z_score("trade_count", rules.min_count_spread).alias("count_score"),
    )


def generate_alerts(
    trades: DataFrame,
    accounts: DataFrame,
    securities: DataFrame,
    history: DataFrame,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Return the scored days that trigger an alert, with the customer id and ``reasons``."""
    value_score = F.col("value_score")
    is_count_spike = F.col("count_score") >= rules.count_limit
    min_threshold = min(rules.value_limit, rules.value_limit_after_change)
    candidates = score_trading_days(trades, securities, rules).filter(
        (value_score >= min_threshold) | is_count_spike
    )
    with_customer = enrich(
        measured(candidates), accounts, "account_id", ["customer_id"], "left"
    )

    normalised_history = history.withColumns(
        {name: F.lower(F.trim(name)) for name in CONTACT_COLUMNS}
    )
    versions = get_changed_versions(
        normalised_history, "customer_id", "customer_history_id", CONTACT_COLUMNS
    )
    contact_changes = versions.filter(F.col("version_no") > 1).select(
        "customer_id", *VALIDITY_COLUMNS
    )
    alert_conditions = {
        "high_value": value_score >= rules.value_limit,
        "many_trades": is_count_spike,
        "selling_after_contact_change": (
            F.col("days_since_change") <= rules.days_after_change
        )
        & (F.col("sold_value") >= F.col("gross_value") * rules.min_sold_share)
        & (value_score >= rules.value_limit_after_change),
    }
    return (
        point_in_time_join(with_customer, contact_changes, "customer_id", "trade_date")
        .withColumn("days_since_change", F.datediff("trade_date", "valid_from"))
        .withColumn("reasons", concat_matched_names(alert_conditions))
        .filter(F.col("reasons") != "")
        .drop(*VALIDITY_COLUMNS)
    )


def unusual_trading_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days of unusual value or frequency, and heavy selling after contact details changed.

    The last pattern is typical of an account takeover.
    """
    tables = "trades", "accounts", "securities", "customer_history"
    return generate_alerts(*read_sources(spark, source_dir, *tables))


def _with_baselines(
    daily_stats: DataFrame, measures: list[str], window_size: int
) -> DataFrame:
    """Add each measure's rolling mean and mean square over up to ``window_size`` prior active days.

    Spark recomputes a sliding frame for every row, so this subtracts two cumulative sums instead.
    """
    account_window = Window.partitionBy("account_id", "currency").orderBy("trade_date")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_sums = {
        name: F.sum(expr).over(preceding_window)
        for name, expr in _moments(measures).items()
    }
    day_count = F.least(F.row_number().over(account_window) - 1, F.lit(window_size))

    def rolling_mean(sum_column: str) -> Column:
        sum_before_window = F.coalesce(
            F.lag(sum_column, window_size).over(account_window), F.lit(0)
        )
        return F.try_divide(F.col(sum_column) - sum_before_window, "baseline_days")

    with_sums = daily_stats.withColumns({"baseline_days": day_count, **cumulative_sums})
    return with_sums.withColumns({name: rolling_mean(name) for name in cumulative_sums})


def _pad_short_baselines(
    min_days: int,
    account_baselines: DataFrame,
    daily_stats: DataFrame,
    measures: list[str],
) -> DataFrame:
    """Blend baselines shorter than ``min_days`` with the currency-wide means over all days."""
    moments = _moments(measures)
    currency_baselines = daily_stats.groupBy("currency").agg(
        *(F.avg(expr).alias(f"typical_{name}") for name, expr in moments.items())
    )
    account_weight = F.least(F.col("baseline_days") / min_days, F.lit(1.0))
    blended_moments = {
        name: account_weight * F.coalesce(name, F.lit(0))
        + (1 - account_weight) * F.col(f"typical_{name}")
        for name in moments
    }
    return skew_aware_join(
        account_baselines, currency_baselines, ["currency"], null_safe=True
    ).withColumns(blended_moments)


def _moments(measures: list[str]) -> dict[str, Column]:
    return {
        f"{moment}_{measure}": F.pow(measure, power)
        for measure in measures
        for moment, power in (("mean", 1), ("mean_square", 2))
    }


def _z_score(measure: str, min_stddev: float) -> Column:
    mean = F.col(f"mean_{measure}")
    variance = F.greatest(
        F.col(f"mean_square_{measure}") - mean**2, F.lit(min_stddev**2)
    )
    return (F.col(measure) - mean) / F.sqrt(variance)
