"""Account closure (churn) propensity scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from starledger.functions.trading import is_sell
from starledger.plans.staging import stage_trades
from starledger.runtime.scratch import materialize
from starledger.runtime.session import run_concurrently
from starledger.sources.raw import read_sources
from starledger.sources.schemas import ACCOUNT_STATUSES, ACCOUNT_TYPES

NUM_FOLDS = 3

# Use this quantile of accounts' last trade dates as the reference date, to ignore future outliers.
REFERENCE_DATE_QUANTILE = 0.99


def build_account_profiles(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the attributes, trade statistics and assigned fold of each active or closed account."""
    trade_date = F.col("trade_date")
    valid_trade_date = F.when(
        trade_date.between(CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY), trade_date
    )
    trade_stats = (
        stage_trades(trades)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("trade_count"),
            (F.count_if(is_sell()) / F.count("*")).alias("sell_share"),
            F.min(valid_trade_date).alias("first_day"),
            F.max(valid_trade_date).alias("last_day"),
        )
    )
    return (
        accounts.filter(F.col("account_status").isin(*ACCOUNT_STATUSES))
        .distinct()
        .join(trade_stats, "account_id", "left")
        .fillna({"trade_count": 0})
        .withColumn("is_closed", F.col("account_status") == "Closed")
        .withColumn(
            "fold", F.pmod(F.xxhash64("account_id"), F.lit(NUM_FOLDS)).cast("int")
        )
    )


def score_out_of_fold(profiles: DataFrame) -> DataFrame:
    """Score each fold of accounts with a logistic regression trained on the other folds."""
    profiles = materialize(profiles)
    reference_date, fold_labels = profiles.agg(
        F.percentile_approx("last_day", REFERENCE_DATE_QUANTILE),
        F.collect_set(F.struct("fold", "is_closed")),
    ).first()
    features = _build_features(F.lit(reference_date).cast("date"))
    with_features = profiles.withColumns(features)
    training_data = with_features.select(
        "fold",
        array_to_vector(F.array(*features)).alias("features"),
        F.col("is_closed").cast("double").alias("label"),
    )

    def fit_fold_scorer(fold: int) -> Column:
        training_labels = {row.is_closed for row in fold_labels if row.fold != fold}
        if len(training_labels) < 2:
            # Training needs both classes. Predict the only label present, or 0.5 if there is none.
            return F.lit(float(training_labels.pop()) if training_labels else 0.5)
        estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        model = estimator.fit(training_data.filter(F.col("fold") != fold))
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

    # Apply the models as column expressions so that all folds are scored in a single scan.
    scorers = run_concurrently(profiles.sparkSession, fit_fold_scorer, range(NUM_FOLDS))
    score = F.array(*scorers.values())[F.col("fold")].alias("closure_score")
    return with_features.select("account_id", "is_closed", "trade_count", score)


def account_closure_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each account's closure probability, to identify active accounts at risk of churn.

    Scores are out-of-fold: no account is scored by a model trained on its own label.
    """
    accounts, trades = read_sources(spark, source_dir, "accounts", "trades")
    return score_out_of_fold(build_account_profiles(accounts, trades))


def _build_features(reference_date: Column) -> dict[str, Column]:
    def years_since(column: str) -> Column:
        return F.greatest(F.datediff(reference_date, column), F.lit(0)) / 365

    idle_years = years_since("last_day")
    trading_years = F.datediff("last_day", "first_day") / 365
    trades_per_year = F.col("trade_count") / (trading_years + 1 / 12)
    features = {
        "open_years": years_since("opened_date"),
        "idle_years": idle_years,
        "log_idle_months": F.log1p(idle_years * 12),
        "trading_years": trading_years,
        "log_trades": F.log1p("trade_count"),
        "log_trades_missed_while_idle": F.log1p(idle_years * trades_per_year),
        "sell_share": F.col("sell_share"),
        "never_traded": F.col("last_day").isNull(),
        **{
            f"is_{account_type.lower()}": F.col("account_type") == account_type
            for account_type in ACCOUNT_TYPES
        },
    }
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in features.items()
    }
