"""The warehouse's 24 data quality tests, and queries that list their failing rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import dates
from starledger.operators.checks import (
    AcceptedValues,
    Check,
    CustomCheck,
    NotNull,
    Relationship,
    Tables,
    Unique,
    find_failing_rows,
    find_failing_values,
    run_checks,
)
from starledger.operators.frames import union_all
from starledger.operators.joins import enrich, skew_aware_join
from starledger.operators.sieve import apply_bloom_filter
from starledger.operators.skew import is_broadcastable
from starledger.plans.dimensions import account_dimension, security_dimension
from starledger.plans.staging import stage_trades
from starledger.plans.warehouse import FACT_DIMENSIONS, ROW_KEYS, Warehouse, plan_marts
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.raw import read_extract, read_source, read_sources
from starledger.sources.schemas import ACCOUNT_STATUSES, ACCOUNT_TYPES, TRADE_TYPES

# Maps each foreign key in the fact table to the dimension it references.
FACT_FOREIGN_KEYS = {ROW_KEYS[dimension]: dimension for dimension in FACT_DIMENSIONS}


def early_trades(marts: Tables) -> DataFrame:
    """List fact rows dated before their account's ``opened_date``."""
    opened_dates = marts["dim_account"].select("account_sk", "opened_date")
    is_before_opened = F.col("trade_timestamp").cast("date") < F.col("opened_date")
    violations = skew_aware_join(
        marts["fact_trades"],
        opened_dates,
        ["account_sk"],
        "inner",
        where=is_before_opened,
    )
    return violations.select("trade_bk", "trade_timestamp", "opened_date")


def early_trade_counts(marts: Tables) -> DataFrame:
    """Count fact rows dated before their account's ``opened_date``.

    If a shuffle join is needed, trades are prefiltered to accounts whose first trade fails the
    check, then pre-aggregated by account and day to avoid hot join keys.
    """
    trade_date = F.col("trade_timestamp").cast("date").alias("day")
    join_key = "account_sk"
    trades = marts["fact_trades"].select(join_key, trade_date)
    is_before_opened = F.expr("day < opened_date")
    opened_dates = marts["dim_account"].select(join_key, "opened_date")
    if not is_broadcastable(opened_dates):
        first_trade_dates = trades.groupBy(join_key).agg(F.min("day").alias("day"))
        opened_dates = materialize(
            first_trade_dates.join(opened_dates, join_key)
            .filter(is_before_opened)
            .drop("day")
        )
    if is_broadcastable(opened_dates):
        violations = trades.join(F.broadcast(opened_dates), join_key).filter(
            is_before_opened
        )
        return violations.agg(F.count("*").alias("n_records"))
    daily_counts = (
        apply_bloom_filter(trades, opened_dates, [join_key])
        .groupBy(join_key, "day")
        .agg(F.count("*").alias("n_records"))
    )
    return (
        daily_counts.join(opened_dates, join_key)
        .filter(is_before_opened)
        .select("n_records")
    )


MART_CHECKS = (
    *(Unique(model, key) for model, key in ROW_KEYS.items()),
    *(NotNull(model, key) for model, key in ROW_KEYS.items()),
    NotNull("dim_security", "security_bk"),
    NotNull("dim_customer", "customer_bk"),
    NotNull("dim_customer", "is_current"),
    *(NotNull("fact_trades", key) for key in FACT_FOREIGN_KEYS),
    *(
        Relationship("fact_trades", key, parent, key)
        for key, parent in FACT_FOREIGN_KEYS.items()
    ),
    AcceptedValues("dim_account", "account_type", ACCOUNT_TYPES),
    AcceptedValues("dim_account", "account_status", ACCOUNT_STATUSES),
    AcceptedValues("dim_customer", "is_current", (True, False)),
    AcceptedValues("fact_trades", "trade_type", TRADE_TYPES),
    CustomCheck(
        "fact_trades",
        "trade_timestamp",
        "not_before_opened",
        early_trades,
        early_trade_counts,
    ),
)


def check_marts(marts: Tables, extra_checks: Iterable[Check] = ()) -> DataFrame:
    """Run the warehouse's tests and any ``extra_checks`` without modifying the marts."""
    return run_checks(marts, [*MART_CHECKS, *extra_checks])


def quality_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the 24 data quality tests on the stored marts, and report failures per test.

    An existing warehouse at ``out_dir`` is tested as is; otherwise one is built first.
    """
    return check_marts(
        Warehouse(spark, resolve_output_folder(spark, out_dir)).marts_or_build(
            source_dir
        )
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate keys that an extract would load into the marts."""
    marts = plan_marts(read_extract(spark, source_dir))
    return find_failing_values(marts, _get_checks_by_type(Unique)).withColumnRenamed(
        "value", "unique_field"
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the categorical values in an extract that would fail the accepted-values checks."""
    marts = plan_marts(read_extract(spark, source_dir))
    failing_values = find_failing_values(marts, _get_checks_by_type(AcceptedValues))
    return failing_values.withColumnRenamed("value", "value_field")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the mart rows that an extract would load with a null in a required key.

    Trades are identified by id and timestamp, securities by name and customers by email.
    """
    marts = plan_marts(read_extract(spark, source_dir))
    failing_rows = union_all(
        find_failing_rows(marts, model, _get_checks_by_type(NotNull)) for model in marts
    )
    detail = F.coalesce("security_name", "email").alias("detail")
    return failing_rows.select(
        "model", "column_name", "trade_bk", "trade_timestamp", detail
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fact rows that are orphaned when the next extract rebuilds the dimensions.

    Trades dated outside the calendar are listed too. Dimension members are compared with the next
    extract first, so the trades need only one join per dimension.
    """
    fact = read_source(spark, source_dir, "trades")
    for entity, table, build_dimension in (
        ("account", "accounts", account_dimension),
        ("security", "securities", security_dimension),
    ):
        surrogate_key = f"{entity}_sk"
        old_dim, new_dim = map(
            build_dimension, read_sources(spark, source_dir, table, f"{table}_next")
        )
        members = enrich(
            old_dim,
            new_dim.withColumn("stays", F.lit(True)),
            surrogate_key,
            ["stays"],
            "left",
        ).select(
            F.col(f"{entity}_bk").alias(f"{entity}_id"),
            F.when(F.col("stays").isNull(), F.col(surrogate_key)).alias(surrogate_key),
        )
        fact = skew_aware_join(fact, members, [f"{entity}_id"])
    trade_date = dates.date_from_epoch_micros(F.col("trade_timestamp"))
    is_outside_calendar = ~trade_date.between(
        dates.CALENDAR_FIRST_DAY, dates.CALENDAR_LAST_DAY
    )
    return (
        fact.withColumn(
            "date_sk",
            F.when(is_outside_calendar, dates.date_key(trade_date).cast("string")),
        )
        .unpivot("trade_id", list(FACT_FOREIGN_KEYS), "column_name", "from_field")
        .filter(F.col("from_field").isNotNull())
        .select("column_name", F.col("trade_id").alias("trade_bk"), "from_field")
    )


def trades_before_account_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fact rows dated strictly before their account's ``opened_date``.

    Matches the output of ``early_trades`` after a build, using a single join to accounts. Duplicate
    account rows fan out a trade twice: once in the fact table and again in the test.
    """
    tables = "trades", "accounts", "securities"
    trades, accounts, securities = read_sources(spark, source_dir, *tables)
    opened_dates = accounts.groupBy("account_id", "opened_date").count()
    is_before_opened = F.col("trade_date") < F.col("opened_date")
    violations = skew_aware_join(
        stage_trades(trades),
        opened_dates,
        ["account_id"],
        "inner",
        where=is_before_opened,
    )
    return (
        skew_aware_join(violations, securities.select("security_id"), ["security_id"])
        .withColumn(
            "pair", F.explode(F.sequence(F.lit(1), F.col("count") * F.col("count")))
        )
        .select(F.col("trade_id").alias("trade_bk"), "trade_timestamp", "opened_date")
    )


def _get_checks_by_type(check_type: type[Check]) -> list[Check]:
    return [check for check in MART_CHECKS if isinstance(check, check_type)]
