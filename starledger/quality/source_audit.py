"""Audits of a raw extract, covering issues that the mart tests cannot detect."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.nulls import all_of, null_as_false
from starledger.operators.frames import (
    aggregate_into_rows,
    create_literal_df,
    union_all,
)
from starledger.operators.joins import skew_aware_join
from starledger.operators.skew import small_tasks
from starledger.runtime.scratch import materialize
from starledger.sources.raw import read_extract, read_sources

MAX_ACCOUNTS_PER_CUSTOMER = 3

# Keep profiling tasks small: each holds a counter for nearly every id and timestamp it reads.
PROFILE_TASK_BYTES = 16 * 1024**2


def evaluate_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the checked and failed rows for each rule in a single scan.

    A rule is true for a valid row, false for an invalid one and null where it does not apply.
    """
    rule_metrics = [
        {"rule": F.lit(name), "checked": F.count(rule), "failures": F.count_if(~rule)}
        for name, rule in rules.items()
    ]
    return aggregate_into_rows(df, rule_metrics).withColumn(
        "passed", F.col("failures") == 0
    )


def build_consistency_report(
    customers: DataFrame, history: DataFrame, accounts: DataFrame, trades: DataFrame
) -> DataFrame:
    """Evaluate the seven consistency rules that the source system should enforce."""
    customer_lookup = customers.select(
        "customer_id", "joined_date", F.lit(True).alias("is_known")
    )
    has_customer = null_as_false(F.col("is_known"))
    joined_date = F.col("joined_date")
    account_counts = accounts.groupBy("customer_id").agg(
        F.count_distinct("account_id").alias("owned")
    )
    account_rules = {
        "account_has_customer": has_customer,
        "opened_after_joining": F.col("opened_date") >= joined_date,
    }
    version_rules = {
        "version_has_customer": has_customer,
        "version_after_joining": F.col("valid_from") >= joined_date,
    }
    trade_rules = {
        "positive_quantity": null_as_false(F.col("quantity") > 0),
        "positive_price": null_as_false(F.col("price") > 0),
    }
    customer_rules = {
        "one_to_three_accounts": null_as_false(
            F.col("owned") <= MAX_ACCOUNTS_PER_CUSTOMER
        )
    }
    return union_all(
        [
            evaluate_rules(
                skew_aware_join(accounts, customer_lookup, ["customer_id"]),
                account_rules,
            ),
            evaluate_rules(
                skew_aware_join(history, customer_lookup, ["customer_id"]),
                version_rules,
            ),
            evaluate_rules(trades, trade_rules),
            evaluate_rules(
                customers.join(account_counts, "customer_id", "left"), customer_rules
            ),
        ]
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column in ``tables`` from one value-count aggregation."""
    # Columns with the same table and type get consecutive indexes and are read in one scan.
    columns = sorted(
        (table, data_type, name)
        for table in tables
        for name, data_type in tables[table].dtypes
    )
    unpivoted = union_all(
        _unpivot_columns_by_type(
            tables[table], data_type, first_number=columns.index(next(group))
        )
        for (table, data_type), group in groupby(columns, key=lambda column: column[:2])
    )
    is_null = all_of(
        F.col(name).isNull() for name in unpivoted.columns if name != "column_no"
    )
    count = F.col("count")
    string_value = F.col("as_string")
    column_stats = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(~is_null, count)).alias("top_count"),
            F.sum(F.when(F.trim(string_value) == "", count)).alias("blank_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )
    with small_tasks(spark, PROFILE_TASK_BYTES):
        column_stats = materialize(column_stats)
    # Left join from the column list so that empty tables still appear in the profile.
    schema = "column_no int, table_name string, data_type string, column_name string"
    return (
        create_literal_df(
            spark, [(index, *column) for index, column in enumerate(columns)], schema
        )
        .join(column_stats, "column_no", "left")
        .fillna(
            0, ["row_count", "null_count", "distinct_count", "top_count", "blank_count"]
        )
        .withColumn(
            "blank_count", F.when(F.col("data_type") == "string", F.col("blank_count"))
        )
        .drop("column_no", "data_type")
    )


def source_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the raw tables against the source system's ownership, date and amount rules."""
    tables = read_sources(
        spark, source_dir, "customers", "customer_history", "accounts", "trades"
    )
    return build_consistency_report(*tables)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column for nulls, cardinality, skew and string length."""
    return profile_columns(spark, read_extract(spark, source_dir))


def _unpivot_columns_by_type(
    df: DataFrame, data_type: str, first_number: int
) -> DataFrame:
    """Unpivot the columns of one type into a typed value column, avoiding a cast to string."""
    column_names = sorted(
        name for name, column_type in df.dtypes if column_type == data_type
    )
    value_columns = {
        "as_string": F.lit(None).cast("string"),
        f"as_{data_type}": F.col("col"),
    }
    return (
        df.select(F.posexplode(F.array(*column_names)))
        .withColumns({"column_no": F.col("pos") + first_number, **value_columns})
        .drop("pos", "col")
    )
