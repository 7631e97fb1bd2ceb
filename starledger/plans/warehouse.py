"""Initial build and incremental refresh of the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from starledger.functions.nulls import sum_or_zero
from starledger.operators.dimensions import calendar
from starledger.operators.frames import create_literal_df, union_all
from starledger.operators.skew import small_tasks
from starledger.plans.dimensions import (
    account_dimension,
    build_customer_dimension,
    security_dimension,
)
from starledger.plans.facts import (
    create_fact_loader,
    open_fact_table,
    read_fact,
    build_trade_fact,
)
from starledger.plans.staging import register_views
from starledger.runtime import files
from starledger.runtime.scratch import materialize, resolve_output_folder
from starledger.sources.erasure import ErasureList
from starledger.sources.raw import (
    conform_to_schema,
    read_extract,
    read_incremental_extract,
)
from starledger.sources.tables import create_schema, replace_tables

FACT_DIMENSIONS = ("dim_account", "dim_security", "dim_date")
DIMENSIONS = (*FACT_DIMENSIONS, "dim_customer")

# Per mart: the expected primary key, and the business key from the source system.
ROW_KEYS = {
    "dim_account": "account_sk",
    "dim_security": "security_sk",
    "dim_customer": "customer_sk",
    "dim_date": "date_sk",
    "fact_trades": "trade_bk",
}
BUSINESS_KEYS = {
    "dim_account": "account_bk",
    "dim_security": "security_bk",
    "dim_customer": "customer_bk",
    "dim_date": "date_sk",
    "fact_trades": "trade_bk",
}


@dataclass(frozen=True)
class BuildOptions:
    """Build settings: watermark lookback, full refresh flag and calendar date range."""

    lookback: timedelta = timedelta(0)
    full_refresh: bool = False
    first_day: date = CALENDAR_FIRST_DAY
    last_day: date = CALENDAR_LAST_DAY


def plan_dimensions(
    spark: SparkSession, sources: Mapping[str, DataFrame], options: BuildOptions
) -> dict[str, DataFrame]:
    """Define the four dimensions over the raw tables without writing them."""
    return {
        "dim_account": account_dimension(sources["accounts"]),
        "dim_security": security_dimension(sources["securities"]),
        "dim_customer": build_customer_dimension(
            sources["customer_history"], sources["customers"]
        ),
        "dim_date": calendar(spark, options.first_day, options.last_day),
    }


def plan_trade_marts(
    trades: DataFrame, accounts: DataFrame, securities: DataFrame
) -> dict[str, DataFrame]:
    """Define the fact table and the three dimensions it references without writing them."""
    dim_account = account_dimension(accounts)
    dim_security = security_dimension(securities)
    return {
        "dim_account": dim_account,
        "dim_security": dim_security,
        "dim_date": calendar(trades.sparkSession),
        "fact_trades": build_trade_fact(trades, dim_account, dim_security),
    }


def plan_marts(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Define all five marts as an initial build would, to inspect an extract before loading it."""
    marts = plan_trade_marts(
        sources["trades"], sources["accounts"], sources["securities"]
    )
    dim_customer = build_customer_dimension(
        sources["customer_history"], sources["customers"]
    )
    return {**marts, "dim_customer": dim_customer}


class Warehouse:
    """The five marts, stored as plain Parquet tables under one root directory.

    If ``schema`` is set, they are also registered in the session catalog for SQL access.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = str(root)
        self.schema = schema
        self.fact = open_fact_table(
            spark, self.root, schema and f"{schema}.fact_trades"
        )
        self.erased = ErasureList(spark, self.root)

    def build(
        self, sources: Mapping[str, DataFrame], options: BuildOptions = BuildOptions()
    ) -> dict[str, DataFrame]:
        """Register the staging views, rebuild the dimensions, then load the fact table.

        Handles both initial and incremental runs. Every step is idempotent, so an interrupted run
        can safely be retried. Returns all ten models by name.
        """
        if self.schema:
            create_schema(self.spark, self.schema, self.root)
        views = register_views(self.erased.redact(sources))
        staged_sources = {table: views[f"stg_{table}"] for table in sources}
        planned_dimensions = plan_dimensions(self.spark, staged_sources, options)
        dimensions = replace_tables(
            self.spark, planned_dimensions, self.root, self.schema
        )
        # The loader stages the trades itself, after pushing the watermark filter down to the scan.
        loader = create_fact_loader(
            self.fact, dimensions["dim_account"], dimensions["dim_security"]
        )
        trades = conform_to_schema(sources["trades"], "trades")
        loader.load(
            trades, lookback=options.lookback, full_refresh=options.full_refresh
        )
        if self.schema and not self.spark.catalog.tableExists(self.fact.name):
            self.fact.register()
        return {**views, **dimensions, "fact_trades": read_fact(self.fact)}

    def is_built(self) -> bool:
        """Return whether all five marts exist in storage."""
        return self.fact.exists() and set(DIMENSIONS) <= set(
            files.list_folder(self.spark, self.root)
        )

    def marts(self) -> dict[str, DataFrame]:
        """Read the stored marts and return them by name."""
        if not self.is_built():
            raise FileNotFoundError(f"No finished warehouse build at {self.root}")
        dimensions = {
            name: self.spark.read.parquet(files.join(self.root, name))
            for name in DIMENSIONS
        }
        return {**dimensions, "fact_trades": read_fact(self.fact)}

    def marts_or_build(self, source_dir: str) -> dict[str, DataFrame]:
        """Read the stored marts, building them from ``source_dir`` first if any are missing."""
        if self.is_built():
            return self.marts()
        models = self.build(read_extract(self.spark, source_dir))
        return {name: models[name] for name in ROW_KEYS}

    def register_marts(self) -> None:
        """Register the current snapshot of each mart as a temporary view for ``spark.sql``."""
        for name, df in self.marts().items():
            df.createOrReplaceTempView(name)


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Report each model's materialization type, row count and distinct key count."""

    def describe_model(name: str, df: DataFrame) -> DataFrame:
        stored_as = {"stg": "view", "dim": "table", "fact": "incremental"}[
            name.partition("_")[0]
        ]
        return df.agg(
            F.lit(name).alias("model"),
            F.lit(stored_as).alias("stored_as"),
            F.count("*").alias("row_count"),
            F.count_distinct(ROW_KEYS.get(name, df.columns[0])).alias("distinct_keys"),
        )

    return union_all(describe_model(name, df) for name, df in models.items())


def list_business_keys(marts: Mapping[str, DataFrame], *names: str) -> DataFrame:
    """List the ``model`` and business ``key`` of every row of the named marts."""
    return union_all(
        marts[name].select(
            F.lit(name).alias("model"), F.col(BUSINESS_KEYS[name]).alias("key")
        )
        for name in names
    )


def compare_builds(keys_before: DataFrame, keys_after: DataFrame) -> DataFrame:
    """Count each mart's rows in two builds, and the business keys added and removed.

    Keys are packed into 64-bit bitmaps, so adjacent ids share a row in the shuffle.
    """
    key = F.col("key").cast("long")
    is_new = F.col("is_new")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    builds = {False: keys_before, True: keys_after}
    all_keys = union_all(
        keys.withColumn("is_new", F.lit(flag)) for flag, keys in builds.items()
    )
    bitmaps = all_keys.groupBy("model", F.shiftright(key, 6).alias("word")).agg(
        F.count_if(~is_new).alias("before"),
        F.count_if(is_new).alias("after"),
        F.bit_or(F.when(~is_new, bitmask).otherwise(0)).alias("old_keys"),
        F.bit_or(F.when(is_new, bitmask).otherwise(0)).alias("new_keys"),
    )
    changes = bitmaps.withColumns(
        {
            "added": F.expr("bit_count(new_keys & ~old_keys)"),
            "removed": F.expr("bit_count(old_keys & ~new_keys)"),
        }
    )
    # Add a placeholder row per mart so that empty marts still appear in the report.
    placeholders = create_literal_df(
        all_keys.sparkSession, [[name] for name in ROW_KEYS], "model string"
    )
    return (
        union_all([changes, placeholders])
        .groupBy("model")
        .agg(
            sum_or_zero("before").alias("rows_before"),
            sum_or_zero("after").alias("rows_after"),
            sum_or_zero("added").alias("keys_added"),
            sum_or_zero("removed").alias("keys_removed"),
        )
    )


def build_warehouse(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the five staging views, four dimensions and fact table, and report their counts."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    return describe_models(warehouse.build(read_extract(spark, source_dir)))


def refresh_warehouse(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, refresh it from the incremental extract, and report changes per mart.

    The refresh overwrites the dimensions and upserts the new trades as one batch. Fact rows that
    are not updated keep their original foreign keys.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    before = warehouse.build(read_extract(spark, source_dir))
    # Materialize the keys now, because the refresh overwrites the files they are read from.
    keys_before = materialize(list_business_keys(before, *BUSINESS_KEYS))
    after = warehouse.build(read_incremental_extract(spark, source_dir))
    # Key columns compress so well that a default-sized split is too big for one task to aggregate.
    with small_tasks(spark, 16 * 1024**2):
        return materialize(
            compare_builds(keys_before, list_business_keys(after, *BUSINESS_KEYS))
        )
