"""The end-to-end pipeline from the source system to a tested warehouse."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.maintenance.batches import get_current_source
from starledger.operators.frames import count_table_rows, union_all
from starledger.operators.skew import small_tasks
from starledger.plans.warehouse import BuildOptions, Warehouse
from starledger.quality.mart_tests import check_marts
from starledger.runtime import files
from starledger.runtime.scratch import resolve_output_folder
from starledger.sources.extract import extract_tables
from starledger.sources.landing import LandingZone
from starledger.sources.raw import read_extract, read_incremental_extract
from starledger.sources.tables import replace_table

logger = logging.getLogger(__name__)

STEPS = ("extract", "land", "build", "test")

# Each mart's driving table in the landing zone. The date dimension has none.
MODEL_SOURCES = {
    "dim_security": "securities",
    "dim_account": "accounts",
    "dim_customer": "customer_history",
    "fact_trades": "trades",
}
HISTORY_SCHEMA = """
    model string, column_name string, test string, failures bigint, passed boolean,
    model_rows bigint, run_id string
"""


@dataclass(frozen=True)
class Platform:
    """The storage layout for extracts, landing zone, warehouse and test history under one root."""

    spark: SparkSession
    root: str
    mart_schema: str | None = None

    @property
    def extract_dir(self) -> str:
        """The directory of the latest extract."""
        return files.join(self.root, "extracts")

    @property
    def history_dir(self) -> str:
        """The directory of all runs' test results, partitioned by ``run_id``."""
        return files.join(self.root, "test_history")

    @property
    def landing_zone(self) -> LandingZone:
        """The landing zone where extracts are published."""
        return LandingZone(self.spark, files.join(self.root, "landing"))

    @property
    def warehouse(self) -> Warehouse:
        """The marts that are built from the landed tables."""
        return Warehouse(
            self.spark, files.join(self.root, "warehouse"), self.mart_schema
        )

    def test_history(self) -> DataFrame:
        """Return every run's test results, with the change in failures since the previous run ID."""
        run_window = Window.partitionBy("model", "column_name", "test").orderBy(
            "run_id"
        )
        failures_change = F.col("failures") - F.lag("failures").over(run_window)
        history = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_dir)
        return history.withColumn("failures_change", failures_change)


@dataclass(frozen=True)
class Run:
    """A pipeline run (extract, land, build, test) over the five raw tables, keyed by name.

    Each step is idempotent and writes a marker file on completion. Rerunning the same ``run_id``
    resumes after the last completed step; a new ID runs every step again.
    """

    platform: Platform
    sources: Mapping[str, DataFrame]
    run_id: str
    options: BuildOptions = BuildOptions()

    def execute(self, stop_after: str = STEPS[-1]) -> None:
        """Run the pending steps up to and including ``stop_after``."""
        actions = dict(zip(STEPS, [self._extract, self._land, self._build, self._test]))
        for step in STEPS[: STEPS.index(stop_after) + 1]:
            marker_path = files.join(
                self.platform.root, "runs", self.run_id, f"{step}.done"
            )
            if not files.exists(self.platform.spark, marker_path):
                actions[step]()
                files.create_marker(self.platform.spark, marker_path)
                logger.info("Run %s finished step %s", self.run_id, step)

    def test_report(self) -> DataFrame:
        """Read the stored result of every data test."""
        return self.platform.spark.read.parquet(self._report_dir())

    def passed(self) -> bool:
        """Check whether every data test passed."""
        return self.test_report().filter(~F.col("passed")).isEmpty()

    def summary(self) -> DataFrame:
        """Report each mart's landed and stored row counts, and how many tests ran and failed."""
        landed_tables = self.platform.landing_zone.tables()
        inputs = {model: landed_tables[table] for model, table in MODEL_SOURCES.items()}
        metric_dfs = [
            count_table_rows(inputs).toDF("model", "landed_rows"),
            count_table_rows(self.platform.warehouse.marts()).toDF(
                "model", "stored_rows"
            ),
            self.test_report().select("model", "passed"),
        ]
        return (
            union_all(metric_dfs)
            .groupBy("model")
            .agg(
                F.sum("landed_rows").alias("landed_rows"),
                F.sum("stored_rows").alias("stored_rows"),
                F.count("passed").cast("int").alias("tests_run"),
                F.count_if(~F.col("passed")).cast("int").alias("tests_failed"),
            )
        )

    def _extract(self) -> None:
        tables = self.platform.landing_zone.erased.redact(self.sources)
        extract_tables(self.platform.spark, tables, self.platform.extract_dir)

    def _land(self) -> None:
        extract = read_extract(self.platform.spark, self.platform.extract_dir)
        self.platform.landing_zone.publish(extract)

    def _build(self) -> None:
        self.platform.warehouse.build(self.platform.landing_zone.tables(), self.options)

    def _test(self) -> None:
        marts = self.platform.warehouse.marts()
        row_counts = count_table_rows(marts).toDF("model", "model_rows")
        # Uniqueness tests hold all of a task's keys in memory, and spill if there are too many.
        with small_tasks(self.platform.spark, 16 * 1024**2):
            report = check_marts(marts).join(row_counts, "model")
            replace_table(report.repartition(1), self._report_dir())

    def _report_dir(self) -> str:
        return files.join(self.platform.history_dir, f"run_id={self.run_id}")


def run_end_to_end(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, land, build and test, simulating a restart after landing, and summarise each mart.

    Failed tests do not remove rows. They are counted in ``tests_failed`` and logged as a warning.
    """
    platform = Platform(spark, resolve_output_folder(spark, out_dir))
    run_id = uuid.uuid4().hex
    sources = read_extract(spark, source_dir)
    Run(platform, sources, run_id).execute(stop_after="land")
    resumed_run = Run(platform, sources, run_id)
    resumed_run.execute()
    if not resumed_run.passed():
        logger.warning("Run %s built the warehouse, but some data tests failed", run_id)
    return resumed_run.summary()


def warehouse_run_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an initial load, an incremental load and a full refresh, and compare their test results.

    The second run loads the incremental extracts with a seven-day lookback. The third rebuilds the
    fact table from the source's current state, and extends the date dimension to 2036.
    """
    platform = Platform(spark, resolve_output_folder(spark, out_dir))
    initial = read_extract(spark, source_dir)
    incremental = read_incremental_extract(spark, source_dir)
    current = incremental | {
        "trades": get_current_source(initial["trades"], incremental["trades"])
    }
    refresh_options = BuildOptions(full_refresh=True, last_day=date(2036, 12, 31))
    Run(platform, initial, "1").execute()
    Run(platform, incremental, "2", BuildOptions(lookback=timedelta(days=7))).execute()
    Run(platform, current, "3", refresh_options).execute()
    result_columns = [
        "model",
        "column_name",
        "test",
        "model_rows",
        "failures",
        "failures_change",
    ]
    return platform.test_history().select(
        F.col("run_id").try_cast("int").alias("run_no"), *result_columns
    )
