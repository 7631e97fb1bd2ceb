"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starledger.crosscheck import get_crosscheck_sql
from starledger.operators.frames import create_literal_df
from starledger.operators.skew import PARTITION_BYTES_SETTING
from starledger.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def large_scale_session(spark):
    """Create a session that treats every table as large and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(PARTITION_BYTES_SETTING, "1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def micros(time: str) -> int:
    return (datetime.fromisoformat(time) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def make_trade(
    trade_id, time, side="BUY", quantity=1, price=1.0, account=10, security=1
):
    """Build a raw trade row; ``time`` is an ISO 8601 string or None."""
    return (trade_id, account, security, side, quantity, price, time and micros(time))


def make_raw_df(spark, table, rows):
    """Create a DataFrame with the schema of a raw table."""
    return create_literal_df(spark, rows, SCHEMAS[table])


def write_file(path, table, rows):
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(source_dir, **tables) -> str:
    """Write all raw tables to a source directory as Parquet; omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(Path(source_dir, f"{table}.parquet"), table, tables.get(table, []))
    return str(source_dir)


def query_duckdb(source_dir, sql):
    """Run SQL over a source directory with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def compute_expected_result(job, source_dir):
    """Compute a job's expected result by running its cross-check SQL."""
    return query_duckdb(source_dir, get_crosscheck_sql(job))


def collect_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    extra = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark, action) -> list:
    """Run an action and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
