"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from starledger.sources.journal import Label
from starledger.sources.landing import LandingZone
from starledger.sources.parquet_table import ParquetTable
from starledger.streaming import arrivals
from starledger.streaming.accounts import (
    PositionSink,
    stream_positions,
    stream_trading_sessions,
)
from starledger.streaming.marts import (
    CustomerVersionSink,
    stream_dim_customer,
    stream_fact_trades,
)
from starledger.streaming.monitoring import stream_hourly_volume, stream_trade_checks
from tests.support import (
    assert_same_rows,
    list_data_files,
    compute_expected_result,
    make_raw_df,
    make_trade,
    write_file,
)

STREAMED_TABLES = {
    stream_fact_trades: ["trades", "trades_delta"],
    stream_dim_customer: ["customer_history"],
    stream_trade_checks: ["trades_delta"],
    stream_hourly_volume: ["trades"],
    stream_positions: ["trades"],
    stream_trading_sessions: ["trades"],
}
DELIVERY_COUNT = 3


def run_until_first_commit(job, job_args, after_commit):
    """Run a job and inject a failure immediately before or after its first commit."""
    original_commit = ParquetTable.commit

    def inject_failure(table, load):
        if after_commit:
            original_commit(table, load)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "commit", inject_failure)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(*job_args)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, job, awkward, awkward_dir, tmp_path
):
    source_dir = tmp_path / "inbox"
    rng = random.Random(6)
    job_args = spark, str(source_dir), tmp_path
    for table in awkward.keys() - STREAMED_TABLES[job]:
        write_file(source_dir / f"{table}.parquet", table, awkward[table])
    shuffled_tables = {
        t: rng.sample(awkward[t], len(awkward[t])) for t in STREAMED_TABLES[job]
    }

    for batch_index in range(DELIVERY_COUNT):
        for table, rows in shuffled_tables.items():
            write_file(
                source_dir / table / f"{batch_index}.parquet",
                table,
                rows[batch_index::DELIVERY_COUNT],
            )
        if batch_index > 0:
            run_until_first_commit(job, job_args, after_commit=batch_index == 1)
        result_df = job(*job_args)

    assert_same_rows(result_df, compute_expected_result(job, awkward_dir))
    reject_predicates = {
        stream_fact_trades: lambda row: row[0] is None,
        stream_dim_customer: lambda row: row[1] is None or row[6] is None,
    }
    if job in reject_predicates:
        rejected_df = spark.read.parquet(str(tmp_path / job.__name__ / "rejected"))
        assert rejected_df.count() == sum(
            reject_predicates[job](r) for rows in shuffled_tables.values() for r in rows
        )


def test_late_trade_merges_two_existing_sessions(spark, tmp_path):
    batches = [
        ["2024-03-01 23:30", "2024-03-02 00:30", "2024-03-02 01:00:00.000001"],
        ["2024-03-02 00:00"],
    ]
    for batch_index, (trade_times, expected_counts) in enumerate(
        zip(batches, [[1, 1, 1], [3, 1]])
    ):
        rows = [make_trade(1, trade_time) for trade_time in trade_times]
        write_file(tmp_path / "trades" / f"{batch_index}.parquet", "trades", rows)
        sessions_df = stream_trading_sessions(spark, str(tmp_path), tmp_path / "out")
        assert [
            row.trade_count for row in sessions_df.orderBy("session_start").collect()
        ] == expected_counts


def test_stream_rejects_full_refresh_source(spark, tmp_path):
    zone = LandingZone(spark, tmp_path)
    zone.publish(
        {"trades": make_raw_df(spark, "trades", [make_trade(1, "2024-03-01")])}
    )
    with pytest.raises(ValueError, match="append-only"):
        stream_positions(spark, zone.folder)


def test_micro_batch_reads_only_affected_state_partitions(spark, tmp_path):
    sink = PositionSink(spark, tmp_path)
    recent_trade = make_trade(2, "2024-03-01")
    sink(
        make_raw_df(
            spark, "trades", [make_trade(1, "2021-01-04", account=2**16), recent_trade]
        ),
        Label("first"),
    )
    # Corrupt the unaffected month and account range partitions so that reading them fails.
    for partition_dir in ("seen/trade_month=202101", "positions/id_range=1"):
        (file,) = list_data_files(tmp_path / partition_dir)
        file.write_bytes(b"unreadable")
    sink(
        make_raw_df(spark, "trades", [recent_trade, make_trade(3, "2024-03-02")]),
        Label("second"),
    )
    assert_same_rows(sink.table.read("id_range = 0"), [(10, 1, 2, 2)])


def test_running_stream_ingests_new_files_regardless_of_mtime(
    at_scale, awkward, awkward_dir, tmp_path
):
    history_rows = awkward["customer_history"]
    output_dir = str(tmp_path / "out")
    write_file(
        tmp_path / "customer_history" / "first.parquet",
        "customer_history",
        history_rows[::2],
    )
    write_file(tmp_path / "second.parquet", "customer_history", history_rows[1::2])
    os.utime(tmp_path / "second.parquet", (1, 1))
    sink = CustomerVersionSink(at_scale, output_dir)
    stream_df = arrivals.read_source_stream(at_scale, str(tmp_path), "customer_history")
    query = arrivals.start(stream_df, sink, output_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "second.parquet").rename(
            tmp_path / "customer_history" / "second.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    columns = ["customer_sk", "city", "is_current"]
    expected = compute_expected_result(stream_dim_customer, awkward_dir).select(columns)
    assert_same_rows(sink.table.read().select(columns), expected)
