"""End-to-end pipeline tests through the library API and the CLI."""

from collections import Counter
from pathlib import Path

import pytest

from starledger import cli
from starledger.jobs import JOBS
from starledger.plans.end_to_end import MODEL_SOURCES, run_end_to_end
from starledger.plans.warehouse import Warehouse, build_warehouse
from starledger.quality.mart_tests import quality_report
from tests.clean import CLEAN_SOURCE
from tests.support import (
    assert_same_rows,
    list_data_files,
    compute_expected_result,
    collect_rows,
    make_trade,
    write_tables,
)


def command(command_line: str) -> int:
    return cli.main(command_line.split())


def test_restarted_run_summary_matches_build_and_quality_reports(
    spark, awkward, awkward_dir
):
    test_results = collect_rows(compute_expected_result(quality_report, awkward_dir))
    tests_run = Counter(model for model, *_ in test_results)
    tests_failed = Counter(model for model, *_, passed in test_results if not passed)
    stored_counts = {
        row[0]: row[2]
        for row in collect_rows(compute_expected_result(build_warehouse, awkward_dir))
    }
    landed_counts = {
        model: len(awkward[table]) for model, table in MODEL_SOURCES.items()
    }
    assert_same_rows(
        run_end_to_end(spark, awkward_dir),
        [
            (
                model,
                landed_counts.get(model),
                stored_counts[model],
                tests_run[model],
                tests_failed[model],
            )
            for model in tests_run
        ],
    )


def test_warehouse_lifecycle_across_multiple_runs(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **CLEAN_SOURCE)
    run_cmd = f"run --source {source_dir} --root {tmp_path}"
    warehouse_dir = tmp_path / "warehouse"

    def read_trade_ids():
        Warehouse(spark, warehouse_dir).register_marts()
        return sorted(
            row[0] for row in spark.sql("SELECT trade_bk FROM fact_trades").collect()
        )

    assert command(f"{run_cmd} --run-id monday --stop-after land") == cli.SUCCESS
    landed_files = list_data_files(tmp_path / "landing")
    with pytest.raises(FileNotFoundError):
        read_trade_ids()
    assert command(f"{run_cmd} --run-id monday") == cli.SUCCESS
    assert list_data_files(
        tmp_path / "landing"
    ) == landed_files and read_trade_ids() == [1, 2]

    late_trade = make_trade(3, "2023-06-01")
    orphan_trade = make_trade(4, "2024-06-01", account=99)
    write_tables(
        source_dir,
        **{
            **CLEAN_SOURCE,
            "trades": [*CLEAN_SOURCE["trades"], late_trade, orphan_trade],
        },
    )
    assert command(f"{run_cmd} --run-id tuesday") == cli.DATA_TESTS_FAILED
    assert read_trade_ids() == [1, 2, 4]

    build_cmd = f"build --source {tmp_path}/landing/raw --warehouse {warehouse_dir}"
    assert command(build_cmd) == cli.SUCCESS and read_trade_ids() == [1, 2, 4]
    assert command(
        f"{build_cmd} --full-refresh"
    ) == cli.SUCCESS and read_trade_ids() == [1, 2, 3, 4]
    assert command(f"test --warehouse {warehouse_dir}") == cli.DATA_TESTS_FAILED

    assert command(f"compact --warehouse {warehouse_dir}") == cli.SUCCESS
    assert read_trade_ids() == [1, 2, 3, 4]

    write_tables(
        source_dir, **{**CLEAN_SOURCE, "trades": [make_trade(5, "2028-01-01")]}
    )
    refresh_options = "--full-refresh --calendar 2020-01-01 2028-12-31"
    assert command(
        f"{run_cmd} --run-id wednesday {refresh_options}"
    ) == cli.SUCCESS and read_trade_ids() == [5]


def test_jobs_are_listed_and_documented_with_descriptions(capsys):
    assert command("jobs") == cli.SUCCESS
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, description in (line.split(maxsplit=1) for line in lines):
        assert f"[`{name}`]" in jobs_doc and f"| {description} |" in jobs_doc


def test_job_command_writes_tables_and_saves_result(spark, awkward_dir, tmp_path):
    options = f"--source {awkward_dir} --out {tmp_path}/tables --save {tmp_path}/result"
    assert command(f"job dim_customer {options}") == cli.SUCCESS
    assert ("valid_to", "date") in spark.read.parquet(
        f"{tmp_path}/tables/dim_customer"
    ).dtypes
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(
        saved_df, compute_expected_result(JOBS["dim_customer"], awkward_dir)
    )
    with pytest.raises(SystemExit):
        command(f"job recent_trades {options}")
