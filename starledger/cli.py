"""Command-line interface. Run with ``python -m starledger <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starledger.jobs import JOBS
from starledger.plans.end_to_end import STEPS, Platform, Run
from starledger.plans.warehouse import BuildOptions, Warehouse
from starledger.quality.mart_tests import check_marts
from starledger.runtime.scratch import materialize
from starledger.runtime.session import get_or_create_session
from starledger.sources.catalog import read_named_sources
from starledger.sources.raw import read_extract

# Exit codes. Python already uses 1 for uncaught exceptions, and argparse uses 2 for usage errors.
SUCCESS, DATA_TESTS_FAILED = 0, 3

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _run_job and options.out and not _stores_tables(options.name):
        parser.error(f"{options.name} stores no tables; use --save to keep its result")
    return options.command(options)


def _run_pipeline(options: argparse.Namespace) -> int:
    """Extract, land, build and test; reuse a run ID to resume that run."""
    spark = get_or_create_session()
    platform = Platform(spark, options.root, options.mart_schema)
    run = Run(
        platform, _read_sources(spark, options), options.run_id, _build_options(options)
    )
    run.execute(options.stop_after)
    if options.stop_after != STEPS[-1]:
        return SUCCESS
    run.summary().orderBy("model").show(truncate=False)
    return SUCCESS if run.passed() else DATA_TESTS_FAILED


def _build(options: argparse.Namespace) -> int:
    """Rebuild the dimensions and merge new trades into the fact table."""
    spark = get_or_create_session()
    warehouse = Warehouse(spark, options.warehouse, options.mart_schema)
    warehouse.build(_read_sources(spark, options), _build_options(options))
    return SUCCESS


def _test(options: argparse.Namespace) -> int:
    """Run the data tests on a stored warehouse."""
    report = materialize(
        check_marts(Warehouse(get_or_create_session(), options.warehouse).marts())
    )
    _show(report.orderBy("passed", "model", "column_name", "test"))
    return SUCCESS if report.filter(~report.passed).isEmpty() else DATA_TESTS_FAILED


def _compact(options: argparse.Namespace) -> int:
    """Rewrite the fact table to compact the small files left by incremental loads."""
    fact = Warehouse(get_or_create_session(), options.warehouse).fact
    fact.replace(fact.read())
    return SUCCESS


def _list_jobs(options: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:<29} {inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


def _run_job(options: argparse.Namespace) -> int:
    """Run one job, and show or save its result."""
    job_kwargs = {"out_dir": options.out} if options.out else {}
    result = JOBS[options.name](get_or_create_session(), options.source, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)
    return SUCCESS


def _read_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    if options.source_schema:
        return read_named_sources(spark, options.source_schema)
    return read_extract(spark, options.source)


def _build_options(options: argparse.Namespace) -> BuildOptions:
    lookback = timedelta(hours=options.lookback_hours)
    return BuildOptions(lookback, options.full_refresh, *options.calendar)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _stores_tables(job_name: str) -> bool:
    return "out_dir" in inspect.signature(JOBS[job_name]).parameters


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parent = argparse.ArgumentParser(add_help=False)
    warehouse_parent.add_argument(
        "--warehouse", required=True, help="folder of the stored marts"
    )

    build_parent = argparse.ArgumentParser(add_help=False)
    source_group = build_parent.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of the raw tables")
    source_group.add_argument(
        "--source-schema", help="catalog schema of the raw tables"
    )
    build_parent.add_argument(
        "--mart-schema", help="catalog schema to publish the marts in"
    )
    build_parent.add_argument(
        "--lookback-hours", type=float, default=0, help="take trades this late"
    )
    build_parent.add_argument(
        "--full-refresh", action="store_true", help="rebuild the fact too"
    )
    build_parent.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(),
        metavar=("FIRST_DAY", "LAST_DAY"),
        help="the days of the date dimension",
    )

    parser = argparse.ArgumentParser(prog="starledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run_pipeline, build_parent)
    run_parser.add_argument(
        "--root", required=True, help="folder for extracts, landing zone and marts"
    )
    run_parser.add_argument(
        "--run-id", required=True, help="name of this run, such as its date"
    )
    run_parser.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])

    add_command("build", _build, build_parent, warehouse_parent)
    add_command("test", _test, warehouse_parent)
    add_command("compact", _compact, warehouse_parent)
    add_command("jobs", _list_jobs)

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("--source", required=True, help="folder of the raw tables")
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="as listed by the jobs command"
    )
    job_parser.add_argument("--out", help="folder for the tables that the job stores")
    job_parser.add_argument("--save", help="new Parquet folder for the result")
    return parser
