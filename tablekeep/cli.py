"""Command-line interface for schedulers. Results are written to standard output as JSON lines."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tablekeep.jobs import (
    auditing,
    ingestion,
    layers,
    loading,
    monitoring,
    previews,
    quality,
    streams,
)
from tablekeep.jobs.service import WAREHOUSE_CONFIG_KEY
from tablekeep.project import Project
from tablekeep.session import session_builder
from tablekeep.sources.warehouse import Warehouse
from tablekeep.spec import MANUAL_JOB_ID, Run

REFUSED, CHECKS_FAILED = 2, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
        return args.command(spark, args)
    except* (ValueError, FileNotFoundError) as error_group:
        for error in error_group.exceptions:
            print(f"tablekeep: {error}", file=sys.stderr)
    return REFUSED


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    run = Run(args.start, args.end, args.job_id, args.actor)
    for name, counts in (
        _load_project(spark, args).load(run, args.select, args.full_refresh).items()
    ):
        _print_json(table=name, **asdict(counts))
    return 0


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    project = _load_project(spark, args)
    run = Run(args.start, args.end, args.job_id, args.actor)
    for name, counts in project.backfill(
        run, args.table, args.ts_col, args.full_refresh
    ).items():
        _print_json(table=name, **asdict(counts))
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    exit_code = 0
    run = Run(job_id=args.job_id, actor=args.actor)
    for name, results_df in _load_project(spark, args).check(run, args.select).items():
        for result in results_df.orderBy("check_name").collect():
            _print_json(table=name, **result.asDict())
            exit_code = CHECKS_FAILED if result["status"] == "error" else exit_code
    return exit_code


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> int:
    run = Run(args.start, args.end, args.job_id, args.actor)
    for name, alerts_df in _load_project(spark, args).monitor(run, args.select).items():
        for alert in alerts_df.orderBy("day", "column_name", "metric").collect():
            _print_json(table=name, **alert.asDict())
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = _discover_jobs()[args.name]
    if ("inbox" in inspect.signature(job).parameters) != bool(args.inbox):
        raise ValueError("--inbox is needed by the stream jobs, and by no others")
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONFIG_KEY, args.warehouse)
    stream_args = (
        [streams.Inbox(args.inbox, args.files_per_batch)] if args.inbox else []
    )
    result_df = job(spark, args.data_dir, *stream_args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        loading,
        previews,
        layers,
        ingestion,
        auditing,
        quality,
        monitoring,
        streams,
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job) and "data_dir" in inspect.signature(job).parameters
    }


def _load_project(spark: SparkSession, args: argparse.Namespace) -> Project:
    warehouse = Warehouse(spark, args.warehouse, args.prefix, args.buckets)
    return Project.from_file(args.tables, warehouse, **dict(args.var))


def _print_json(**fields: object) -> None:
    print(json.dumps(fields, default=str))


def _parse_variable(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablekeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_project_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("tables", help="TOML file of table definitions")
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--prefix", default="", help="put before schema names, such as dev_"
        )
        subparser.add_argument("--buckets", type=int, help="buckets per written table")
        subparser.add_argument(
            "--var",
            type=_parse_variable,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        subparser.add_argument("--job-id", default=MANUAL_JOB_ID)
        subparser.add_argument("--actor", default=Run.actor)
        return subparser

    load_parser = add_project_command(
        "load", _run_load, "merge an interval into the declared tables"
    )
    backfill_parser = add_project_command(
        "backfill", _run_backfill, "load many days of a table in one job"
    )
    check_parser = add_project_command(
        "check", _check, "test the declared tables; exit with 3 on an error"
    )
    monitor_parser = add_project_command(
        "monitor", _run_monitor, "measure an interval's days and list anomalies"
    )
    backfill_parser.add_argument(
        "table", help="the declared table to load, with those that it feeds"
    )
    backfill_parser.add_argument(
        "--ts-col", required=True, help="the column that dates a source row"
    )
    for subparser in (load_parser, backfill_parser, monitor_parser):
        subparser.add_argument(
            "--start", default="", help="ISO date or time; its day is included"
        )
        subparser.add_argument(
            "--end", default="", help="ISO date or time; its day is excluded"
        )
    for subparser in (load_parser, check_parser, monitor_parser):
        subparser.add_argument(
            "--select", nargs="+", default=[], help="only these tables or schemas"
        )
    for subparser in (load_parser, backfill_parser):
        subparser.add_argument(
            "--full-refresh", action="store_true", help="discard the stored rows"
        )

    job_summaries = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in _discover_jobs().items()
    )
    job_parser = subparsers.add_parser(
        "job",
        help="run one of the ready-made jobs",
        epilog=job_summaries.replace("%", " percent"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=_discover_jobs(), metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("data_dir", help="folder of the delivered Parquet tables")
    job_parser.add_argument(
        "--warehouse", help="folder that holds the tables; without it, a trial run"
    )
    job_parser.add_argument(
        "--inbox", help="for the stream jobs, the folder in which files arrive"
    )
    job_parser.add_argument(
        "--files-per-batch", type=int, help="without it, a batch takes all new files"
    )
    job_parser.add_argument(
        "--output", help="new folder for the whole result; without it, a preview"
    )
    return parser
