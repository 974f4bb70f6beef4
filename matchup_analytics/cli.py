"""Load, query and analyse ice-hockey data on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.ingest.loads import load_all
from matchup_analytics.plans.catalog import JOBS, Jobs
from matchup_analytics.session import build_session
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources import landing
from matchup_analytics.sources.directory import SOURCE_KEY
from matchup_analytics.sources.inputs import read_stored_inputs
from matchup_analytics.store.database import run_sql


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run a CLI command with the given job catalog and return the exit code."""
    parser = _build_parser(jobs)
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "run":
        arguments.job = jobs[arguments.job]
        try:
            arguments.options = _parse_job_options(
                arguments.job, dict(arguments.options)
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchup_analytics").setLevel(logging.INFO)
    return arguments.action(
        build_session(arguments.master, dict(arguments.conf)), arguments
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _name_and_value,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="matchup-analytics", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting, which overrides this program's defaults",
        **key_value_kwargs,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, help="a folder of Parquet inputs, or a store"
    )
    io_parser.add_argument(
        "--to",
        help="a new folder for the whole result as Parquet; else its head is printed",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run a ready-made job"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--set",
        dest="options",
        help="an option of the job, such as window=5",
        **key_value_kwargs,
    )
    run_parser.set_defaults(action=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[io_parser], help="run SQL over the stored tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--set",
        dest="parameters",
        help="the text to bind to a :NAME marker",
        **key_value_kwargs,
    )
    sql_parser.set_defaults(action=_sql)

    load_parser = subparsers.add_parser(
        "load", help="load landed JSON and CSV files into a store"
    )
    load_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with teams.json, schedules/ and summaries/",
    )
    load_parser.add_argument(
        "--store", required=True, help="the store's folder; it is created if absent"
    )
    load_parser.add_argument("--seasons", nargs="+", default=SEASONS)
    load_parser.set_defaults(action=_load)
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _output_result(
        arguments.job(spark, arguments.data, **arguments.options), arguments.to
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    views = read_stored_inputs(spark, arguments.data)
    return _output_result(
        run_sql(spark, views, arguments.statement, dict(arguments.parameters)),
        arguments.to,
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the load and print any sources not loaded. Return 1 to alert schedulers if an invalid record aborts a run."""
    readers = (
        landing.landed_summaries,
        landing.landed_schedules,
        landing.landed_directory,
    )
    report = load_all(
        *(read(spark, arguments.landing) for read in readers),
        arguments.store,
        arguments.seasons,
    )
    report.outcomes().show(len(report.steps), truncate=False)
    for source in (
        report.sources()
        .where("status <> 'loaded'")
        .orderBy(*SOURCE_KEY)
        .toLocalIterator()
    ):
        print(
            f"{source.status}: {source.kind} of {source.subject} for {source.src_season}"
        )
    return int(any(step.outcome == "failed" for step in report.steps))


def _output_result(result_df: DataFrame, folder: str | None) -> int:
    if folder:
        result_df.write.parquet(folder)
    else:
        result_df.show(truncate=False)
    return 0


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_job_options(
    job: Callable[..., DataFrame], raw_options: dict[str, str]
) -> dict[str, Any]:
    """Convert each option to the type of its default value. List options are comma-separated."""
    _session, _data_dir, *optional_params = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    options = {}
    for name, text in raw_options.items():
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(defaults) or 'none'}"
            )
        if isinstance(defaults[name], tuple):
            options[name] = text.split(",")
        else:
            options[name] = (
                text if defaults[name] is None else type(defaults[name])(text)
            )
    return options
